"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwharf.llm.texts import TextBatch
from logwharf.small_tables import create_local_df

SYLLABLES = {
    "north": ["ka", "ky", "sk", "vik", "hj", "rn", "ø", "dd"],
    "south": ["lo", "ma", "ño", "be", "si", "ua", "ll", "pe"],
    "east": ["жи", "на", "ко", "вя", "ст", "ры", "мо", "ль"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\r\x0b\x0c",
    "x",
    "\0",
    "?!",
    "12 345",
    "é é    ß İ",
    "😀 字 😀",
    "a" * 3000,
]

# Column names that operators use internally and that may collide with a caller's columns.
CONFLICTING_COLUMN_NAMES = [
    *(
        "row",
        "size",
        "count",
        "score",
        "label",
        "draw",
        "start",
        "stop",
        "spans",
        "words",
        "n_words",
        "number",
    ),
    *(
        "slot",
        "block",
        "digest",
        "owner",
        "first",
        "part",
        "ids",
        "rank",
        "found",
        "class_id",
        "group",
        "_salt",
    ),
    *("shard", "team", "text_id", "lang_pred", "a.b"),
]


def generate_text(seed: int, num_words: int, language: str = "south") -> str:
    """Generate sentences of synthetic words. Different seeds share words, but rarely longer n-grams."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]
    return " ".join(word + "." * (index % 12 == 11) for index, word in enumerate(words))


def make_docs_df(spark, rows, schema: str = "doc_id long, text string") -> DataFrame:
    return create_local_df(spark, rows, schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_sliced_texts(texts: list[str]) -> TextBatch:
    """Return ``texts`` as a TextBatch backed by a slice of a larger Arrow array, as Spark tasks receive them."""
    return TextBatch(pa.array(["before", *texts, "after"], pa.string())[1:-1])


def read_rows(data_dir: Path, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(data_dir / f"{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
