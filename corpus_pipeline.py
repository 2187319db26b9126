"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns, including extra columns with any name. No stage truncates long texts, and empty input
produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwharf.llm.decontamination import drop_contaminated
from logwharf.llm.jaccard_join import JaccardJoin
from logwharf.llm.language_id import train_language_model
from logwharf.llm.packing import pack_pieces
from logwharf.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_TOKENS,
    TOKEN_RANKS,
    TOKENIZER,
    read_corpus_table,
)
from logwharf.llm.secret_scan import SecretScanner
from logwharf.llm.tables import working_tables
from logwharf.llm.vocabulary import get_tokenizer_path
from logwharf.scratch import materialize
from logwharf.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop those unlikely to be in a known language.

    Texts that are null or contain no letters are dropped. Rows are classified by text only, so a null id or ``lang``
    has no effect and duplicate rows get the same result. Without labels, every text containing a letter is kept.
    """
    return docs.where(train_language_model(docs).accepts("text"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at a 5-gram Jaccard similarity threshold of 0.8 and keep the lowest id in each cluster.

    For duplicate ids, one row with the maximum text value is considered. Rows with a null id or no words are kept.
    """
    return JaccardJoin().keep_one_per_class(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item, or contain a shorter item in full.

    Rows are checked independently, including those with null or duplicate ids. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``. All rows are kept, and null texts remain null."""
    return SecretScanner(get_tokenizer_path(TOKEN_RANKS)).redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into sequences, returning one row per segment with its token ids and their checksum.

    Rows with null or duplicate ids are packed too. A null or empty text yields only the end-of-document token.
    """
    segments_df = pack_pieces(
        docs, get_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return segments_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (name, last_stage) = STAGES
    with working_tables() as store:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), name)


def main() -> None:
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
