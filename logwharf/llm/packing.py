"""Sequence packing: concatenate tokenized documents and split them into fixed-length training sequences."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwharf.llm.byte_pairs import BpeTokenizer
from logwharf.llm.segments import to_binary_array
from logwharf.llm.texts import Columns, WorkerCachedBroadcast, TextBatch, map_texts
from logwharf.scratch import materialize

# Token ids are stored as little-endian uint32 so that a data loader can memory-map them without parsing.
ID_BYTES = 4


def pack_pieces(
    docs: DataFrame, tokenizer_path: Path | str, sequence_length: int, end_id: int
) -> DataFrame:
    """Concatenate all documents, each followed by ``end_id``, and split every ``sequence_length`` tokens.

    Returns a boundary record for each piece of a document within a sequence: ``doc_id``, ``start`` in the document,
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and the ``ids``. Only the last sequence
    can be short. The first pass tokenizes and materializes each partition with local offsets; the second adds the
    token counts of preceding partitions. Tokens are never shuffled, and task retries cannot change stored offsets.

    Documents are packed in read order, including rows with null or duplicate ids. A null or empty text produces
    only ``end_id``. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one token")
    tokens_df = materialize(
        _tokenize_documents(docs.select("doc_id", "text"), tokenizer_path, end_id),
        "tokens",
    )
    totals_df = tokens_df.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    # The global window sees only one row per first-pass partition, regardless of the document count.
    offsets_df = totals_df.select(
        "part",
        (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("base"),
    )
    positioned_df = tokens_df.join(F.broadcast(offsets_df), "part").withColumn(
        "first", F.col("base") + F.col("local_offset")
    )

    sequence_ids = F.expr(
        f"sequence(first div {sequence_length}, (first + doc_tokens - 1) div {sequence_length})"
    )
    window_start = F.col("sequence_id") * sequence_length - F.col("first")
    start = F.greatest(window_start, F.lit(0))
    length = F.least(window_start + sequence_length, "doc_tokens") - start
    return positioned_df.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (start - window_start).alias("offset"),
        F.substring(
            "ids", (ID_BYTES * start + 1).cast("int"), (ID_BYTES * length).cast("int")
        ).alias("ids"),
    )


def assemble_sequences(
    pieces_df: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to full length and the ordered ``boundaries`` of its pieces."""
    piece_struct = F.struct("offset", "length", "doc_id", "start", "ids")
    grouped_df = pieces_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece_struct)).alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return grouped_df.select(
        "sequence_id",
        F.rpad(
            ids, ID_BYTES * sequence_length, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
        ).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _tokenize_documents(
    docs: DataFrame, tokenizer_path: Path | str, end_id: int
) -> DataFrame:
    tokenizer = WorkerCachedBroadcast(docs.sparkSession, BpeTokenizer(tokenizer_path))

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for batch in batches:
            ids, bounds = tokenizer.get().encode(TextBatch(batch["text"]))
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            yield batch["doc_id"], [partition_id] * len(batch), offset + bounds[
                :-1
            ], np.diff(bounds), to_binary_array(ids, bounds)
            offset += len(ids)

    return map_texts(
        docs,
        tokenize_partition,
        "doc_id long, part int, local_offset long, doc_tokens long, ids binary",
    )
