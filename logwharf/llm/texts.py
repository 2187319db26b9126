"""Vectorised Python transforms over a text column, run in chunks whose size is independent of the table size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logwharf.llm.segments import lengths_to_bounds, from_binary_array

# Row and byte limits per chunk. Texts are never split, so a chunk can exceed the byte limit by one text.
CHUNK_ROWS = 1 << 12
CHUNK_BYTES = 1 << 19

# Spark sends 64 MB Arrow batches by default, and both the JVM and Python hold several copies of each.
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * CHUNK_BYTES

Columns = Sequence[np.ndarray | pa.Array | list]
PartitionStep = Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]]
Value = TypeVar("Value")


class TextBatch:
    """A chunk of texts, exposed as Arrow ``strings`` and as UTF-8 ``data`` with per-text byte offsets in ``bounds``."""

    def __init__(self, strings: pa.Array):
        self.strings = strings
        self.data, self.bounds = from_binary_array(strings)

    def __len__(self) -> int:
        return len(self.strings)

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of all code points and the offsets of each text into it."""
        code_points = np.frombuffer(
            self.data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        return code_points, lengths_to_bounds(pc.utf8_length(self.strings).to_numpy())


class CharacterTable:
    """Lazy lookup table from code points to positive integers. Calls ``classify`` once per distinct character seen."""

    def __init__(self, classify: Callable[[str], int], dtype: type):
        self._describe = classify
        self._known = np.zeros(0, dtype)

    def __getitem__(self, code_points: np.ndarray) -> np.ndarray:
        self._known = np.pad(
            self._known,
            (0, max(0, int(code_points.max(initial=0)) + 1 - len(self._known))),
        )
        cached = self._known.take(code_points)
        if cached.all():
            return cached
        missing = np.flatnonzero(np.bincount(code_points[cached == 0]))
        self._known[missing] = [
            self._describe(chr(code_point)) for code_point in missing
        ]
        return self._known.take(code_points)


class WorkerCachedBroadcast(Generic[Value]):
    """A fixed-size broadcast value that is deserialized once per Python worker, so its caches persist across tasks."""

    def __init__(self, spark: SparkSession, value: Value):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    def get(self) -> Value:
        cache = self._broadcast.value
        if "unpacked" not in cache:
            cache["unpacked"] = cloudpickle.loads(cache["packed"])
        return cache["unpacked"]


def sanitize_text(text: Column | str) -> Column:
    """Coerce ``text`` to valid UTF-8 and replace nulls with the empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def apply_text_udf(
    func: Callable[[TextBatch], Columns], schema_ddl: str, text: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF returning a struct. It must return one value per text for each ``schema_ddl`` field."""
    return_type = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(return_type)

    def process_batch(strings: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(func(TextBatch(strings[chunk])), arrow_schema)
            for chunk in _chunk_slices(strings)
        ]
        return pa.chunked_array(
            [batch.to_struct_array() for batch in batches], pa.struct(arrow_schema)
        ).combine_chunks()

    _set_default_batch_limit(SparkSession.active())
    return F.arrow_udf(process_batch, return_type)(sanitize_text(text))


def map_texts(df: DataFrame, func: PartitionStep, schema_ddl: str) -> DataFrame:
    """Apply ``func`` to each partition of ``df`` as an iterator of chunks. ``df`` must have a ``text`` column."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        return func(
            batch[chunk] for batch in batches for chunk in _chunk_slices(batch["text"])
        )

    return map_batches(
        df.withColumn("text", sanitize_text("text")), process_partition, schema_ddl
    )


def map_batches(df: DataFrame, func: PartitionStep, schema_ddl: str) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns in ``schema_ddl`` order."""
    return_type = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(return_type)
    _set_default_batch_limit(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        return_type,
    )


def _set_default_batch_limit(spark: SparkSession) -> None:
    """Set the Arrow batch size limit unless already configured. It must stay set, as the caller executes the plan later."""
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, _BATCH_BYTES)


def _chunk_slices(strings: pa.Array) -> list[slice]:
    byte_offsets = lengths_to_bounds(pc.binary_length(strings).to_numpy())[:-1]
    chunk_ids = byte_offsets // CHUNK_BYTES + np.arange(len(strings)) // CHUNK_ROWS
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [
        slice(start, stop) for start, stop in pairwise([*chunk_starts, len(strings)])
    ]


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
