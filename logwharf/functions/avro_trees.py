"""Vectorized decoder for nested Avro records: an Arrow UDF that loops over fields and item positions, not rows.

It only decodes the structure. Spark expressions handle schema resolution, strings, enum symbols, dates and JSON.
"""

import sys
from collections.abc import Collection, Mapping
from dataclasses import replace
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from logwharf.functions.avro_bytes import (
    SIZED_KINDS,
    PayloadCursors,
    to_binary_array,
    flatten_binary_array,
)
from logwharf.functions.avro_types import MAX_PRECISION, AvroType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Dates and timestamps must fall within the years 1 to 9999.
_FIRST_DAY, _LAST_DAY = ((day - date(1970, 1, 1)).days for day in (date.min, date.max))
_UNITS_PER_DAY = {
    "date": 1,
    "timestamp-millis": 86_400 * 10**3,
    "timestamp-micros": 86_400 * 10**6,
}
_DECIMAL_BYTES = 16


def read_nested_records(
    payload: Column | str,
    schema_id: Column | str,
    writer_schemas: Mapping[int, AvroType],
    output_ids: Collection[int],
    skip_bytes: int,
) -> Column:
    """Decode each payload, starting at offset ``skip_bytes``, with the writer schema for its ``schema_id``.

    Return a struct. ``_whole`` is true if the bytes are exactly one valid record. ``_tree_n`` holds that record if its
    schema id is the n-th of ``output_ids``, with fields ``f0``, ``f1`` and so on, strings as bytes and maps as arrays.
    """

    def decode_batch(payloads: pa.Array, schema_ids: pa.Array) -> pa.Array:
        data, offsets = flatten_binary_array(payloads)
        ids = schema_ids.to_numpy(zero_copy_only=False)
        is_valid = np.zeros(len(payloads), bool)
        decoded = {}
        for writer_id in writer_schemas.keys() & {
            *schema_ids.unique().to_pylist(),
            *output_ids,
        }:
            rows = np.flatnonzero(ids == writer_id)
            cursors = _NestedCursors(
                data, offsets[rows] + skip_bytes, offsets[rows + 1]
            )
            values = cursors.tree(writer_schemas[writer_id])
            is_valid[rows] = (cursors.at == cursors.end) & ~cursors.malformed
            decoded[writer_id] = _scatter_with_nulls(
                values.filter(is_valid[rows]), is_valid & (ids == writer_id)
            )
        names = ["_whole", *(f"_tree_{index}" for index in range(len(output_ids)))]
        return pa.StructArray.from_arrays(
            [pa.array(is_valid), *(decoded[writer_id] for writer_id in output_ids)],
            names,
        )

    result_type = from_arrow_type(
        decode_batch(pa.array([], pa.binary()), pa.array([], pa.int32())).type
    )
    return F.arrow_udf(decode_batch, result_type)(payload, schema_id)


class _NestedCursors(PayloadCursors):
    def tree(self, avro_type: AvroType) -> pa.Array:
        """Decode one value of ``avro_type`` at each cursor position."""
        if avro_type.kind == "null" or avro_type.branches:
            is_present = self.has_value(avro_type.kind, avro_type.branches)
            value_type = (
                AvroType("bytes")
                if avro_type.kind == "null"
                else replace(avro_type, branches=())
            )
            return _scatter_with_nulls(
                self._tree_at(np.flatnonzero(is_present), value_type), is_present
            )
        if avro_type.kind == "record":
            fields = [self.tree(field.type) for field in avro_type.members]
            return pa.StructArray.from_arrays(
                fields, [f"f{index}" for index in range(len(fields))]
            )
        if avro_type.item:
            return self._items(avro_type.item)
        return (
            self._bytes(avro_type)
            if avro_type.kind in (*SIZED_KINDS, "fixed")
            else self._number(avro_type)
        )

    def _tree_at(self, rows: np.ndarray, avro_type: AvroType) -> pa.Array:
        subset = _NestedCursors(self.data, self.at[rows], self.end[rows])
        values = subset.tree(avro_type)
        self.at[rows] = subset.at
        self.malformed[rows] |= subset.malformed
        return values

    def _items(self, item_type: AvroType) -> pa.Array:
        """Decode the first item of every array, then the second of those that have one, and so on."""
        rows = np.arange(len(self.at))
        remaining = np.zeros(len(self.at), np.int64)
        items = []
        parent_chunks = []
        while len(rows) or not items:
            new_block_rows = rows[remaining[rows] == 0]
            counts = self._tree_at(new_block_rows, AvroType("long")).to_numpy()
            # A negative count is followed by the block size in bytes, which is read and discarded.
            self._tree_at(new_block_rows[counts < 0], AvroType("long"))
            remaining[new_block_rows] = np.abs(counts)
            self.malformed[rows] |= (remaining[rows] < 0) | (
                remaining[rows] > self.end[rows] - self.at[rows]
            )
            rows = rows[(remaining[rows] > 0) & ~self.malformed[rows]]
            remaining[rows] -= 1
            items.append(self._tree_at(rows, item_type))
            parent_chunks.append(rows)
        parent_rows = np.concatenate(parent_chunks)
        order = np.argsort(parent_rows, kind="stable")
        offsets = np.searchsorted(
            parent_rows[order], np.arange(len(self.at) + 1)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.concat_arrays(items).take(order))

    def _number(self, avro_type: AvroType) -> pa.Array:
        numbers = self.value(avro_type.kind, np.ones(len(self.at), bool))
        if avro_type.logical:
            days = numbers // _UNITS_PER_DAY[avro_type.logical]
            self.malformed |= (days < _FIRST_DAY) | (days > _LAST_DAY)
        elif avro_type.kind == "enum":
            self.malformed |= (numbers < 0) | (numbers >= len(avro_type.symbols))
        elif avro_type.kind == "int":
            self.malformed |= numbers != numbers.astype(np.int32)
        return pa.array(numbers == 1 if avro_type.kind == "boolean" else numbers)

    def _bytes(self, avro_type: AvroType) -> pa.Array:
        if avro_type.kind == "fixed":
            lengths = np.full(len(self.at), avro_type.size)
            self.at += lengths
        else:
            lengths = self.value(avro_type.kind, np.ones(len(self.at), bool))
        # Offset of each byte from the last byte of its value.
        reverse_offsets = (
            np.repeat(np.cumsum(lengths), lengths) - np.arange(lengths.sum()) - 1
        )
        content = self.data.take(
            np.repeat(self.at, lengths) - reverse_offsets - 1, mode="clip"
        )
        if avro_type.logical == "decimal":
            return self._decimals(avro_type, content, lengths, reverse_offsets)
        return to_binary_array(content, lengths).cast(pa.binary())

    def _decimals(
        self,
        avro_type: AvroType,
        content: np.ndarray,
        lengths: np.ndarray,
        reverse_offsets: np.ndarray,
    ) -> pa.Array:
        """Convert variable-length big-endian two's complement values to Arrow's 16-byte little-endian decimals."""
        rows = np.repeat(np.arange(len(lengths)), lengths)
        within_width = reverse_offsets < _DECIMAL_BYTES
        sign_bytes = (self.data.take(self.at - lengths, mode="clip") >> 7) * 255
        buffer = np.repeat(sign_bytes[:, None], _DECIMAL_BYTES, axis=1)
        buffer[rows[within_width], reverse_offsets[within_width]] = content[
            within_width
        ]
        self.malformed[rows[~within_width & (content != sign_bytes[rows])]] = True

        def to_decimal_array(precision: int, scale: int) -> pa.Array:
            return pa.Array.from_buffers(
                pa.decimal128(precision, scale),
                len(buffer),
                [None, pa.py_buffer(buffer.ravel())],
            )

        unscaled = to_decimal_array(MAX_PRECISION, 0)
        max_unscaled = pa.scalar(
            10**avro_type.precision - 1, pa.decimal128(MAX_PRECISION)
        )
        overflow = pc.or_(
            pc.greater(unscaled, max_unscaled),
            pc.less(unscaled, pc.negate(max_unscaled)),
        )
        self.malformed |= (
            (lengths == 0)
            | (buffer[:, -1] >> 7 != sign_bytes >> 7)
            | overflow.to_numpy(zero_copy_only=False)
        )
        return to_decimal_array(avro_type.precision, avro_type.scale)


def _scatter_with_nulls(values: pa.Array, is_present: np.ndarray) -> pa.Array:
    """Scatter ``values`` to the positions where ``is_present`` is true, filling the rest with null."""
    return values.take(pa.array(np.cumsum(is_present) - 1, mask=~is_present))
