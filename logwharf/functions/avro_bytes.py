"""Byte-level Avro field extraction and encoding, for which Spark has no built-in functions.

Both are vectorized Arrow UDFs that loop over fields, never over rows. Everything else (framing, string slicing,
schema resolution, JSON) is done with Spark expressions.
"""

import sys
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from logwharf.functions.avro_schema import RecordSchema

# Pickle this module by value so executors can run the UDFs without having this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIZED_KINDS = ("string", "bytes")
_FIXED_WIDTH = {"boolean": "i1", "float": "<f4", "double": "<f8"}


class PayloadCursors:
    """Vectorized reader with one cursor per payload. Reads advance by one value where ``present`` is true.

    A truncated payload may read into the next one. This is safe because its cursor then does not finish at its
    own ``end``, so the truncation is detected.
    """

    def __init__(self, data: np.ndarray, at: np.ndarray, end: np.ndarray):
        self.data, self.at, self.end = data, at, end
        self.malformed = np.zeros(len(at), bool)

    def varint(self, present: np.ndarray) -> np.ndarray:
        """Decode a zigzag varint of up to ten bytes, with seven data bits per byte."""
        byte = self.data.take(self.at, mode="clip")
        self.at += present
        zigzag = (byte & 127).astype(np.uint64)
        pending_indices = np.flatnonzero(present & (byte > 127))
        for shift in range(7, 70, 7):
            if not len(pending_indices):
                break
            positions = self.at[pending_indices]
            byte = self.data.take(positions, mode="clip")
            self.at[pending_indices] = positions + 1
            zigzag[pending_indices] |= (byte & 127).astype(np.uint64) << shift
            pending_indices = pending_indices[byte > 127]
        self.malformed[pending_indices] = True
        return (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)

    def has_value(self, avro_type: str, branches: tuple[str, ...]) -> np.ndarray:
        """Consume the union branch index, if any, and return a mask of the rows with a non-null value."""
        present = np.ones(len(self.at), bool)
        if branches:
            branch_indices = self.varint(present)
            self.malformed |= (branch_indices < 0) | (branch_indices >= len(branches))
            present = branch_indices == branches.index(avro_type)
        return present & (avro_type != "null")

    def value(self, avro_type: str, present: np.ndarray) -> np.ndarray:
        """Consume and return one value per payload; for strings and bytes, return the length instead."""
        if avro_type in _FIXED_WIDTH:
            dtype = np.dtype(_FIXED_WIDTH[avro_type])
            raw = self.data.take(
                self.at[:, None] + np.arange(dtype.itemsize), mode="clip"
            )
            self.at += present * dtype.itemsize
            return raw.view(dtype).ravel()
        values = self.varint(present)
        if avro_type in SIZED_KINDS:
            in_bounds = (values >= 0) & (values <= self.end - self.at)
            self.malformed |= present & ~in_bounds
            values *= present & in_bounds
            self.at += values
        return values


def extract_fields(
    payload: Column | str,
    schema_id: Column | str,
    writer_schemas: Mapping[int, RecordSchema],
    requested_fields: Sequence[tuple[str, str]],
    header_size: int,
) -> Column:
    """Parse each payload after its first ``header_size`` bytes, using the writer schema for its ``schema_id``.

    Returns a struct in which ``_whole`` is true if the bytes form exactly one record. For the n-th (name, Avro type)
    pair in ``requested_fields``, ``_value_n`` holds the decoded number, or the length of the string or bytes
    starting at the 1-based position ``_start_n``. It is null if the field is missing or null.
    """
    fields_by_writer_id = {
        writer_id: [
            (field.name, field.kind, field.branches) for field in writer_schema.fields
        ]
        for writer_id, writer_schema in writer_schemas.items()
    }
    slots = {field_key: slot for slot, field_key in enumerate(requested_fields)}
    output_dtypes = {"_whole": "bool"}
    for (_, avro_type), slot in slots.items():
        if avro_type in SIZED_KINDS:
            output_dtypes[f"_value_{slot}"] = output_dtypes[f"_start_{slot}"] = "int32"
        else:
            output_dtypes[f"_value_{slot}"] = _FIXED_WIDTH.get(avro_type, "int64")
    result_type = pa.struct(
        {name: pa.from_numpy_dtype(dtype) for name, dtype in output_dtypes.items()}
    )

    @F.arrow_udf(from_arrow_type(result_type))
    def find_avro_fields(payloads: pa.Array, schema_ids: pa.Array) -> pa.Array:
        data, offsets = flatten_binary_array(payloads)
        ids = schema_ids.to_numpy(zero_copy_only=False)
        outputs = {
            name: np.zeros(len(ids), dtype) for name, dtype in output_dtypes.items()
        }
        null_masks = {
            f"_value_{slot}": np.ones(len(ids), bool) for slot in slots.values()
        }
        for writer_id in fields_by_writer_id.keys() & set(
            schema_ids.unique().to_pylist()
        ):
            row_indices = np.flatnonzero(ids == writer_id)
            start_offsets = offsets[row_indices]
            cursors = PayloadCursors(
                data, start_offsets + header_size, offsets[row_indices + 1]
            )
            for name, avro_type, branches in fields_by_writer_id[writer_id]:
                present = cursors.has_value(avro_type, branches)
                value = cursors.value(avro_type, present)
                if (slot := slots.get((name, avro_type))) is None:
                    continue
                outputs[f"_value_{slot}"][row_indices] = value
                null_masks[f"_value_{slot}"][row_indices] = ~present
                if avro_type in SIZED_KINDS:
                    outputs[f"_start_{slot}"][row_indices] = (
                        cursors.at - value - start_offsets + 1
                    )
            outputs["_whole"][row_indices] = (
                cursors.at == cursors.end
            ) & ~cursors.malformed
        columns = [
            pa.array(values, mask=null_masks.get(name))
            for name, values in outputs.items()
        ]
        return pa.StructArray.from_arrays(columns, list(outputs))

    return find_avro_fields(payload, schema_id)


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's data buffer and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    return np.frombuffer(data or b"\0", np.uint8), np.frombuffer(
        offsets, np.int64, len(values) + 1, values.offset * 8
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a flat buffer and value lengths, reversing ``flatten_binary_array``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    return pa.Array.from_buffers(
        pa.large_binary(), len(lengths), [None, *map(pa.py_buffer, (offsets, data))]
    )


def _encode_varints(values: np.ndarray, present: np.ndarray) -> pa.Array:
    """Encode each value as a minimal-length zigzag varint, or as empty bytes where ``present`` is false."""
    zigzag = ((values << 1) ^ (values >> 63)).view(np.uint64)
    shifts = np.arange(0, int(zigzag.max(initial=1)).bit_length(), 7, dtype=np.uint64)
    shifted = zigzag[:, None] >> shifts
    byte_mask = shifted > 0
    byte_mask[:, 0] = present
    groups = shifted[byte_mask]
    return to_binary_array(
        np.where(groups > 127, groups | 128, groups).astype(np.uint8),
        byte_mask.sum(axis=1),
    )


def _encode_field(
    values: pa.Array, avro_type: str, branches: tuple[str, ...]
) -> list[pa.Array]:
    """Encode one field for all rows, returning arrays for the union branch index, length and value as applicable."""
    present = values.is_valid().to_numpy(zero_copy_only=False)
    parts = []
    if branches:
        branch_indices = np.where(
            present,
            branches.index(avro_type),
            branches.index("null") if "null" in branches else 0,
        )
        parts.append(_encode_varints(branch_indices, np.ones_like(present)))
    if avro_type in SIZED_KINDS:
        data = values.cast(pa.large_binary()).fill_null(b"")
        parts += [_encode_varints(pc.binary_length(data).to_numpy(), present), data]
    elif avro_type in _FIXED_WIDTH:
        raw = (
            values.drop_null()
            .to_numpy(zero_copy_only=False)
            .astype(_FIXED_WIDTH[avro_type])
        )
        parts.append(to_binary_array(raw, present * raw.itemsize))
    elif avro_type != "null":
        parts.append(
            _encode_varints(values.cast(pa.int64()).fill_null(0).to_numpy(), present)
        )
    return parts


def encode_record(record: Column, schema: RecordSchema) -> Column:
    """Encode a struct as an Avro record body. It must match ``schema`` and have no nulls in required fields."""
    field_specs = [(field.kind, field.branches) for field in schema.fields]

    @F.arrow_udf("binary")
    def pack_avro_fields(records: pa.Array) -> pa.Array:
        empty_bytes = pa.repeat(pa.scalar(b"", pa.large_binary()), len(records))
        parts = [
            part
            for values, spec in zip(records.flatten(), field_specs)
            for part in _encode_field(values, *spec)
        ]
        return pc.binary_join_element_wise(empty_bytes, *parts, empty_bytes).cast(
            pa.binary()
        )

    return pack_avro_fields(record)
