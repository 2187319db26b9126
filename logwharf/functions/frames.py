"""Schema registry wire format: magic byte 0, a four-byte big-endian schema id, then the Avro body.

The column functions take the name of the binary column that holds the frames.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_BYTES = 5


def build_header(schema_id: int) -> bytes:
    """Build the five-byte frame header for ``schema_id``."""
    return b"\x00" + schema_id.to_bytes(4, "big", signed=True)


def frame_error_reason(col_name: str) -> Column:
    """Return ``too_short`` or ``bad_magic`` for an invalid frame, and null for a valid frame or null input."""
    return F.expr(
        f"IF(NOT {_has_header(col_name)}, 'too_short', IF(NOT {_has_magic(col_name)}, 'bad_magic', NULL))"
    )


def frame_schema_id(col_name: str) -> Column:
    """Return the signed schema id, or null if the value is not a valid frame."""
    unsigned_id = f"bigint(conv(hex(substring(`{col_name}`, 2, 4)), 16, 10))"
    return _if_frame(col_name, f"int(shiftright(shiftleft({unsigned_id}, 32), 32))")


def frame_body(col_name: str) -> Column:
    """Return the bytes after the header, or null if the value is not a valid frame."""
    return _if_frame(col_name, f"substring(`{col_name}`, {HEADER_BYTES + 1})")


def _has_header(col_name: str) -> str:
    return f"octet_length(`{col_name}`) >= {HEADER_BYTES}"


def _has_magic(col_name: str) -> str:
    return f"substring(`{col_name}`, 1, 1) = X'00'"


def _if_frame(col_name: str, expression: str) -> Column:
    return F.expr(
        f"IF({_has_header(col_name)} AND {_has_magic(col_name)}, {expression}, NULL)"
    )
