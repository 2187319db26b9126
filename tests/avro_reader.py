"""A reference Avro decoder, independent of the library, used to compute the expected output of its jobs."""

import base64
import io
import json
import math
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import numpy as np

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class Record(dict):
    """A dict subclass that distinguishes Avro records from Avro maps."""


def read_body(schema_json: str, body: bytes) -> Record | None:
    """Decode a record with its writer schema, or return None if the bytes are not exactly one valid record."""
    stream, named_types = io.BytesIO(body), {}

    def require(condition):
        if not condition:
            raise ValueError

    def read_bytes(count):
        require(0 <= count <= len(body) - stream.tell())
        return stream.read(count)

    def read_long():
        varint_bytes = [read_bytes(1)[0]]
        while varint_bytes[-1] > 127:
            varint_bytes.append(read_bytes(1)[0])
        require(len(varint_bytes) <= 10)
        zigzag = (
            sum(byte % 128 << 7 * index for index, byte in enumerate(varint_bytes))
            % 2**64
        )
        return zigzag >> 1 ^ -(zigzag & 1)

    def read_choice(options):
        require(0 <= (index := read_long()) < len(options))
        return options[index]

    def iter_block_items():
        while count := read_long():
            if count < 0:
                read_long()
            yield from range(abs(count))

    def read_value(schema):
        if isinstance(schema, list):
            return read_value(read_choice(schema))
        schema = (
            named_types.get(schema, {"type": schema})
            if isinstance(schema, str)
            else schema
        )
        value = readers[schema["type"]](schema)
        match schema.get("logicalType"):
            case "decimal":
                require(
                    value
                    and abs(unscaled := int.from_bytes(value, signed=True))
                    < 10 ** schema["precision"]
                )
                return Decimal(unscaled).scaleb(-schema["scale"])
            case "date":
                return EPOCH.date() + timedelta(days=value)
            case "timestamp-millis":
                return EPOCH + timedelta(milliseconds=value)
            case "timestamp-micros":
                return EPOCH + timedelta(microseconds=value)
        return value

    def register_named_type(node):
        return (
            named_types.setdefault(node["name"], node)
            if node.get("type") in ("record", "enum", "fixed")
            else node
        )

    readers = {
        "null": lambda _: None,
        "boolean": lambda _: read_bytes(1) == b"\1",
        "int": lambda _: read_long(),
        "long": lambda _: read_long(),
        "float": lambda _: np.frombuffer(read_bytes(4), "<f4")[0],
        "double": lambda _: np.frombuffer(read_bytes(8), "<f8")[0],
        "bytes": lambda _: read_bytes(read_long()),
        "string": lambda _: read_bytes(read_long()).decode(errors="replace"),
        "fixed": lambda schema: read_bytes(schema["size"]),
        "enum": lambda schema: read_choice(schema["symbols"]),
        "array": lambda schema: [
            read_value(schema["items"]) for _ in iter_block_items()
        ],
        "map": lambda schema: {
            read_value("string"): read_value(schema["values"])
            for _ in iter_block_items()
        },
        "record": lambda schema: Record(
            (field["name"], read_value(field["type"])) for field in schema["fields"]
        ),
    }
    try:
        record = read_value(json.loads(schema_json, object_hook=register_named_type))
    except (ValueError, OverflowError):
        return None
    return None if stream.read() else record


def read_frame(schemas: dict[int, str], value: bytes | None) -> Record | None:
    schema_id = (
        int.from_bytes(value[1:5], signed=True)
        if value and len(value) >= 5 and not value[0]
        else None
    )
    return read_body(schemas[schema_id], value[5:]) if schema_id in schemas else None


def as_json(value) -> str:
    """Serialize to compact JSON, omitting null record fields and formatting numbers as the JVM does."""
    if isinstance(value, dict):
        entries = [
            (key, item)
            for key, item in value.items()
            if item is not None or not isinstance(value, Record)
        ]
        return (
            "{"
            + ",".join(f"{as_json(key)}:{as_json(item)}" for key, item in entries)
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(as_json, value)) + "]"
    if isinstance(value, np.floating):
        if not math.isfinite(value):
            return f'"{json.dumps(float(value))}"'
        if not value or 1e-3 <= abs(value) < 1e7:
            return np.format_float_positional(value, trim="0")
        return (
            np.format_float_scientific(value, trim="0", exp_digits=1)
            .replace("+", "")
            .upper()
        )
    if isinstance(value, datetime):
        return as_json(value.isoformat(timespec="milliseconds").replace("+00:00", "Z"))
    if isinstance(value, bytes):
        return as_json(base64.b64encode(value).decode())
    return (
        str(value)
        if isinstance(value, Decimal)
        else json.dumps(value, ensure_ascii=False, default=str)
    )
