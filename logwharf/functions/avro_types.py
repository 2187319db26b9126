"""Avro schema model and parser, covering nested records, arrays, maps, enums, fixed and logical types."""

import json
import sys
from dataclasses import dataclass, field, replace
from decimal import Decimal

from pyspark import cloudpickle

# Pickle by value because parsed schemas are sent to the executors that decode payloads.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Mapping from Avro primitive types to Spark types.
SPARK_TYPES = {
    "null": "string",
    "boolean": "boolean",
    "int": "integer",
    "long": "long",
    "float": "float",
    "double": "double",
    "bytes": "binary",
    "string": "string",
}

# Avro type promotions: the reader types that each writer type can be promoted to.
PROMOTIONS = {
    "int": ("long", "float", "double"),
    "long": ("float", "double"),
    "float": ("double",),
    "bytes": ("string",),
    "string": ("bytes",),
}

# Logical types mapped to dedicated Spark types, with their allowed base types. Others are read as their base type.
LOGICAL_TYPES = {
    "date": ("int",),
    "timestamp-millis": ("long",),
    "timestamp-micros": ("long",),
    "decimal": ("bytes", "fixed"),
}
MAX_PRECISION = 38


class UnsupportedSchemaError(ValueError):
    """Raised when the decoder in use does not support a schema."""


@dataclass(frozen=True)
class RecordField:
    """A field of an Avro record."""

    name: str
    type: "AvroType"
    has_default: bool = False
    default: object = field(default=None, hash=False)
    aliases: tuple[str, ...] = ()


@dataclass(frozen=True)
class AvroType:
    """An Avro type, or its union with null if ``branches`` is set. A map's ``item`` is a key-value record."""

    kind: str
    branches: tuple[str, ...] = ()
    members: tuple[RecordField, ...] = ()
    item: "AvroType | None" = None
    symbols: tuple[str, ...] = ()
    default_symbol: str | None = None
    size: int = 0
    logical: str | None = None
    precision: int = 0
    scale: int = 0

    @property
    def nullable(self) -> bool:
        return self.kind == "null" or "null" in self.branches

    @property
    def spark_type(self) -> str:
        if self.logical == "decimal":
            return f"decimal({self.precision},{self.scale})"
        if self.logical:
            return self.logical.partition("-")[0]
        if self.kind == "record":
            return f"struct<{', '.join(f'`{member.name}`: {member.type.spark_type}' for member in self.members)}>"
        if self.kind == "map":
            return f"map<string, {self.item.members[1].type.spark_type}>"
        if self.kind == "array":
            return f"array<{self.item.spark_type}>"
        return {**SPARK_TYPES, "enum": "string", "fixed": "binary"}[self.kind]

    def decimal_of(self, raw_bytes: bytes) -> Decimal:
        return Decimal(f"{int.from_bytes(raw_bytes, signed=True)}E-{self.scale}")


def parse_record(schema_json: str) -> AvroType:
    """Parse a record schema. It must not be recursive, and each union may have at most one non-null type."""
    parsed = _parse_type(json.loads(schema_json), "", {})
    if parsed.kind != "record" or parsed.branches:
        raise UnsupportedSchemaError("the schema is not a record")
    return parsed


def _parse_type(
    schema: str | dict | list, namespace: str, named_types: dict[str, AvroType]
) -> AvroType:
    if isinstance(schema, list):
        branch_types = [
            _parse_type(branch, namespace, named_types) for branch in schema
        ]
        value_types = [
            branch_type for branch_type in branch_types if branch_type.kind != "null"
        ] or branch_types
        if len(value_types) != 1:
            raise UnsupportedSchemaError("a union must have one type besides null")
        return replace(
            value_types[0],
            branches=tuple(branch_type.kind for branch_type in branch_types),
        )
    if isinstance(schema, str):
        known_type = (
            AvroType(schema)
            if schema in SPARK_TYPES
            else named_types.get(_full_name(schema, namespace))
        )
        if known_type is None:
            raise UnsupportedSchemaError(f"type {schema!r} is recursive or not defined")
        return known_type

    kind, name = schema["type"], None
    if kind in ("record", "enum", "fixed"):
        name = _full_name(schema["name"], schema.get("namespace", namespace))
        namespace = name.rpartition(".")[0]
    if kind == "record":
        parsed = AvroType(
            kind,
            members=tuple(
                _parse_field(field_def, namespace, named_types)
                for field_def in schema["fields"]
            ),
        )
    elif kind == "array":
        parsed = AvroType(
            kind, item=_parse_type(schema["items"], namespace, named_types)
        )
    elif kind == "map":
        entry_fields = RecordField("key", AvroType("string")), RecordField(
            "value", _parse_type(schema["values"], namespace, named_types)
        )
        parsed = AvroType(kind, item=AvroType("record", members=entry_fields))
    elif kind == "enum":
        parsed = AvroType(
            kind, symbols=tuple(schema["symbols"]), default_symbol=schema.get("default")
        )
    else:
        parsed = (
            AvroType(kind, size=schema["size"])
            if kind == "fixed"
            else _parse_type(kind, namespace, named_types)
        )
    if kind == "record" and not parsed.members or parsed.item == AvroType("null"):
        raise UnsupportedSchemaError("a record or an array's items must hold something")

    logical_type = schema.get("logicalType")
    precision = schema.get("precision", 0)
    if parsed.kind in LOGICAL_TYPES.get(logical_type, ()):
        if logical_type == "decimal" and not 0 < precision <= MAX_PRECISION:
            raise UnsupportedSchemaError(
                f"Spark has no decimal of precision {precision}"
            )
        parsed = replace(
            parsed,
            logical=logical_type,
            precision=precision,
            scale=schema.get("scale", 0),
        )
    if name:
        named_types[name] = parsed
    return parsed


def _parse_field(
    field_def: dict, namespace: str, named_types: dict[str, AvroType]
) -> RecordField:
    field_type = _parse_type(field_def["type"], namespace, named_types)
    aliases = tuple(field_def.get("aliases", ()))
    return RecordField(
        field_def["name"],
        field_type,
        "default" in field_def,
        field_def.get("default"),
        aliases,
    )


def _full_name(name: str, namespace: str | None) -> str:
    return name if "." in name or not namespace else f"{namespace}.{name}"
