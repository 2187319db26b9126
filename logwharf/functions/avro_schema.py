"""Avro record schemas whose fields are primitives, optionally in a union with null."""

import json
from dataclasses import dataclass

from pyspark.sql.types import StructType

from logwharf.functions.avro_types import (
    LOGICAL_TYPES,
    PROMOTIONS,
    SPARK_TYPES,
    UnsupportedSchemaError,
)
from logwharf.functions.sql_text import quote_literal


@dataclass(frozen=True)
class Field:
    """An Avro record field. ``branches`` lists a union's types in order and is empty for non-union fields."""

    name: str
    kind: str
    branches: tuple[str, ...] = ()
    has_default: bool = False
    default: object = None
    aliases: tuple[str, ...] = ()

    @property
    def nullable(self) -> bool:
        return self.kind == "null" or "null" in self.branches

    @property
    def spark_type(self) -> str:
        return SPARK_TYPES[self.kind]

    @property
    def default_sql(self) -> str:
        """The default value as a SQL literal, or NULL if there is none."""
        if not isinstance(self.default, str):
            return "NULL" if self.default is None else str(self.default)
        if self.kind == "bytes":
            return f"X'{self.default.encode('latin-1').hex()}'"
        return quote_literal(self.default)

    def accepts(self, writer_type: str) -> bool:
        """Return whether a non-null ``writer_type`` value matches or can be promoted to this field's type."""
        return self.kind == writer_type or self.kind in PROMOTIONS.get(writer_type, ())


@dataclass(frozen=True)
class RecordSchema:
    """An Avro record schema, with fields in serialization order."""

    fields: tuple[Field, ...]

    @classmethod
    def parse(cls, schema_json: str) -> "RecordSchema":
        """Parse an Avro schema from JSON. For logical types (dates, timestamps, decimals), use ``avro_types``."""
        schema = json.loads(schema_json)
        if not isinstance(schema, dict) or schema.get("type") != "record":
            raise UnsupportedSchemaError("the schema is not a record")
        return cls(tuple(_parse_field(field) for field in schema["fields"]))

    def source_of(self, reader_field: Field) -> Field | None:
        """Return the field in this writer schema that matches ``reader_field`` by name, falling back to aliases."""
        by_name = {field.name: field for field in self.fields}
        return next(
            (
                by_name[name]
                for name in (reader_field.name, *reader_field.aliases)
                if name in by_name
            ),
            None,
        )

    def table_schema(self) -> StructType:
        """Return the Spark table schema. Columns missing from older files are read as their default values."""
        spark_schema = StructType()
        for field in self.fields:
            defaults = dict.fromkeys(
                ("CURRENT_DEFAULT", "EXISTS_DEFAULT"), field.default_sql
            )
            spark_schema.add(
                field.name,
                field.spark_type,
                metadata=None if field.default is None else defaults,
            )
        return spark_schema


def _parse_field(field: dict) -> Field:
    declared_type = field["type"]
    is_union = isinstance(declared_type, list)
    type_names = tuple(
        _type_name(branch)
        for branch in (declared_type if is_union else [declared_type])
    )
    value_types = [avro_type for avro_type in type_names if avro_type != "null"] or [
        "null"
    ]
    if len(value_types) > 1 or value_types[0] not in SPARK_TYPES:
        raise UnsupportedSchemaError(
            f"field {field['name']!r} is neither a primitive nor a nullable one"
        )
    return Field(
        name=field["name"],
        kind=value_types[0],
        branches=type_names if is_union else (),
        has_default="default" in field,
        default=field.get("default"),
        aliases=tuple(field.get("aliases", ())),
    )


def _type_name(declared_type: str | dict | list) -> str:
    if not isinstance(declared_type, dict):
        return str(declared_type)
    base_type = _type_name(declared_type["type"])
    logical_type = declared_type.get("logicalType")
    return (
        logical_type if base_type in LOGICAL_TYPES.get(logical_type, ()) else base_type
    )
