"""Spark SQL builders that resolve ``read_nested_records`` output to a reader schema and serialize it as JSON."""

from typing import NamedTuple

from logwharf.functions.avro_types import PROMOTIONS, AvroType
from logwharf.functions.sql_text import named_struct, quote_literal

_LOGICAL_TYPE_CONVERSIONS = {
    "date": "date_from_unix_date(int({}))",
    "timestamp-millis": "timestamp_millis({})",
    "timestamp-micros": "timestamp_micros({})",
}
_JSON_OPTIONS = """'timeZone', 'UTC', 'timestampFormat', "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'", 'ignoreNullFields'"""
# Use Spark's bundled Jackson: before Java 19, the JVM formats some floating-point numbers with unnecessary digits.
_FLOAT_TO_STRING_SQL = (
    "reflect('com.fasterxml.jackson.core.io.NumberOutput', 'toString', {}, true)"
)


class ResolvedExpression(NamedTuple):
    """A SQL expression, ``value``, that is only valid where the SQL predicate ``holds`` is true."""

    value: str
    holds: str = "true"


def resolve(
    writer: AvroType, reader: AvroType, raw_expr: str, depth: int = 0
) -> ResolvedExpression:
    """Resolve ``raw_expr`` from the writer type to the reader type. Unions, enums and items are resolved per value."""
    incompatible = ResolvedExpression(f"cast(NULL AS {reader.spark_type})", "false")
    value, condition = _resolve_value(writer, reader, raw_expr, depth) or incompatible
    if not writer.nullable:
        return ResolvedExpression(value, condition)
    return ResolvedExpression(
        f"IF({raw_expr} IS NULL, NULL, {value})",
        f"IF({raw_expr} IS NULL, {reader.nullable}, {condition})",
    )


def to_json_sql(
    avro_type: AvroType, value: str, keep_nulls: bool, depth: int = 0
) -> str:
    """Build SQL to serialize a resolved ``value`` as compact JSON (UTC timestamps, Base64 bytes). Null stays null."""
    options = f"map({_JSON_OPTIONS}, '{not keep_nulls}')"
    item = f"_json_{depth}"

    def nested_json(
        child_type: AvroType, expression: str, emit_null: bool = True
    ) -> str:
        json_expr = to_json_sql(child_type, expression, keep_nulls, depth + 1)
        return f"coalesce({json_expr}, 'null')" if emit_null else json_expr

    def join_items(items: str, json_expr: str, brackets: str) -> str:
        return f"concat('{brackets[0]}', array_join(transform({items}, {item} -> {json_expr}), ','), '{brackets[1]}')"

    if not _has_floats(avro_type):
        if avro_type.members or avro_type.item:
            return f"to_json({value}, {options})"
        return f"IF({value} IS NULL, NULL, btrim(to_json(array({value}), {options}), '[]'))"
    if avro_type.kind == "array":
        return join_items(value, nested_json(avro_type.item, item), "[]")
    if avro_type.kind == "map":
        key_json, value_json = (
            nested_json(field.type, f"{item}.{field.name}")
            for field in avro_type.item.members
        )
        return join_items(
            f"map_entries({value})", f"concat({key_json}, ':', {value_json})", "{}"
        )
    if avro_type.kind == "record":
        field_exprs = [
            f"""concat('"{field.name}":', {nested_json(field.type, f"{item}.`{field.name}`", keep_nulls)})"""
            for field in avro_type.members
        ]
        # Bind the record to a lambda variable via a single-element array so it is evaluated once, not per field.
        json_expr = f"IF({item} IS NULL, NULL, concat('{{', concat_ws(',', {', '.join(field_exprs)}), '}}'))"
        return f"transform(array({value}), {item} -> {json_expr})[0]"
    return f"""IF(abs({value}) < double('Infinity'), {_FLOAT_TO_STRING_SQL.format(value)}, concat('"', {value}, '"'))"""


def _resolve_value(
    writer: AvroType, reader: AvroType, raw_expr: str, depth: int
) -> ResolvedExpression | None:
    """Resolve a non-null value, or return None if the types are incompatible."""
    if (
        reader.kind not in (writer.kind, *PROMOTIONS.get(writer.kind, ()))
        or writer.size != reader.size
    ):
        return None
    if "decimal" in (writer.logical, reader.logical):
        return (
            ResolvedExpression(raw_expr)
            if writer.spark_type == reader.spark_type
            else None
        )
    if reader.logical:
        logical_type = (
            writer.logical if writer.spark_type == reader.spark_type else reader.logical
        )
        return ResolvedExpression(
            _LOGICAL_TYPE_CONVERSIONS[logical_type].format(raw_expr)
        )
    if reader.kind == "record":
        return _resolve_record(writer, reader, raw_expr, depth)
    if reader.kind == "enum":
        symbols = [
            symbol if symbol in reader.symbols else reader.default_symbol
            for symbol in writer.symbols
        ]
        symbol = f"get(array({', '.join(_default_to_sql(reader, name) for name in symbols)}), int({raw_expr}))"
        return ResolvedExpression(
            symbol, f"{symbol} IS NOT NULL" if None in symbols else "true"
        )
    if reader.item:
        item = f"_item_{depth}"
        value, condition = resolve(writer.item, reader.item, item, depth + 1)
        items = f"transform({raw_expr}, {item} -> {value})"
        return ResolvedExpression(
            _entries_to_map_sql(items) if reader.kind == "map" else items,
            (
                condition
                if condition == "true"
                else f"forall({raw_expr}, {item} -> {condition})"
            ),
        )
    value = f"cast({raw_expr} AS {reader.spark_type})"
    return ResolvedExpression(
        f"make_valid_utf8({value})" if reader.kind == "string" else value
    )


def _resolve_record(
    writer: AvroType, reader: AvroType, raw_expr: str, depth: int
) -> ResolvedExpression | None:
    writer_indices = {field.name: index for index, field in enumerate(writer.members)}
    resolved = {}
    for field in reader.members:
        index = next(
            (
                writer_indices[name]
                for name in (field.name, *field.aliases)
                if name in writer_indices
            ),
            None,
        )
        if index is not None:
            resolved[field.name] = resolve(
                writer.members[index].type, field.type, f"{raw_expr}.f{index}", depth
            )
        elif field.has_default:
            resolved[field.name] = ResolvedExpression(
                _default_to_sql(field.type, field.default)
            )
        if field.name not in resolved or resolved[field.name].holds == "false":
            return None
    conditions = [field.holds for field in resolved.values() if field.holds != "true"]
    record = named_struct((name, field.value) for name, field in resolved.items())
    return ResolvedExpression(record, " AND ".join(conditions) or "true")


def _entries_to_map_sql(entries: str) -> str:
    """Build SQL to convert entries to a map. A duplicate key keeps its first position and its last value."""
    keys = "array_distinct(_entries.key)"
    last_per_key = f"transform({keys}, _key -> element_at(filter(_entries, _entry -> _entry.key = _key), -1))"
    deduplicated = f"IF(size({keys}) = size(_entries), _entries, {last_per_key})"
    return (
        f"transform(array({entries}), _entries -> map_from_entries({deduplicated}))[0]"
    )


def _default_to_sql(avro_type: AvroType, default: object) -> str:
    """Convert a default value from the schema JSON to a SQL expression."""
    if default is None:
        value = "NULL"
    elif avro_type.kind == "record":
        defaults = {field.name: field.default for field in avro_type.members} | default
        value = named_struct(
            (field.name, _default_to_sql(field.type, defaults[field.name]))
            for field in avro_type.members
        )
    elif avro_type.kind == "map":
        entries = [
            {"key": key, "value": map_value} for key, map_value in default.items()
        ]
        value = f"map_from_entries({_default_to_sql(AvroType('array', item=avro_type.item), entries)})"
    elif avro_type.kind == "array":
        value = f"array({', '.join(_default_to_sql(avro_type.item, item) for item in default)})"
    elif avro_type.kind in ("bytes", "fixed"):
        raw_bytes = default.encode("latin-1")
        value = (
            f"'{avro_type.decimal_of(raw_bytes):f}'"
            if avro_type.logical
            else f"X'{raw_bytes.hex()}'"
        )
    else:
        value = (
            _LOGICAL_TYPE_CONVERSIONS[avro_type.logical].format(int(default))
            if avro_type.logical
            else quote_literal(str(default))
        )
    return f"cast({value} AS {avro_type.spark_type})"


def _has_floats(avro_type: AvroType) -> bool:
    child_types = (
        [avro_type.item]
        if avro_type.item
        else [field.type for field in avro_type.members]
    )
    return avro_type.kind in ("float", "double") or any(map(_has_floats, child_types))
