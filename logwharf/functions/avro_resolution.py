"""Avro schema resolution, implemented as Spark SQL expressions over the output of ``extract_fields``."""

from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import Column

from logwharf.functions.avro_bytes import SIZED_KINDS, extract_fields
from logwharf.functions.avro_schema import Field, RecordSchema
from logwharf.functions.sql_text import case_when, is_in, named_struct


class SchemaResolution:
    """Builds expressions that decode ``msg_value`` with the writer schema identified by the ``schema_id`` column.

    Writer schemas share one slot per field name and type, so the query plan grows with the fields requested by
    ``reader_schemas`` rather than with the number of schema versions. Use it in three steps: expand the struct from
    ``found`` into columns, add the columns from ``values``, then evaluate the other methods' expressions.
    """

    def __init__(
        self,
        writer_schemas: Mapping[int, RecordSchema],
        reader_schemas: Iterable[RecordSchema],
    ):
        self._writers = writer_schemas
        names = {
            name
            for schema in reader_schemas
            for field in schema.fields
            for name in (field.name, *field.aliases)
        }
        field_keys = {
            (field.name, field.kind)
            for schema in writer_schemas.values()
            for field in schema.fields
        }
        self._slots = {
            key: slot
            for slot, key in enumerate(
                sorted(key for key in field_keys if key[0] in names)
            )
        }

    def found(self, header_size: int) -> Column:
        """Return a struct of the fields extracted from each payload, skipping its first ``header_size`` bytes."""
        return extract_fields(
            "msg_value", "schema_id", self._writers, list(self._slots), header_size
        )

    def values(self) -> list[str]:
        """Return a SQL expression for each slot's value. Column pruning avoids extracting unused strings."""
        return [
            f"{_slot_value_sql(slot, avro_type)} AS _field_{slot}"
            for (_, avro_type), slot in self._slots.items()
        ]

    def as_written(self, writer_schema: RecordSchema) -> str:
        """Return SQL for the record as a struct in its writer schema."""
        return named_struct(
            (field.name, f"_field_{self._slot(field)}")
            for field in writer_schema.fields
        )

    def as_read(self, reader_schema: RecordSchema) -> str:
        """Return SQL for the record as a struct in ``reader_schema``; only valid where ``resolves`` is true."""
        return named_struct(
            (field.name, self._resolved(field)) for field in reader_schema.fields
        )

    def resolves(self, reader_schema: RecordSchema) -> str:
        """Return a SQL predicate for compatibility with ``reader_schema``. Unions are checked by the branch written."""
        writer_ids_by_check = defaultdict(list)
        for writer_id, writer_schema in self._writers.items():
            checks = {
                self._check(writer_schema.source_of(field), field)
                for field in reader_schema.fields
            } - {"true"}
            if "false" not in checks:
                writer_ids_by_check[" AND ".join(sorted(checks)) or "true"].append(
                    writer_id
                )
        return case_when(
            [
                (is_in("schema_id", ids), check)
                for check, ids in writer_ids_by_check.items()
            ],
            "false",
        )

    def _slot(self, writer_field: Field) -> int:
        return self._slots[writer_field.name, writer_field.kind]

    def _check(self, writer_field: Field | None, reader_field: Field) -> str:
        if writer_field is None:
            return "true" if reader_field.has_default else "false"
        value_col = f"_value_{self._slot(writer_field)}"
        if not reader_field.accepts(writer_field.kind):
            return f"{value_col} IS NULL" if reader_field.nullable else "false"
        if reader_field.kind == "int":
            return f"coalesce({value_col} BETWEEN {-(2**31)} AND {2**31 - 1}, {reader_field.nullable})"
        return (
            f"{value_col} IS NOT NULL"
            if writer_field.nullable and not reader_field.nullable
            else "true"
        )

    def _resolved(self, reader_field: Field) -> str:
        writer_ids_by_expr = defaultdict(list)
        for writer_id, writer_schema in self._writers.items():
            writer_field = writer_schema.source_of(reader_field)
            if writer_field and reader_field.accepts(writer_field.kind):
                expr = f"try_cast(_field_{self._slot(writer_field)} AS {reader_field.spark_type})"
                needs_utf8_repair = (writer_field.kind, reader_field.kind) == (
                    "bytes",
                    "string",
                )
                writer_ids_by_expr[
                    f"make_valid_utf8({expr})" if needs_utf8_repair else expr
                ].append(writer_id)
        cases = [
            (is_in("schema_id", ids), expr) for expr, ids in writer_ids_by_expr.items()
        ]
        return case_when(
            cases, f"cast({reader_field.default_sql} AS {reader_field.spark_type})"
        )


def _slot_value_sql(slot: int, avro_type: str) -> str:
    if avro_type in SIZED_KINDS:
        bytes_expr = f"substring(msg_value, _start_{slot}, _value_{slot})"
        return (
            f"make_valid_utf8(string({bytes_expr}))"
            if avro_type == "string"
            else bytes_expr
        )
    return f"_value_{slot} = 1" if avro_type == "boolean" else f"_value_{slot}"
