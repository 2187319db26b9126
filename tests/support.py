"""Helpers for building small test inputs and comparing results. All records built here are synthetic."""

import json
import re
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from logwharf.plans.inputs import TABLES
from logwharf.schemas import ENVELOPE_SCHEMA, PAGEVIEW_ROW_SCHEMA
from logwharf.small_tables import create_local_df
from logwharf.sources.topics import FileLog
from logwharf.storage import Folder

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
BASE_TIME = datetime(2025, 3, 3, tzinfo=UTC)

# Page IDs that do not round-trip as unescaped partition directory names.
EDGE_CASE_PAGE_IDS = [
    *(
        "",
        " ",
        "a ",
        " a",
        "a",
        "A",
        "a/b",
        "a=b",
        "50%",
        "%41",
        "..",
        "01",
        "1",
        "null",
        "~x",
        "*",
        "{a,b}",
    ),
    *(
        "Pa\u0301ge",
        "P\xe1ge",
        "tab\tbed",
        "line\n",
        "x" * 400,
        "__HIVE_DEFAULT_PARTITION__",
    ),
]


def at_minute(minutes: float) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes)


def avro_long(value: int) -> bytes:
    zigzag = 2 * value if value >= 0 else -2 * value - 1
    encoded = b""
    while zigzag > 127:
        zigzag, low_bits = divmod(zigzag, 128)
        encoded += bytes([128 + low_bits])
    return encoded + bytes([zigzag])


def avro(*values: int | str | bytes) -> bytes:
    """Encode integers (including union branch indices), strings and bytes as concatenated Avro binary."""
    raw_values = [
        value.encode() if isinstance(value, str) else value for value in values
    ]
    return b"".join(
        avro_long(value) if isinstance(value, int) else avro_long(len(value)) + value
        for value in raw_values
    )


def encode_frame(schema_id: int, *values: int | str | bytes) -> bytes:
    return b"\0" + schema_id.to_bytes(4, "big", signed=True) + avro(*values)


def schema(*fields: tuple) -> str:
    """Build an Avro record schema from ``(name, type)`` and ``(name, type, default)`` tuples."""
    field_defs = [dict(zip(("name", "type", "default"), field)) for field in fields]
    return json.dumps({"type": "record", "name": "Example", "fields": field_defs})


VIEWTIME = ("viewtime", {"type": "long", "unit": "ms"})
USERID = ("userid", "string")
PAGEID = ("pageid", "string")
REFERRER = ("referrer", "string", "direct")
REGISTRY_ROWS = [
    (1, "pageviews-value", 1, schema(VIEWTIME, USERID, PAGEID)),
    (2, "pageviews-value", 2, schema(VIEWTIME, USERID, PAGEID, REFERRER)),
    (
        -7,
        "pageviews-value",
        3,
        schema(
            PAGEID, ("seen", "boolean"), ("dwell_ms", ["null", "int"]), USERID, VIEWTIME
        ),
    ),
    (
        300,
        "pageviews-value",
        4,
        schema(
            VIEWTIME, USERID, PAGEID, REFERRER, ("dwell_ms", ["null", "long"], None)
        ),
    ),
    (1, "pageviews-mobile-value", 1, schema(VIEWTIME, USERID, PAGEID)),
    (
        41,
        "pageviews-mobile-value",
        2,
        schema(VIEWTIME, USERID, PAGEID, ("device", "string", "unknown")),
    ),
    (512, "page-totals-value", 1, schema(PAGEID, ("count", "long"))),
]


def record(
    offset: int,
    value: bytes | None,
    key: bytes | None = b"k",
    partition=0,
    topic="pageviews",
    at=BASE_TIME,
):
    """Build a row matching the envelope schema."""
    return key, value, topic, partition, offset, at, 0


def make_records_df(spark, records) -> DataFrame:
    return create_local_df(spark, records, ENVELOPE_SCHEMA)


def make_records_df_from_values(spark, values) -> DataFrame:
    """Build a records DataFrame with the given values at consecutive offsets starting from 0."""
    return make_records_df(
        spark, [record(offset, value) for offset, value in enumerate(values)]
    )


def make_views_df(spark, views) -> DataFrame:
    """Build a pageview DataFrame from ``(userid, pageid, minute)`` tuples."""
    rows = [
        (0, user, page, None if minute is None else at_minute(minute))
        for user, page, minute in views
    ]
    return create_local_df(spark, rows, PAGEVIEW_ROW_SCHEMA)


def write_rows(table_dir: Path | str, table_name: str, rows) -> None:
    """Append one Parquet file using the input table's schema. The write is atomic because a stream may be watching the directory."""
    table_dir = Path(table_dir)
    arrow_schema = to_arrow_schema(TABLES[table_name])
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    pq.write_table(table, table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


class AppendableLog(FileLog):
    """A file log that tests can append records to between job runs."""

    def deliver(self, *records) -> None:
        write_rows(self.path, "framed_log", records)


@contextmanager
def killed(when: str, path_pattern: str):
    """Inject a failure "before" or "after" publishing a path matching ``path_pattern``, and assert that the block raises."""
    original_publish = Folder.publish

    def publish_or_fail(folder, staged, name):
        should_fail = re.search(path_pattern, folder.path_of(name))
        if not should_fail or when == "after":
            original_publish(folder, staged, name)
        if should_fail:
            raise OSError("killed")

    with patch.object(Folder, "publish", publish_or_fail), pytest.raises(
        Exception, match="killed"
    ):
        yield


def to_multiset(rows: DataFrame | pa.Table | list) -> Counter:
    """Convert rows to a multiset of tuples, with timezone-aware timestamps and doubles rounded to nine decimal places."""
    if not isinstance(rows, list):
        table = rows if isinstance(rows, pa.Table) else rows.toArrow()
        rows = zip(*[column.to_pylist() for column in table.columns])
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def collect_by_offset(records_df: DataFrame, column: str) -> list:
    """Collect one column in offset order, converting structs to tuples."""
    values = records_df.orderBy("msg_offset").select(column).toArrow()[0].to_pylist()
    return [
        tuple(value.values()) if isinstance(value, dict) else value for value in values
    ]


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.sql("SET timezone = 'UTC'")
        for name in TABLES:
            table_path = data_dir / f"{name}.parquet"
            if table_path.exists():
                conn.read_parquet(
                    str(table_path / "*.parquet" if table_path.is_dir() else table_path)
                ).create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: Path) -> None:
    expected = run_sql(sql, data_dir)
    assert actual_df.columns == expected.column_names
    assert to_multiset(actual_df) == to_multiset(expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
