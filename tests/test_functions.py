"""Tests for column helpers and row-level operators."""

from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logwharf.functions.predicates import delivered_within, is_even
from logwharf.functions.text import tokens, utf8_text
from logwharf.functions.times import HOUR, floor_time, utc_date, utc_monday
from logwharf.operators.counting import hit_rate
from logwharf.operators.records import (
    CONNECTOR_COLUMNS,
    select_envelope_columns,
    parse_keyed_lines,
    with_constant,
)
from logwharf.schemas import ENVELOPE_SCHEMA, NUMBERED_LINE_SCHEMA, get_table_path
from logwharf.small_tables import create_local_df
from tests.support import (
    LONG_MAX,
    LONG_MIN,
    BASE_TIME,
    to_multiset,
    record,
    make_records_df,
)

UTF8_EDGE_BYTES = b"a\x00\x80\x90\xa0\xbf\xc0\xc3\xe0\xed\xf0\xf4\xff"


def evaluate(spark, column_fn, values, data_type):
    """Apply ``column_fn`` to a column of ``values`` and return the results in input order."""
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return df.select(column_fn(F.col("value"))).toArrow()[0].to_pylist()


def test_is_even(spark):
    cases = {
        1: False,
        2: True,
        3: False,
        0: True,
        -2: True,
        -3: False,
        LONG_MAX: False,
        LONG_MIN: True,
        None: None,
    }
    assert evaluate(spark, is_even, cases, "long") == list(cases.values())


def test_constant_column_is_not_nullable(spark):
    result_df = create_local_df(spark, [("ada",), (None,)], ["name"]).transform(
        with_constant
    )
    assert [(field.name, field.nullable) for field in result_df.schema] == [
        ("name", True),
        ("happy", False),
    ]
    assert to_multiset(result_df) == to_multiset(
        [("ada", "data is fun"), (None, "data is fun")]
    )


def test_tokens_drops_only_trailing_empty_strings(spark):
    cases = {
        "a b": ["a", "b"],
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a b  ": ["a", "b"],
        "": [""],
        "   ": [],
        "a\tb\t": ["a\tb\t"],
        "a\xa0": ["a\xa0"],
    }
    assert evaluate(spark, tokens, cases, "string") == list(cases.values())


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.sampled_from(UTF8_EDGE_BYTES)).map(bytes), min_size=50))
def test_invalid_utf8_is_replaced_as_unicode_recommends(spark, values):
    assert evaluate(spark, utf8_text, values, "binary") == [
        value.decode(errors="replace") for value in values
    ]


def test_time_helpers_use_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_000, UTC),
        datetime(2025, 3, 2, 23, 30, tzinfo=UTC),
    ]
    assert evaluate(spark, utc_date, timestamps, "timestamp") == [
        date(1969, 12, 31),
        date(2025, 3, 2),
    ]
    assert evaluate(spark, utc_monday, timestamps, "timestamp") == [
        date(1969, 12, 29),
        date(2025, 2, 24),
    ]
    assert evaluate(
        spark, lambda ts: floor_time(ts, HOUR), timestamps, "timestamp"
    ) == [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]


def test_hit_rate_counts_null_predicate_rows_in_total_only(spark):
    now_ms = int(BASE_TIME.timestamp() * 1000)
    viewtimes = [
        now_ms,
        now_ms - 1000,
        now_ms - 1001,
        now_ms + 1,
        LONG_MIN,
        LONG_MAX,
        None,
        None,
    ]
    views_df = create_local_df(
        spark,
        [(viewtime, BASE_TIME) for viewtime in viewtimes],
        "viewtime long, ts timestamp",
    )
    is_on_time = delivered_within(F.col("viewtime"), F.col("ts"), 1000)
    assert to_multiset(hit_rate(views_df, is_on_time, scale=4)) == to_multiset(
        [(2, 8, 1.0)]
    )
    assert to_multiset(hit_rate(views_df.limit(0), is_on_time)) == to_multiset(
        [(0, 0, None)]
    )


def test_keyed_lines_split_on_literal_delimiter(spark):
    lines_df = create_local_df(
        spark, enumerate(["a.*b.*c", "a.*", ".*b", "ab", ""]), NUMBERED_LINE_SCHEMA
    )
    expected = [(0, "a", "b.*c"), (1, "a", None), (2, None, "b"), (3, None, "ab")]
    assert to_multiset(parse_keyed_lines(lines_df, ".*")) == to_multiset(expected)


def test_envelope_accepts_connector_columns_and_rejects_invalid_schema(spark):
    records_df = make_records_df(spark, [record(0, b"v")])
    assert (
        select_envelope_columns(
            records_df.toDF(*CONNECTOR_COLUMNS).withColumn("headers", F.lit(1))
        ).columns
        == ENVELOPE_SCHEMA.names
    )
    with pytest.raises(
        ValueError, match="msg_key should be binary but is string; topic .* is missing"
    ):
        select_envelope_columns(
            records_df.withColumn("msg_key", F.lit("k")).drop("topic")
        )


def test_table_path_requires_valid_topic_name():
    assert get_table_path("base/", "page-views.v2") == "base/page_views.v2"
    for topic in ("", "..", "a/b", "a b"):
        with pytest.raises(ValueError, match="not a legal topic name"):
            get_table_path("base", topic)
