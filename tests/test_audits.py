"""Tests for topic and landed-table audits against hand-computed results. Corrupt values are synthetic."""

import pytest

from logwharf.operators import schema_audits, topic_audits
from logwharf.operators.json_values import profile_json
from logwharf.operators.keyed import state_as_of
from logwharf.registry import SchemaRegistry
from logwharf.schemas import LANDED_RECORD_SCHEMA
from logwharf.small_tables import create_local_df
from tests.support import (
    BASE_TIME,
    REGISTRY_ROWS,
    to_multiset,
    encode_frame,
    at_minute,
    record,
    make_records_df,
)

REGISTRY = SchemaRegistry(REGISTRY_ROWS)


@pytest.fixture
def records(spark):
    """In partition 0, key ``a`` is written, redelivered, retried and updated, and ``b`` is deleted. In partition 1, ``a`` is deleted."""
    rows = [
        *[record(0, b"one", b"a")] * 2,
        record(1, b"one", b"a"),
        record(3, b"", b"b"),
        record(4, None, b"b", at=at_minute(2)),
        record(5, b"three", b"a", at=at_minute(2)),
        record(9, b"xy", None, at=at_minute(3)),
        record(7, None, b"a", partition=1, at=at_minute(4)),
        record(8, b"z", b"c", partition=1, at=at_minute(-1)),
    ]
    return make_records_df(spark, rows)


@pytest.mark.parametrize(
    "audit, expected",
    [
        (topic_audits.producer_retries, [(0, 5, 1, 2), (1, 1, 0, 1)]),
        (topic_audits.scattered_keys, [("a", 2, 1)]),
        (
            topic_audits.compaction_savings,
            [(0, 6, 18, 1, 6, 2 / 3), (1, 2, 3, 1, 2, 1 / 3)],
        ),
        (
            topic_audits.partition_profile,
            [(0, 6, 1, 0, 9, 2, 1, 1, 18, 0.75), (1, 2, 0, 7, 8, 2, 0, 1, 3, 0.25)],
        ),
        (
            topic_audits.hot_keys,
            [
                (0, 1, "a", 3, 0.5),
                (0, 2, "b", 2, 1 / 3),
                (1, 1, "a", 1, 0.5),
                (1, 2, "c", 1, 0.5),
            ],
        ),
        (
            topic_audits.timestamp_collisions,
            [(BASE_TIME, 3, 2, 2), (at_minute(2), 2, 1, 2)],
        ),
    ],
)
def test_topic_audits(records, audit, expected):
    assert to_multiset(audit(records).drop("topic")) == to_multiset(expected)


def test_distinct_payloads_respect_key_value_boundary_and_nulls(spark):
    payloads = [(b"b", b"a"), (b"", b"ab"), (None, b"ab"), (b"ab", None), (b"ab", b"")]
    records_df = make_records_df(
        spark, [record(offset, *payload) for offset, payload in enumerate(payloads)]
    )
    assert topic_audits.timestamp_collisions(records_df).first().distinct_payloads == 5


def test_state_as_of_reports_change_status_per_key(records):
    expected = [
        (0, 1, b"a", b"one", "changed"),
        (0, 3, b"b", b"", "deleted"),
        (1, 8, b"c", b"z", "same"),
    ]
    assert to_multiset(state_as_of(records, at_minute(2)).drop("topic")) == to_multiset(
        expected
    )


def test_version_usage_reads_only_headers(spark):
    rows = [record(0, encode_frame(2, 1))] * 2 + [
        record(1, encode_frame(2)),
        record(2, encode_frame(512)),
        record(3, encode_frame(9001)),
    ]
    usage_df = schema_audits.compute_schema_version_usage(
        make_records_df(spark, [*rows, record(4, b"\0")]), REGISTRY
    )
    expected = [(2, 2, True, 2, 11), (512, None, True, 1, 5), (9001, None, False, 1, 5)]
    assert to_multiset(usage_df.drop("topic", "record_date")) == to_multiset(expected)


def test_compatibility_checks_each_reader_version_against_each_record(spark):
    values = [
        encode_frame(1, 5, "u", "p"),
        encode_frame(2, 5, "u", "p", "r"),
        encode_frame(-7, "p", 0, 0, "u", 5),
    ]
    values += [encode_frame(512, "p", 1), b"bad"]
    records_df = make_records_df(
        spark, [record(offset, value) for offset, value in enumerate(values)] * 2
    )
    expected = [(1, 3, 1, 0, 2), (2, 3, 1, 2, 1), (3, 1, 3, 0, 0), (4, 3, 1, 3, 1)]
    assert to_multiset(
        schema_audits.compute_reader_compatibility(records_df, REGISTRY).drop("topic")
    ) == to_multiset(expected)


def test_profile_json_counts_values_by_field_and_type(spark):
    values = [
        '{"a": "replaced", "\\u0061": 1, "b": {"x": 1, "x": 2}}',
        ' {"a" : 1, "b": [1], "": null} ',
        '{"a": -9223372036854775808, "A": true}',
        '{"a": 9223372036854775808, "b": "\\u00e9"}',
        '{"a": 1.0, "b": "\xe9"}',
        '{"a": 1e2, "b": "e\u0301"}',
        *(
            "{}",
            None,
            "",
            "[]",
            "null",
            '{"a": 1} x',
            '{"a": 1},{}',
            '{"a": NaN}',
            "{'a': 1}",
            '"{}"',
        ),
    ]
    profile_df = profile_json(
        create_local_df(
            spark, [record(0, value, "k") for value in values], LANDED_RECORD_SCHEMA
        )
    )
    counts = [
        ("a", "integer", 3, 2),
        ("a", "number", 3, None),
        ("A", "boolean", 1, None),
        ("b", "object", 1, None),
    ]
    counts += [("b", "array", 1, None), ("b", "string", 3, 2), ("", "null", 1, None)]
    counts += [("", "tombstone", 1, None), ("", "invalid", 8, None)]
    group_key = "pageviews", BASE_TIME.date()
    assert to_multiset(profile_df) == to_multiset(
        [
            (*group_key, field, json_type, n, n / 16, distinct)
            for field, json_type, n, distinct in counts
        ]
    )
