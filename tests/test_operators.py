"""Test operators that shuffle against plain Python results on small inputs."""

import random
import zlib
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from logwharf.operators import joins, offsets, ordered
from logwharf.operators.counting import sliding_word_counts
from logwharf.operators.keyed import change_history, compact, latest_by_key, upsert
from logwharf.operators.ordered import (
    with_preceding_max,
    with_previous,
    with_row_number,
)
from logwharf.operators.profiles import with_profile_as_of
from logwharf.operators.topic_audits import (
    compute_consumer_lag,
    detect_offset_gaps,
    reconcile,
)
from logwharf.operators.visits import (
    aggregate_activity_spans,
    extract_transitions,
    sessionize_spans,
)
from logwharf.schemas import SAVED_OFFSET_SCHEMA, TEXT_LINE_SCHEMA
from logwharf.small_tables import create_local_df
from tests.support import (
    LONG_MAX,
    to_multiset,
    collect_by_offset,
    at_minute,
    get_physical_plan,
    record,
    make_records_df,
    make_views_df,
)


@pytest.mark.parametrize("block_bits", [0, 3, 20])
def test_blockwise_windows_match_sequential_scan_per_group(spark, block_bits):
    rng = random.Random(block_bits)
    rows, expected = [], []
    for group, size in (("hot", 150), ("warm", 12), ("single", 1)):
        preceding = []
        for position in sorted(rng.sample(range(-100, 200), size)):
            value = rng.choice([None, rng.randrange(1000)])
            rows.append((group, position, value))
            preceding_max = max((x for x in preceding if x is not None), default=None)
            expected.append(
                (
                    group,
                    position,
                    value,
                    preceding[-1] if preceding else None,
                    preceding_max,
                    len(preceding),
                )
            )
            preceding.append(value)
    window_args = (["group"], ["place"], F.shiftright("place", block_bits))
    df = create_local_df(spark, rows, "group string, place long, value long")
    df = with_previous(df, *window_args, "previous", F.col("value"))
    df = with_preceding_max(df, *window_args, "greatest", F.col("value"))
    assert to_multiset(with_row_number(df, *window_args, "number")) == to_multiset(
        expected
    )


def test_duplicates_get_contiguous_ordered_row_numbers(spark, monkeypatch):
    monkeypatch.setattr(ordered, "BLOCK_BITS", 2)
    positions = [1, 2, 2] + [5] * 11 + [6, 9, 9, 9, 9]
    df = create_local_df(
        spark, [("g", position) for position in positions], "group string, place long"
    )
    numbered_df = ordered.with_row_number_of_copies(
        df, ["group"], ["place"], ordered.block_id(F.col("place")), "n"
    )
    sorted_rows = numbered_df.orderBy("n").collect()
    assert [row.n for row in sorted_rows] == list(range(len(positions)))
    assert [row.place for row in sorted_rows] == positions


def test_new_offsets_preserve_source_order_when_duplicates_exceed_block_size(spark):
    source_df = spark.range(70_003).selectExpr(
        "'k' AS msg_key", "IF(id < 70002, least(id, 2), 3) AS msg_offset"
    )
    by_source_offset = offsets.with_new_positions(
        source_df, 3, ["msg_offset"], repeated=True
    ).groupBy("msg_offset")
    ranges_df = by_source_offset.agg(
        F.min("new_offset"), F.max("new_offset"), F.count_distinct("new_offset")
    )
    assert to_multiset(ranges_df) == to_multiset(
        [(0, 0, 0, 1), (1, 1, 1, 1), (2, 2, 70_001, 70_000), (3, 70_002, 70_002, 1)]
    )


@pytest.mark.parametrize("copies", [0, 1, 40])
def test_partition_and_offset_assignment_handles_duplicates_and_nulls(
    spark, monkeypatch, copies
):
    monkeypatch.setattr(ordered, "BLOCK_BITS", 3)
    edge_cases = [
        (None, None, -9),
        (None, "v", 2),
        ("", "", 3),
        ("k", None, 4),
        ("k", "v", 20),
        ("k", "v", 20),
    ]
    rows = sorted(edge_cases * copies, key=lambda row: row[2])
    next_offsets = Counter()
    expected = []
    for key, value, offset in rows:
        partition = (offset if key is None else zlib.crc32(key.encode())) % 3
        expected.append((key, value, offset, partition, next_offsets[partition]))
        next_offsets[partition] += 1
    source_df = create_local_df(
        spark, rows, "msg_key string, msg_value string, msg_offset long"
    )
    assert to_multiset(
        offsets.with_new_positions(source_df, 3, ["msg_offset"], repeated=True)
    ) == to_multiset(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "SMALL_BYTES", 0)
    key_expr = (
        "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN -1 WHEN 2 THEN id ELSE 4 END AS key"
    )
    skewed_df = spark.range(3000).selectExpr(key_expr, "id")
    lookup_df = spark.range(0, 3000, 4).selectExpr("id AS key", "-id AS value")
    joined_df = joins.look_up(skewed_df, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(skewed_df.join(lookup_df, "key", how))


def test_compaction_selects_latest_record_before_dropping_tombstones(spark):
    writes = [
        (b"a", b"1"),
        (b"b", b""),
        (b"c", b"3"),
        (b"c", None),
        (None, b"keyless"),
        (b"c", b"again"),
    ]
    records_df = make_records_df(
        spark,
        [record(offset, value, key) for offset, (key, value) in enumerate(writes)],
    )
    assert collect_by_offset(
        compact(records_df.where("msg_offset < 5")), "msg_offset"
    ) == [0, 1]
    assert collect_by_offset(compact(records_df), "msg_offset") == [0, 1, 5]
    assert to_multiset(compact(compact(records_df))) == to_multiset(compact(records_df))


def test_latest_by_key_ranks_null_lowest_and_returns_entire_rows(spark):
    rows = [
        ("a", None, "z"),
        ("a", -5, None),
        ("b", 1, "x"),
        ("b", 1, "y"),
        ("c", None, None),
    ]
    latest_df = latest_by_key(
        create_local_df(spark, rows, "key string, rank int, value string"),
        ["key"],
        ["rank"],
    )
    assert to_multiset(latest_df) == to_multiset(
        [("a", -5, None), ("b", 1, "y"), ("c", None, None)]
    )


def test_upsert_replaces_existing_rows_even_if_incoming_row_is_older(spark):
    schema = "key string, rank int, value string"
    existing_df = create_local_df(
        spark, [("a", 5, "y"), ("a", 6, "y"), ("b", 2, "z"), ("b", 2, "z")], schema
    )
    batch_df = create_local_df(
        spark, [("a", 3, "w"), ("a", 1, "x"), ("c", 1, "v")], schema
    )
    merged_df = upsert(existing_df, batch_df, ["key"], ["rank"])
    assert to_multiset(merged_df) == to_multiset(
        [("a", 3, "w"), ("b", 2, "z"), ("b", 2, "z"), ("c", 1, "v")]
    )
    assert to_multiset(upsert(merged_df, batch_df, ["key"], ["rank"])) == to_multiset(
        merged_df
    )


def test_change_history_spans_offset_blocks(spark):
    values = [None, b"a", b"a", b"", None, None, b"a"]
    changes_df = change_history(
        make_records_df(
            spark, [record(40_000 * n, value) for n, value in enumerate(values)]
        )
    )
    expected = [
        (40_000, "insert", 120_000),
        (120_000, "update", 160_000),
        (160_000, "delete", 240_000),
    ]
    assert to_multiset(
        changes_df.select("msg_offset", "change", "until_offset")
    ) == to_multiset([*expected, (240_000, "insert", None)])


@pytest.mark.parametrize("max_spelled_out", [1, 2, 64])
@pytest.mark.parametrize("stop", [None, {}, {0: 3, 1: 4}, {0: 3, 2: 1, 9: 5}])
def test_offset_bounds_select_same_rows_via_filter_or_join(
    spark, monkeypatch, max_spelled_out, stop
):
    monkeypatch.setattr(offsets, "MAX_SPELLED_OUT", max_spelled_out)
    start = {0: 1, 1: 3, 7: 0}
    positions = [(partition, offset) for partition in range(3) for offset in range(5)]
    records_df = make_records_df(
        spark,
        [record(offset, b"v", partition=partition) for partition, offset in positions],
    )
    expected = [
        (p, o)
        for p, o in positions
        if o >= start.get(p, 0) and (stop is None or o < stop.get(p, 0))
    ]
    assert to_multiset(
        offsets.filter_by_offsets(records_df, start, stop).select(
            "msg_partition", "msg_offset"
        )
    ) == to_multiset(expected)


def test_detects_offset_gaps_at_bitmap_word_and_block_boundaries(spark):
    log_offsets = [0, 1, 62, 63, 64, 127, 129, 2**22 - 1, 2**22, 2**40, LONG_MAX]
    gaps_df = detect_offset_gaps(
        make_records_df(spark, [record(offset, None) for offset in log_offsets * 2])
    )
    expected = [
        (low + 1, high - 1, high - low - 1)
        for low, high in zip(log_offsets, log_offsets[1:])
        if high > low + 1
    ]
    assert to_multiset(
        gaps_df.select("gap_start", "gap_end", "missing")
    ) == to_multiset(expected)


def test_consumer_lag_counts_records_not_offsets(spark):
    records_df = make_records_df(
        spark,
        [record(offset, None, at=at_minute(-offset)) for offset in (3, 10, 10, 500)],
    )
    offset_by_group = {"early": 0, "in gap": 4, "done": 501}
    saved_offsets = [
        (group, "pageviews", 0, offset) for group, offset in offset_by_group.items()
    ] + [("other", "pageviews", 1, 9)]
    assert to_multiset(
        compute_consumer_lag(
            records_df, create_local_df(spark, saved_offsets, SAVED_OFFSET_SCHEMA)
        ).drop("topic")
    ) == to_multiset(
        [
            ("early", 0, 0, 501, 3, at_minute(-500)),
            ("in gap", 0, 4, 501, 2, at_minute(-500)),
            ("done", 0, 501, 501, 0, None),
            ("other", 0, None, 501, 3, at_minute(-500)),
            ("other", 1, 9, None, 0, None),
        ]
    )


def test_reconcile_classifies_all_six_statuses(spark):
    log_df = make_records_df(
        spark, [record(offset, b"v") for offset in (2, 2, 3, 4, 6, 9)]
    )
    table_df = make_records_df(
        spark, [record(offset, b"v") for offset in (1, 2, 3, 3, 5, 6)]
    )
    assert to_multiset(
        reconcile(log_df, table_df).select(
            "status", "positions", "first_offset", "table_rows"
        )
    ) == to_multiset(
        [
            ("expired", 1, 1, 1),
            ("landed", 2, 2, 2),
            ("doubled", 1, 3, 2),
            ("missing", 1, 4, 0),
            ("unexpected", 1, 5, 1),
            ("pending", 1, 9, 0),
        ]
    )


def test_as_of_join_returns_profile_valid_at_view_time(spark):
    updates = [
        record(9, b"loses the tie", b"u", partition=0, at=at_minute(10)),
        record(1, b"first", b"u", partition=1, at=at_minute(10)),
        record(2, None, b"u", at=at_minute(5000)),
        record(3, b"", b"u", at=at_minute(5001)),
    ]
    views = [("u", "p", minute) for minute in (9, 10, 4000, 4000, 5000, 9000, None)] + [
        (None, "p", 20),
        ("U", "p", 20),
    ]
    joined_df = with_profile_as_of(
        make_views_df(spark, views), make_records_df(spark, updates)
    )
    profiles = [None, "first", "first", "first", None, "", None, None, None]
    expected = [
        (user, minute and at_minute(minute), profile)
        for (user, _, minute), profile in zip(views, profiles)
    ]
    assert to_multiset(joined_df.select("userid", "ts", "profile")) == to_multiset(
        expected
    )


def test_session_continues_after_gap_of_exactly_thirty_minutes(spark):
    valid_views = [
        ("u", "b", 45),
        ("u", "a", 45),
        ("u", "a", 45),
        ("u", "c", 75),
        ("u", "d", 105.001),
        ("v", "a", 76),
    ]
    views_df = make_views_df(spark, [*valid_views, (None, "a", 1), ("u", "a", None)])
    assert to_multiset(
        extract_transitions(views_df).select("from_page", "to_page")
    ) == to_multiset([("a", "b"), ("b", "c")])
    assert to_multiset(
        sessionize_spans(aggregate_activity_spans(views_df))
    ) == to_multiset(
        [
            ("u", at_minute(45), at_minute(75), 4),
            ("u", at_minute(105.001), at_minute(105.001), 1),
            ("v", at_minute(76), at_minute(76), 1),
        ]
    )


def test_sliding_window_includes_start_and_excludes_end(spark):
    lines_df = create_local_df(spark, [(at_minute(10), "a a")], TEXT_LINE_SCHEMA)
    counts_df = sliding_word_counts(
        lines_df, timedelta(minutes=10), timedelta(minutes=5)
    )
    assert to_multiset(counts_df) == to_multiset(
        [(at_minute(5), "a", 2), (at_minute(10), "a", 2)]
    )
