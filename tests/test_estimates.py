"""Tests that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from logwharf.operators.sketches import (
    build_daily_visitor_sketches,
    estimate_frequent_values,
    estimate_rolling_visitors,
)
from logwharf.plans import traffic, words
from logwharf.plans.sql_parts import FRAMED_LOG_CTE
from tests.support import to_multiset, run_sql, make_views_df

MINUTES_PER_DAY = 24 * 60


@pytest.fixture(params=["captured", "odd"])
def data_dir(request, test_data, odd_tables):
    return test_data / "sf0.01" if request.param == "captured" else odd_tables


def assert_close_counts(estimated, exact):
    """Assert that the groups match and their counts (last column) differ by at most 5% or 2, whichever is larger."""
    estimated_counts, exact_counts = (
        {row[:-1]: row[-1] for row in to_multiset(result)}
        for result in (estimated, exact)
    )
    assert estimated_counts.keys() == exact_counts.keys()
    assert all(
        abs(estimated_counts[group] - count) <= max(2, 0.05 * count)
        for group, count in exact_counts.items()
    )


def assert_frequent_values_found(estimated, exact):
    estimated_counts = dict(list(to_multiset(estimated)))
    exact_counts = dict(list(to_multiset(exact)))
    error_bound = 0.001 * sum(exact_counts.values())
    assert {
        value for value, count in exact_counts.items() if count >= 2 * error_bound
    } <= estimated_counts.keys()
    assert all(
        exact_counts[value] >= error_bound
        and abs(count - exact_counts[value]) <= error_bound
        for value, count in estimated_counts.items()
    )


def test_visitors_per_page(spark, data_dir):
    sql = f"{FRAMED_LOG_CTE} SELECT pageid, count(*), count(DISTINCT userid) FROM views GROUP BY ALL"
    assert_close_counts(
        traffic.approx_visitors_per_page(spark, str(data_dir)), run_sql(sql, data_dir)
    )


def test_rolling_visitors(spark, data_dir):
    sql = """
    WITH seen AS (
        SELECT pageid, timezone('UTC', ts)::DATE AS day, userid FROM pageview_history WHERE userid IS NOT NULL
    )
    SELECT pageid, today.day, count(DISTINCT userid)
    FROM (SELECT DISTINCT pageid, day FROM seen) AS today JOIN seen USING (pageid)
    WHERE today.day - seen.day BETWEEN 0 AND 6 GROUP BY ALL
    """
    assert_close_counts(
        traffic.approx_rolling_visitors(spark, str(data_dir)), run_sql(sql, data_dir)
    )


def test_rolling_visitors_counts_empty_user_id_and_uses_seven_day_window(spark):
    views_df = make_views_df(
        spark,
        [
            ("", "p", 0),
            ("u", "p", 6 * MINUTES_PER_DAY),
            ("u", "p", 7 * MINUTES_PER_DAY),
            (None, "p", 8 * MINUTES_PER_DAY),
        ],
    )
    rolling_df = estimate_rolling_visitors(build_daily_visitor_sketches(views_df))
    assert [row.visitors for row in rolling_df.orderBy("view_date").collect()] == [
        1,
        2,
        1,
    ]


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    views_df = spark.range(300_000).selectExpr(
        "string(id) AS userid", "'p' AS pageid", "timestamp_seconds(0) AS ts"
    )
    sketches_df = build_daily_visitor_sketches(views_df)
    assert len(sketches_df.first().sketch) < 17_000
    assert estimate_rolling_visitors(sketches_df).first().visitors == pytest.approx(
        300_000, rel=0.03
    )


def test_frequent_words(spark, data_dir):
    exact = run_sql(words.WORD_TOTALS_SQL, data_dir)
    assert_frequent_values_found(
        words.approx_frequent_words(spark, str(data_dir)), exact
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 500 = 0 THEN 'at the limit' WHEN id % 1010 = 1 THEN 'too rare' ELSE string(id) END AS value"
    values_df = spark.range(500_000).selectExpr(value_expr)
    assert_frequent_values_found(
        estimate_frequent_values(values_df), values_df.groupBy("value").count()
    )


def test_delay_quantiles(spark, data_dir):
    sql = """
    SELECT timezone('UTC', ts)::DATE AS day, list_sort(list(epoch_ms(ts) - viewtime)) AS delays
    FROM pageview_history WHERE ts IS NOT NULL AND viewtime BETWEEN 1 AND 4e12 GROUP BY ALL
    """
    delays_by_day = {
        row["day"]: row["delays"] for row in run_sql(sql, data_dir).to_pylist()
    }
    estimates = traffic.approx_delay_quantiles(spark, str(data_dir)).collect()
    assert {day: view_count for day, view_count, *_ in estimates} == {
        day: len(delays) for day, delays in delays_by_day.items()
    }
    for day, view_count, *quantiles in estimates:
        for probability, delay in zip((0.5, 0.95, 0.99), quantiles):
            lower_rank = bisect_left(delays_by_day[day], delay)
            upper_rank = bisect_right(delays_by_day[day], delay)
            assert lower_rank < upper_rank
            assert (
                upper_rank >= (probability - 0.005) * view_count
                and lower_rank <= (probability + 0.005) * view_count
            )
