"""Test models against closed-form results on small inputs and simple baselines on holdout data."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from logwharf.models.clusters import (
    cluster_visitors,
    build_page_index,
    segment_visitors,
)
from logwharf.models.forecast import forecast_hourly
from logwharf.models.next_page import fit_next_page, predict_next_page
from logwharf.models.page_rank import rank_pages
from logwharf.models.recommendations import recommend_pages
from logwharf.operators import joins
from logwharf.plans import models, traffic
from logwharf.plans.models import HOLDOUT_START
from logwharf.small_tables import create_local_df
from tests.support import BASE_TIME, to_multiset, at_minute, run_sql, make_views_df


@pytest.fixture(scope="module")
def data_dir(test_data):
    return str(test_data / "sf0.1")


@pytest.fixture(scope="module")
def history(data_dir):
    return pd.read_parquet(
        f"{data_dir}/pageview_history.parquet", columns=["userid", "pageid", "ts"]
    )


@pytest.fixture(params=["small tables", "large tables"])
def any_size(request, monkeypatch):
    if request.param == "large tables":
        monkeypatch.setattr(joins, "SMALL_BYTES", 0)


def solve_page_rank(pages, transition_counts, damping):
    """Compute the stationary PageRank scores by solving a linear system instead of iterating."""
    matrix = np.array(
        [
            [transition_counts.get((source, target), 0) for target in pages]
            for source in pages
        ],
        float,
    )
    matrix[matrix.sum(axis=1) == 0] = 1
    matrix /= matrix.sum(axis=1, keepdims=True)
    teleport = np.full(len(pages), (1 - damping) / len(pages))
    return dict(
        zip(pages, np.linalg.solve(np.eye(len(pages)) - damping * matrix.T, teleport))
    )


def test_page_rank_handles_dangling_nodes_self_loops_and_isolated_nodes(spark):
    clickstream = [
        ("u", page, minute) for minute, page in enumerate(["a", "a", "b", "a", "b", ""])
    ]
    views_df = make_views_df(
        spark, [*clickstream, ("u", "island", 100), (None, "unseen", 0)]
    )
    transition_counts = {("a", "a"): 1, ("a", "b"): 2, ("b", "a"): 1, ("b", ""): 1}
    scores = dict(rank_pages(views_df).collect())
    assert scores == pytest.approx(
        solve_page_rank(["a", "b", "", "island"], transition_counts, 0.85), abs=1e-12
    )


def test_page_rank_converges_on_edge_case_tables(spark, odd_tables):
    pages_sql = "SELECT DISTINCT pageid FROM pageview_history WHERE COLUMNS('userid|pageid|ts') IS NOT NULL"
    pages = run_sql(pages_sql, odd_tables)[0].to_pylist()
    transition_counts = {
        row[:2]: row[2]
        for row in to_multiset(run_sql(traffic.TRANSITIONS_SQL, odd_tables))
    }
    scores = dict(models.page_rank(spark, str(odd_tables)).collect())
    assert scores == pytest.approx(
        solve_page_rank(pages, transition_counts, 0.85), abs=1e-10
    )


def test_next_page_breaks_ties_by_lowest_id_and_falls_back_to_most_frequent_page(
    spark, any_size
):
    schema = "from_page string, to_page string"
    train_df = create_local_df(
        spark, [("a", "y"), ("a", "x"), ("", "z"), ("", "z")], schema
    )
    test_df = create_local_df(spark, [("a", "?"), ("", "?"), ("new", "?")], schema)
    predictions_df = predict_next_page(test_df, fit_next_page(train_df)).drop("to_page")
    assert to_multiset(predictions_df) == to_multiset(
        [("a", "x"), ("", "z"), ("new", "z")]
    )
    assert (
        predict_next_page(test_df, fit_next_page(train_df.limit(0)))
        .where("predicted_page IS NULL")
        .count()
        == 3
    )


def test_next_page_matches_or_beats_baseline_on_holdout(spark, data_dir, history):
    views = history.dropna().drop_duplicates().sort_values(["userid", "ts", "pageid"])
    transitions = views.join(views.groupby("userid").shift(-1), rsuffix="_next")
    transitions = transitions[
        transitions.ts_next - transitions.ts <= pd.Timedelta(minutes=30)
    ]
    holdout = transitions[transitions.ts >= HOLDOUT_START]
    baseline = (
        transitions[transitions.ts_next < HOLDOUT_START]
        .groupby("pageid")
        .pageid_next.agg(lambda pages: pages.mode()[0])
    )

    predictions = models.next_page_model(spark, data_dir).toArrow()
    expected = holdout[["userid", "ts", "pageid", "pageid_next"]].itertuples(
        index=False
    )
    assert to_multiset(predictions.drop_columns("predicted_page")) == to_multiset(
        list(expected)
    )
    hits = sum(
        row["actual_page"] == row["predicted_page"] for row in predictions.to_pylist()
    )
    assert hits >= (holdout.pageid.map(baseline) == holdout.pageid_next).sum()


def test_forecast_reproduces_weekly_seasonality_and_ignores_future_data(spark):
    week_minutes = 7 * 24 * 60
    schema = "hour_start timestamp, pageid string, count long"
    train_rows = [
        (at_minute(120 - weeks * week_minutes), page, count)
        for weeks in (1, 2, 3)
        for page, count in (("a", 6), ("", 1))
    ]
    out_of_window_rows = [
        (at_minute(0), "a", 999),
        (at_minute(0), "new", 5),
        (at_minute(-4 * week_minutes), "old", 5),
    ]
    forecast_df = forecast_hourly(
        create_local_df(spark, train_rows + out_of_window_rows, schema), BASE_TIME
    )
    assert forecast_df.count() == 2 * 168
    assert to_multiset(forecast_df.where("forecast != 0")) == to_multiset(
        [("a", at_minute(120), 6.0), ("", at_minute(120), 1.0)]
    )


def test_forecast_beats_mean_baseline_on_holdout_week(spark, data_dir, history):
    result = models.hourly_traffic_forecast(spark, data_dir).toArrow().to_pandas()
    baseline = history[history.ts < HOLDOUT_START].pageid.value_counts() / 504
    assert len(result) == 168 * len(baseline)
    holdout = history[history.ts.dt.floor("h").isin(result.hour_start)]
    assert result.actual.sum() == holdout.pageid.isin(baseline.index).sum()
    assert ((result.forecast - result.actual) ** 2).sum() < 0.7 * (
        (result.pageid.map(baseline) - result.actual) ** 2
    ).sum()


def test_recommends_all_unseen_pages_when_few_remain(spark, any_size):
    pages_by_user = {"crawler": "abcdefg", "busy": "abcde", "new": "a", "": "g"}
    views = [
        (user, page, 0) for user, pages in pages_by_user.items() for page in pages
    ] + [(None, "h", 0), ("new", None, 0)]
    recommendations = defaultdict(dict)
    for user, rank, page in recommend_pages(make_views_df(spark, views)).collect():
        recommendations[user][rank] = page
    assert {
        user: sorted(page_by_rank) for user, page_by_rank in recommendations.items()
    } == {
        "busy": [1, 2],
        "new": [1, 2, 3, 4, 5],
        "": [1, 2, 3, 4, 5],
    }
    for user, page_by_rank in recommendations.items():
        assert len(
            set(page_by_rank.values()) & set("abcdefg") - set(pages_by_user[user])
        ) == len(page_by_rank)


def test_recommendations_beat_popularity_baseline_on_holdout(spark, data_dir, history):
    views = history.dropna()
    train = views[views.ts < HOLDOUT_START]
    holdout = views[views.ts >= HOLDOUT_START]
    holdout_pairs = set(zip(holdout.userid, holdout.pageid))
    pages_by_user = train.groupby("userid").pageid.agg(set)
    popular_pages = (
        train.groupby("pageid")
        .userid.nunique()
        .sort_values(ascending=False, kind="stable")
        .index.tolist()
    )
    baseline = {
        (user, page)
        for user, seen in pages_by_user.items()
        for page in [p for p in popular_pages if p not in seen][:5]
    }

    recommendations = {
        (row.userid, row.pageid)
        for row in models.page_recommendations(spark, data_dir).collect()
    }
    assert Counter(user for user, _ in recommendations) == Counter(
        user for user, _ in baseline
    )
    assert recommendations.isdisjoint(zip(train.userid, train.pageid))
    assert len(recommendations & holdout_pairs) > 1.15 * len(baseline & holdout_pairs)


def test_visitors_with_same_page_distribution_share_a_segment(spark):
    pages_by_user = {"u": "ab", "twice u": "aabb", "": "c", "w": "ccc"}
    views = [
        (user, page, minute)
        for user, pages in pages_by_user.items()
        for minute, page in enumerate(pages)
    ]
    rows = segment_visitors(
        make_views_df(spark, [*views, *views, ("x", None, 0)])
    ).collect()
    segments = {row.userid: row.segment for row in rows}
    assert {row.userid: row.views for row in rows} == {
        user: len(pages) for user, pages in pages_by_user.items()
    }
    assert segments["u"] == segments["twice u"] != segments[""] == segments["w"]


def test_clustering_has_no_feature_collisions_at_high_cardinality(spark):
    users = ["a1", "a2", "a3", "b1", "b2", "b3"]
    rows = [(user, f"{user[0]}{page}", 1) for user in users for page in range(35_000)]
    weights_df = create_local_df(
        spark, rows, "userid string, pageid string, weight long"
    )
    assert sorted(
        build_page_index(weights_df).toArrow()["dimension"].to_pylist()
    ) == list(range(70_000))
    clustered_df = cluster_visitors(weights_df, F.sum("weight"), clusters=2, seed=1)
    assert sorted(
        to_multiset(clustered_df.selectExpr("left(userid, 1)", "cluster")).values()
    ) == [3, 3]
    assert clustered_df.select("cluster").distinct().count() == 2


def test_segments_converge_and_reduce_within_cluster_variance(spark, data_dir, history):
    views = history.dropna().drop_duplicates()
    page_shares = pd.crosstab(views.userid, views.pageid, normalize="index")
    segments = (
        models.visitor_segments(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("userid")
        .segment[page_shares.index]
    )
    centroids = page_shares.groupby(segments).mean()
    assert centroids.index.tolist() == list(range(6))
    sq_distances = ((page_shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(page_shares)), segments]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.97
    assert (
        assigned_sq_distances.sum()
        <= 0.93 * ((page_shares - page_shares.mean()) ** 2).to_numpy().sum()
    )
