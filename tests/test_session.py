"""Test scratch storage, Spark config overrides and size limits."""

from pathlib import Path
from unittest.mock import MagicMock

import pytest

from logwharf import small_tables
from logwharf.scratch import materialized, get_checkpoint_dir
from logwharf.session import overridden
from logwharf.small_tables import broadcast_if_small, collect_metadata
from tests.support import to_multiset, get_physical_plan


def make_mock_session(master, checkpoint_dir):
    return_values = {
        "conf.get.return_value": checkpoint_dir,
        "sparkContext.getCheckpointDir.return_value": None,
    }
    return MagicMock(**return_values, **{"sparkContext.master": master})


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        get_checkpoint_dir(make_mock_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_session("yarn", None))


def test_materialized_context_removes_only_its_own_scratch_files(spark):
    with materialized(spark.range(2)) as outer_df:
        with materialized(spark.range(3)) as inner_df:
            files = [Path(uri.removeprefix("file:")) for uri in inner_df.inputFiles()]
            assert inner_df.count() == 3 and all(file.exists() for file in files)
        assert not any(file.exists() for file in files)
        assert outer_df.count() == 2


def test_overridden_config_is_restored_after_error(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with pytest.raises(KeyError), overridden(spark, overrides):
        raise KeyError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


def test_summary_is_materialized_and_broadcast_only_within_size_limit(
    spark, monkeypatch
):
    summary_df = spark.range(3)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for max_bytes, is_broadcast in ((1, False), (1 << 20, True)):
            monkeypatch.setattr(small_tables, "SMALL_BYTES", max_bytes)
            joined_df = spark.range(9).join(broadcast_if_small(summary_df), "id")
            assert (
                "Broadcast" in get_physical_plan(joined_df),
                bool(joined_df.inputFiles()),
            ) == (is_broadcast, True)
            assert to_multiset(joined_df) == to_multiset(summary_df)


def test_collect_metadata_raises_over_row_limit_instead_of_truncating(
    spark, monkeypatch
):
    monkeypatch.setattr(small_tables, "MAX_METADATA_ROWS", 2)
    with pytest.raises(ValueError, match="more than 2 topics"):
        collect_metadata(spark.range(3), "topics")
