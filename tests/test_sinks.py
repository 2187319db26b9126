"""Test file sinks, catalog tables, transactional tables and topic logs."""

import zlib
from unittest.mock import MagicMock, patch

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from logwharf.jobs.maintenance import merge_files
from logwharf.operators import ordered
from logwharf.schemas import PAGEVIEW_ROW_SCHEMA
from logwharf.session import overridden
from logwharf.sinks.catalog import CatalogTable
from logwharf.sinks.folders import partition_value_sql, insert, read_inserted
from logwharf.sinks.hudi import HudiTable, build_sort_key
from logwharf.sinks.keyed_table import KeyedTable, MergeRule, open_table
from logwharf.sinks.table import COMPACTION_THRESHOLD, Table, by_day
from logwharf.sinks.targets import append_to
from logwharf.sinks.topic_log import TopicLog
from logwharf.small_tables import create_local_df
from logwharf.sources.topics import FileLog
from logwharf.storage import ConcurrentWriteError, Folder, unique_name
from tests.support import (
    EDGE_CASE_PAGE_IDS,
    BASE_TIME,
    to_multiset,
    killed,
    get_physical_plan,
    make_views_df,
)

MINUTES_PER_DAY = 24 * 60
RANK_MERGE_RULE = MergeRule(["key"], ["rank"])


@pytest.fixture
def awkward_views(spark):
    return make_views_df(
        spark, [("u", page, 0) for page in (*EDGE_CASE_PAGE_IDS, None)]
    )


@pytest.fixture
def keyed(spark):
    return lambda *rows: create_local_df(
        spark, rows, "key string, rank int, value string"
    )


def test_insert_preserves_duplicates_and_all_partition_values(
    spark, path, awkward_views
):
    for _ in range(2):
        insert(awkward_views, path, partition_by="pageid")
    assert to_multiset(
        read_inserted(spark, path, PAGEVIEW_ROW_SCHEMA, "pageid")
    ) == to_multiset(awkward_views.union(awkward_views))


def test_catalog_table_create_is_idempotent_and_drop_keeps_files(spark, awkward_views):
    table = CatalogTable(spark, unique_name("views"))
    table.create(PAGEVIEW_ROW_SCHEMA, partition_by="pageid")
    table.append(awkward_views)
    table.create(PAGEVIEW_ROW_SCHEMA, partition_by="pageid")
    assert [
        column.name
        for column in spark.catalog.listColumns(table.name)
        if column.isPartition
    ] == ["pageid"]
    assert to_multiset(table.read().select(*PAGEVIEW_ROW_SCHEMA.names)) == to_multiset(
        awkward_views
    )
    assert [
        table.read().where(F.col("pageid") == page).count() for page in ("a", "")
    ] == [1, 1]

    old_folder = table.folder
    table.drop()
    assert not table.exists()
    assert all(old_folder.files_and_bytes())
    table.create(PAGEVIEW_ROW_SCHEMA, partition_by="pageid")
    assert table.read().isEmpty()


def test_catalog_table_recovers_partially_moved_batch(spark, path):
    table = CatalogTable(spark, unique_name("numbers"), path)
    df = spark.range(3).selectExpr("id", "id AS part")
    table.create(df.schema, partition_by="part")
    with killed("before", "_batches/"):
        table.append(df, {"step": 1})
    assert (table.progress, table.read().count()) == ({}, 0)
    with killed("after", "part=1"):
        table.append(df, {"step": 2})
    assert (table.progress, to_multiset(table.read())) == ({"step": 2}, to_multiset(df))


def test_catalog_table_compaction_preserves_rows_and_progress(spark, path):
    views_df = make_views_df(spark, [("u", page, 0) for page in ("a", "", None)])
    table = CatalogTable(spark, unique_name("views"), path)
    for step in range(3):
        append_to(table, views_df, {"step": step}, partition_by="pageid")
    original_rows = to_multiset(table.read())
    merge_files(table)
    assert (
        len(table.read().inputFiles()),
        to_multiset(table.read()),
        table.progress,
    ) == (3, original_rows, {"step": 2})
    assert CatalogTable(spark, "in_a_new_catalog", path).progress == {"step": 2}


def test_hudi_sort_key_preserves_multi_column_ordering(spark):
    sorted_rows = [
        (None, "z"),
        (-(2**63), None),
        (-1, ""),
        (-1, "a"),
        (-1, "a\0"),
        (-1, "b"),
        (16, ""),
        (2**62, ""),
    ]
    df = create_local_df(
        spark,
        [(*row, BASE_TIME) for row in sorted_rows[::-1]],
        "n long, text string, at timestamp",
    )
    assert [
        row[:2] for row in df.orderBy(build_sort_key(df, df.columns)).collect()
    ] == sorted_rows


def test_hudi_requires_kryo_and_reports_only_committed_progress(spark, path):
    with pytest.raises(ValueError, match="KryoSerializer"):
        HudiTable(MagicMock(), path, ["id"], ["id"])
    table = HudiTable(spark, path, ["id"], ["id"])
    with patch.object(
        DataFrameWriter, "save", side_effect=[None, OSError]
    ), pytest.raises(OSError):
        table.append(spark.range(1), {"step": 1})
        table.append(spark.range(1), {"step": 2})
    assert table.progress == {"step": 1}


def test_streaming_appends_keep_commit_folder_count_bounded(spark, path):
    table = Table(spark, path)
    for batch_id in range(COMPACTION_THRESHOLD + 4):
        append_to(table, spark.range(batch_id, batch_id + 1, 1, 1), {"batch": batch_id})
        assert len(table.commit.folders["0"]) <= COMPACTION_THRESHOLD
    assert to_multiset(table.read()) == to_multiset(
        spark.range(COMPACTION_THRESHOLD + 4)
    )


def test_catalog_table_schema_evolution_preserves_existing_data(spark, path):
    table = CatalogTable(spark, unique_name("numbers"))
    narrow_df = create_local_df(spark, [(1, "")], "n int, part string")
    CatalogTable(spark, table.name, f"{path} with spaces").create(
        narrow_df.schema, partition_by="part"
    )
    table.append(narrow_df)
    wide_df = create_local_df(
        spark, [("b", 2**40, True)], "part string, n long, new boolean"
    )
    with pytest.raises(ValueError, match="has no columns"):
        table.append(wide_df)
    table.widen(wide_df.schema)
    table.append(wide_df)
    assert to_multiset(table.read().select(*wide_df.columns)) == to_multiset(
        [("", 1, None), ("b", 2**40, True)]
    )


def test_drop_rejects_managed_table(spark):
    table = CatalogTable(spark, unique_name("managed"))
    spark.range(1).write.saveAsTable(table.name)
    with pytest.raises(ValueError, match="managed table"):
        table.drop()


def test_table_supports_edge_case_partition_values(spark, path, awkward_views):
    table = Table(spark, path, partition_value_sql("pageid"))
    table.append(awkward_views)
    table.rewrite(
        awkward_views, lambda df: df.withColumn("viewtime", F.col("viewtime") + 1)
    )
    assert to_multiset(Table(spark, path).read()) == to_multiset(
        awkward_views.withColumn("viewtime", F.lit(1))
    )


def test_rewrite_preserves_other_partitions_and_earlier_snapshots(spark, path):
    table = Table(spark, path, by_day("ts"))
    table.append(
        make_views_df(
            spark,
            [
                ("u", "a", MINUTES_PER_DAY - 1),
                ("u", "b", MINUTES_PER_DAY),
                ("u", "c", MINUTES_PER_DAY + 1),
                ("u", "d", None),
            ],
        )
    )
    snapshot_df = table.read()
    table.rewrite(
        snapshot_df.where("pageid = 'b'"), lambda df: df.where("pageid != 'b'")
    )
    assert to_multiset(Table(spark, path).read().select("pageid")) == to_multiset(
        [("a",), ("c",), ("d",)]
    )
    assert snapshot_df.count() == 4
    (replaced_file,) = set(snapshot_df.inputFiles()) - set(table.read().inputFiles())
    assert [
        folder.removeprefix("file:") in replaced_file
        for folder in table.stale_folders()
    ] == [True]
    assert table.stale_folders(keep_commits=1) == []


def test_crash_before_commit_leaves_rows_and_progress_unchanged(spark, path):
    Table(spark, path).append(spark.range(3), {"step": 1})
    with patch.object(Folder, "publish", side_effect=OSError), pytest.raises(OSError):
        Table(spark, path).overwrite(spark.range(100), {"step": 2})
    reopened = Table(spark, path)
    assert (reopened.read().count(), reopened.progress) == (3, {"step": 1})
    reopened.append(spark.range(1), {"step": 2})
    assert to_multiset(
        reopened.history("step int").select("version", "noted.step")
    ) == to_multiset([(1, 1), (2, 2)])


def test_table_rejects_concurrent_write(spark, path):
    first_writer = Table(spark, path)
    second_writer = Table(spark, path)
    first_writer.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(spark.range(5))
    assert Table(spark, path).read().count() == 1


def test_append_adds_and_widens_columns_but_rejects_incompatible_types(spark, path):
    table = Table(spark, path)
    table.append(create_local_df(spark, [(1, "old")], "n int, gone string"))
    table.append(create_local_df(spark, [(2**40, True)], "n long, new boolean"))
    assert to_multiset(table.read()) == to_multiset(
        [(1, "old", None), (2**40, None, True)]
    )
    with pytest.raises(TypeError, match="column n"):
        table.append(create_local_df(spark, [("x",)], "n string"))


@pytest.mark.parametrize("count", [0, 1, 2, 5, 8])
def test_finds_latest_commit_without_directory_listing(spark, tmp_path, count):
    for version in range(1, count + 1):
        (tmp_path / str(version)).touch()
    assert Folder(spark, str(tmp_path)).last_in_series(str) == count


def test_file_compaction_preserves_rows_and_skips_large_files(spark, path):
    table = Table(spark, path, by_day("ts"))
    table.append(make_views_df(spark, [("u", "alone", MINUTES_PER_DAY)]))
    for minute in range(4):
        table.append(make_views_df(spark, [("u", "a", minute)] * 2))
    original_rows = to_multiset(table.read())
    merge_files(table, target_bytes=8)
    assert len(table.read().inputFiles()) == 5
    merge_files(table)
    merge_files(table)
    assert (
        len(table.read().inputFiles()),
        to_multiset(table.read()),
        table.commit.version,
    ) == (2, original_rows, 6)


@pytest.mark.parametrize("in_catalog", [False, True])
@pytest.mark.parametrize(
    "column, files, tasks", [("few", 3, 3), ("many", 200, 16), (None, 1, 1)]
)
def test_file_compaction_runs_in_parallel_and_writes_one_file_per_partition(
    spark, path, in_catalog, column, files, tasks
):
    df = spark.range(0, 400, 1, 1).selectExpr(
        "id", "string(id % 3) AS few", "string(id % 200) AS many"
    )
    table = (
        CatalogTable(spark, unique_name("numbers"), path)
        if in_catalog
        else Table(spark, path, column)
    )
    for step in range(2):
        append_to(table, df, {"step": step}, partition_by=column)
    with overridden(spark, {"spark.sql.shuffle.partitions": "16"}):
        merge_files(table)
    file_task_ids = [
        uri.rpartition("/part-")[2][:5] for uri in table.read().inputFiles()
    ]
    assert (len(file_task_ids), len(set(file_task_ids))) == (files, tasks)
    assert to_multiset(table.read().select(*df.columns)) == to_multiset(df.union(df))


@pytest.mark.parametrize("fold_after", [0, 1, 16])
@pytest.mark.parametrize(
    "later_batch_wins, winner", [(True, ("a", 3, "w")), (False, ("a", 5, "y"))]
)
def test_upserts_keep_one_row_per_key_at_any_compaction_threshold(
    spark, path, keyed, fold_after, later_batch_wins, winner
):
    table = KeyedTable(
        spark,
        path,
        MergeRule(["key"], ["rank"], later_batch_wins),
        fold_after=fold_after,
    )
    table.upsert(keyed(("a", 1, "x"), ("a", 5, "y"), ("b", 2, "z")))
    for _ in range(2):
        table.upsert(keyed(("a", 3, "w"), ("c", 1, "v")))
        assert to_multiset(open_table(spark, path).read()) == to_multiset(
            [winner, ("b", 2, "z"), ("c", 1, "v")]
        )
    assert ("Exchange" in get_physical_plan(table.read())) == (fold_after == 16)


def test_small_upserts_do_not_rewrite_large_partition_until_idle(spark, path, keyed):
    table = KeyedTable(
        spark, path, RANK_MERGE_RULE, slice_by="key = 'elsewhere'", fold_after=2
    )
    table.upsert(
        spark.range(20_000).selectExpr(
            "string(id) AS key", "0 AS rank", "sha1(string(id)) AS value"
        )
    )
    base_files = set(table.read().inputFiles())
    for rank in (1, 2, 3):
        table.upsert(keyed(("7", rank, "changed")))
    assert base_files < set(table.read().inputFiles())
    assert len(table.commit.folders["false"]) == 2

    for rank in (1, 2):
        table.upsert(keyed(("elsewhere", rank, "x")))
    assert len(table.commit.folders["false"]) == 1
    assert (table.read().count(), to_multiset(table.read().where("key = '7'"))) == (
        20_001,
        to_multiset([("7", 3, "changed")]),
    )


def test_tombstone_suppresses_late_rows_after_compaction(spark, path, keyed):
    table = KeyedTable(
        spark, path, MergeRule(["key"], ["rank"], deleted_if_null="value")
    )
    table.upsert(keyed(("a", 1, "x")))
    table.upsert(keyed(("a", 3, None)))
    merge_files(table)
    table.upsert(keyed(("a", 2, "late")))
    assert table.read().isEmpty()


def test_keyed_table_enforces_merge_rule(spark, path, keyed):
    with pytest.raises(AnalysisException, match="value"):
        KeyedTable(spark, path, RANK_MERGE_RULE, slice_by="value").upsert(
            keyed(("a", 1, "x"))
        )
    with pytest.raises(Exception, match="key key is null"):
        KeyedTable(spark, path, RANK_MERGE_RULE).upsert(keyed((None, 1, "x")))
    KeyedTable(spark, path, RANK_MERGE_RULE).upsert(keyed(("a", 1, "x")))
    for reopen in (
        lambda: Table(spark, path),
        lambda: KeyedTable(spark, path, MergeRule(["value"])),
    ):
        with pytest.raises(ValueError, match="merge rule"):
            reopen()


def test_topic_log_assigns_contiguous_offsets_across_batches_and_crashes(spark, path):
    def publish(*keys):
        rows = [(key, "v", BASE_TIME, 70_000 * i) for i, key in enumerate(keys)]
        records_df = create_local_df(
            spark,
            rows,
            "msg_key string, msg_value string, msg_timestamp timestamp, n long",
        )
        TopicLog(spark, path, "new-topic", 3).publish(records_df, ["n"], keep=["n"])

    publish("k", "k")
    with patch.object(Folder, "publish", side_effect=OSError), pytest.raises(OSError):
        publish("lost")
    publish("k")
    partition = zlib.crc32(b"k") % 3
    assert to_multiset(FileLog(spark, path).read_topic()) == to_multiset(
        [
            (b"k", b"v", "new-topic", partition, offset, BASE_TIME, 0)
            for offset in range(3)
        ]
    )
    with pytest.raises(ValueError, match="does not have 4 partitions"):
        TopicLog(spark, path, "new-topic", 4)


@pytest.mark.parametrize("copies", [0, 2, 30])
def test_topic_log_computes_end_offsets_without_rereading_duplicate_records(
    spark, path, monkeypatch, copies
):
    monkeypatch.setattr(ordered, "BLOCK_BITS", 3)
    rows = [
        ("k", "v", BASE_TIME, 1),
        ("k", None, None, 40),
        (None, "v", BASE_TIME, 2),
        ("k", "v", BASE_TIME, None),
    ]
    records_df = create_local_df(
        spark,
        rows * copies,
        "msg_key string, msg_value string, msg_timestamp timestamp, n long",
    )
    with patch(
        "logwharf.sinks.topic_log.read_files", side_effect=AssertionError("read back")
    ):
        for _ in range(2):
            TopicLog(spark, path, "new-topic", 3).publish(
                records_df, ["n"], repeated=True
            )
    end_offsets = [0, 0, 2 * copies]
    topic = TopicLog(spark, path, "new-topic", 3)
    end_offsets[zlib.crc32(b"k") % 3] += 4 * copies
    assert topic.progress["end_offsets"] == end_offsets
    positions = [
        (partition, offset)
        for partition, end in enumerate(end_offsets)
        for offset in range(end)
    ]
    assert to_multiset(
        topic.read().select("msg_partition", "msg_offset")
    ) == to_multiset(positions)
