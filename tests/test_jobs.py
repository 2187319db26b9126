"""Tests for batch job reruns, crash recovery and invalid records. The corrupt values are synthetic."""

from pathlib import Path
from unittest.mock import patch

import pytest

from logwharf.jobs import archive
from logwharf.jobs.incremental import (
    IncrementalIngest,
    initialize_page_counts,
    update_page_counts,
)
from logwharf.jobs.maintenance import (
    erase_visitors,
    merge_topic,
    reload_table,
    replace_day,
    upsert_batches_in_order,
)
from logwharf.jobs.topics import migrate_to_latest_schema
from logwharf.plans.inputs import Workspace
from logwharf.registry import SchemaRegistry
from logwharf.schemas import LANDED_RECORD_SCHEMA, SAVED_OFFSET_SCHEMA
from logwharf.sinks.catalog import CatalogTable
from logwharf.sinks.keyed_table import KeyedTable, MergeRule
from logwharf.sinks.quarantine import read_quarantine
from logwharf.sinks.table import Table, by_day
from logwharf.small_tables import create_local_df
from logwharf.sources.files import read_table
from logwharf.sources.payloads import FramedAvro
from logwharf.sources.topics import FileLog
from logwharf.storage import Folder, unique_name
from tests.support import (
    LONG_MAX,
    LONG_MIN,
    BASE_TIME,
    REGISTRY_ROWS,
    to_multiset,
    collect_by_offset,
    encode_frame,
    killed,
    at_minute,
    get_physical_plan,
    record,
    make_views_df,
    write_rows,
)

REGISTRY = SchemaRegistry(REGISTRY_ROWS)
FRAMED_PAGEVIEW = encode_frame(1, 5, "u", "p")


def crash_before_commit(job):
    with patch.object(Folder, "publish", side_effect=OSError), pytest.raises(OSError):
        job()


@pytest.fixture(params=["committed", "parquet"])
def target(spark, request):
    """Return the incremental ingest options for each table format."""
    return {
        "table_format": request.param,
        "database": Workspace(spark, "ingest").database(),
    }


def test_archiving_twice_duplicates_every_row(spark, log, path):
    records = [
        record(0, b"\xff", topic="a-b"),
        record(0, b"\xff", topic="a-b"),
        record(7, None, None, topic="a-b"),
    ]
    log.deliver(*records, record(1, b"other topic"))
    for _ in range(2):
        archive.copy_topic(log, "a-b", path)
    assert to_multiset(read_table(spark, f"{path}/a_b")) == to_multiset(records * 2)


def test_console_output_writes_no_table(log, path, capsys):
    log.deliver(record(4711, b"v"))
    archive.copy_topic(log, "pageviews", path, output="console")
    assert "4711" in capsys.readouterr().out
    assert not Path(path).exists()


@pytest.mark.parametrize("max_scans", [0, 8])
def test_ingests_each_topic_with_its_own_schema(
    spark, log, path, quarantine, monkeypatch, max_scans
):
    monkeypatch.setattr(archive, "MAX_SCANS_OF_LOG", max_scans)
    log.deliver(
        *[
            record(0, FRAMED_PAGEVIEW, topic=topic)
            for topic in ("pageviews", "pageviews-mobile", "../unregistered")
        ]
    )
    with pytest.raises(Exception, match="bad row: incompatible"):
        archive.land_all_topics(log, REGISTRY, path)
    assert not Path(path).exists()

    archive.land_all_topics(log, REGISTRY, path, quarantine)
    assert to_multiset(read_table(spark, f"{path}/pageviews")) == to_multiset(
        [(5, "u", "p", "direct", None, 0, 0, BASE_TIME)]
    )
    assert to_multiset(read_table(spark, f"{path}/pageviews_mobile")) == to_multiset(
        [(5, "u", "p", "unknown", 0, 0, BASE_TIME)]
    )
    assert read_quarantine(spark, quarantine).first().topic == "../unregistered"


def test_incremental_ingest_is_exactly_once_after_crash(
    spark, log, path, framed, quarantine
):
    def make_job():
        return IncrementalIngest(
            log, "pageviews", path, framed, partition_by="pageid", quarantine=quarantine
        )

    log.deliver(
        record(0, FRAMED_PAGEVIEW),
        record(0, FRAMED_PAGEVIEW),
        record(3, None),
        record(4, b"bad"),
    )
    make_job().run()
    assert make_job().offsets == {0: 5}

    log.deliver(
        record(0, FRAMED_PAGEVIEW),
        record(9, FRAMED_PAGEVIEW),
        record(2, FRAMED_PAGEVIEW, partition=1),
    )
    crash_before_commit(make_job().run)
    assert (make_job().offsets, make_job().table.read().count()) == ({0: 5}, 2)
    make_job().run()
    make_job().run()
    assert make_job().offsets == {0: 10, 1: 3}
    assert collect_by_offset(make_job().table.read(), "msg_offset") == [0, 0, 2, 9]
    assert collect_by_offset(read_quarantine(spark, quarantine), "msg_offset") == [4]


def test_spark_sql_reads_only_committed_runs(spark, log, path, framed):
    def run_ingest():
        IncrementalIngest(
            log,
            "pageviews-mobile",
            path,
            framed,
            table_format="parquet",
            database=database,
        ).run()

    def read_offsets():
        spark.catalog.refreshTable(f"{database}.pageviews_mobile")
        return collect_by_offset(
            spark.sql(f"SELECT * FROM {database}.pageviews_mobile"), "msg_offset"
        )

    database = Workspace(spark, "ingest").database()
    log.deliver(record(0, FRAMED_PAGEVIEW, topic="pageviews-mobile"))
    run_ingest()
    log.deliver(
        record(0, FRAMED_PAGEVIEW, topic="pageviews-mobile"),
        record(1, FRAMED_PAGEVIEW, topic="pageviews-mobile"),
    )
    with killed("before", "batch-"):
        run_ingest()
    assert read_offsets() == [0]
    with killed("after", "batch-"):
        run_ingest()
    assert read_offsets() == [0, 1]
    run_ingest()
    assert read_offsets() == [0, 1]


def test_invalid_value_fails_incremental_run_without_advancing_offsets(
    log, path, framed
):
    log.deliver(record(0, FRAMED_PAGEVIEW), record(1, b"bad"))
    with pytest.raises(Exception, match="bad row: too_short"):
        IncrementalIngest(log, "pageviews", path, framed).run()
    assert IncrementalIngest(log, "pageviews", path, framed).offsets == {}


def test_offsets_never_move_backwards(spark, log, path, framed):
    saved_offsets_df = create_local_df(
        spark,
        [("ingest-pageviews", "pageviews", partition, 5) for partition in (0, 1)],
        SAVED_OFFSET_SCHEMA,
    )
    log.deliver(record(2, FRAMED_PAGEVIEW), record(8, FRAMED_PAGEVIEW, partition=1))
    for _ in range(2):
        IncrementalIngest(
            log, "pageviews", path, framed, saved_offsets=saved_offsets_df
        ).run()
    resumed_job = IncrementalIngest(log, "pageviews", path, framed)
    assert (resumed_job.offsets, resumed_job.table.read().count()) == ({0: 5, 1: 9}, 1)


def test_catch_up_is_resumable(log, path, framed):
    log.deliver(
        *[
            record(offset, FRAMED_PAGEVIEW)
            for offset in (0, 1, 1, 70_000, 70_005, 900_000)
        ],
        record(4, None, partition=1),
    )
    initial_job = IncrementalIngest(log, "pageviews", path, framed)
    assert initial_job.largest_backlog() == 5
    initial_job.catch_up(records_per_run=2, max_runs=1)
    resumed_job = IncrementalIngest(log, "pageviews", path, framed)
    resumed_job.catch_up()
    assert to_multiset(resumed_job.history()) == to_multiset(
        [
            (1, 0, 2, 0, 2, 3, 3),
            (1, 1, 1, 4, 5, 1, 0),
            (2, 0, 2, 70_000, 70_006, 2, 2),
            (3, 0, 1, 900_000, 900_001, 1, 1),
        ]
    )


def test_quarantine_replay_evolves_table_after_late_schema_registration(
    log, path, quarantine, tmp_path, target
):
    decoder = FramedAvro(str(tmp_path / "growing registry"))
    write_rows(decoder.registry_path, "schema_registry", REGISTRY_ROWS[:1])
    log.deliver(
        record(0, FRAMED_PAGEVIEW),
        *[record(1, encode_frame(2, 6, "u", "p", "search"))] * 2,
        record(2, b"bad"),
    )
    job = IncrementalIngest(
        log, "pageviews", path, decoder, quarantine=quarantine, **target
    )
    with killed("before", "_commits|batch-"):
        job.run()
    job.run()
    write_rows(decoder.registry_path, "schema_registry", REGISTRY_ROWS[1:2])
    for _ in range(2):
        job.replay_quarantine()
    assert collect_by_offset(job.table.read(), "referrer") == [
        "direct",
        "search",
        "search",
    ]
    assert job.table.read().where("referrer = 'direct'").count() == 1


def test_page_counts_include_each_record_exactly_once(spark, log, path, framed):
    initialize_page_counts(
        Table(spark, path),
        make_views_df(spark, [("u", "p", 0), ("u", "q", 0), ("u", None, 0)]),
    )
    log.deliver(
        record(0, FRAMED_PAGEVIEW), record(0, FRAMED_PAGEVIEW), record(1, b"bad")
    )

    def update_counts():
        update_page_counts(Table(spark, path), log, "pageviews", framed)

    crash_before_commit(update_counts)
    for _ in range(2):
        update_counts()
        assert to_multiset(Table(spark, path).read()) == to_multiset(
            [("p", 3), ("q", 1)]
        )


@pytest.mark.parametrize(
    "repair, kept_offsets",
    [
        (
            lambda table, log, decoder: merge_topic(table, log, "pageviews", decoder),
            [2, 3, 3],
        ),
        (
            lambda table, log, decoder: replace_day(
                table, log, "pageviews", BASE_TIME.date(), decoder
            ),
            [1, 3, 3],
        ),
    ],
    ids=["merge", "backfill"],
)
def test_repairs_are_atomic_and_idempotent(
    spark, log, path, framed, repair, kept_offsets
):
    existing_records = [
        record(offset, "old", "k", at=at_minute(minute))
        for offset, minute in ((1, 0), (1, -1), (2, 0), (3, -1), (3, -1))
    ]
    Table(spark, path, by_day("msg_timestamp")).append(
        create_local_df(spark, existing_records, LANDED_RECORD_SCHEMA)
    )
    log.deliver(record(1, FRAMED_PAGEVIEW), record(1, FRAMED_PAGEVIEW), record(4, None))

    crash_before_commit(lambda: repair(Table(spark, path), log, framed))
    assert to_multiset(Table(spark, path).read()) == to_multiset(existing_records)
    new_records = [
        record(1, '{"viewtime":5,"userid":"u","pageid":"p","referrer":"direct"}', "k"),
        record(4, None, "k"),
    ]
    for _ in range(2):
        repair(Table(spark, path), log, framed)
        repaired_df = Table(spark, path).read()
        assert (
            collect_by_offset(repaired_df.where("msg_value = 'old'"), "msg_offset")
            == kept_offsets
        )
        assert to_multiset(
            repaired_df.where("msg_value IS DISTINCT FROM 'old'")
        ) == to_multiset(new_records)


def test_merge_prunes_days_outside_offset_range_without_join(spark, log, path, framed):
    existing_records = [
        record(offset, "old", "k", at=at_minute(minute))
        for offset, minute in ((1, -1), (5, 0), (9, 2000))
    ]
    existing_records += [
        record(5, "old", "k", partition=1, at=at_minute(-1)),
        record(5, "old", "k", topic="other", at=at_minute(-1)),
    ]
    table = Table(spark, path, by_day("msg_timestamp"))
    table.append(create_local_df(spark, existing_records, LANDED_RECORD_SCHEMA))
    log.deliver(record(5, None), record(6, None))
    with patch.object(table, "rewrite", wraps=table.rewrite) as rewrite_spy:
        merge_topic(table, log, "pageviews", framed)
    physical_plan = get_physical_plan(rewrite_spy.call_args.args[0])
    assert "Join" not in physical_plan and "FileScan" not in physical_plan
    assert to_multiset(table.read()) == to_multiset(
        [
            existing_records[0],
            *existing_records[2:],
            record(5, None, "k"),
            record(6, None, "k"),
        ]
    )


@pytest.mark.parametrize("partitions", [1, 70])
def test_merge_rewrites_only_days_with_matched_or_inserted_records(
    spark, log, path, framed, partitions
):
    def make_record_on_day(day, offset, partition=0):
        return record(
            offset,
            "old",
            None,
            partition,
            at=None if day is None else at_minute(day * 24 * 60),
        )

    wrong_day_records = [
        make_record_on_day(-1, LONG_MIN),
        make_record_on_day(-2, LONG_MAX),
        make_record_on_day(-2, LONG_MAX),
        make_record_on_day(None, 7, partitions - 1),
    ]
    # A null partition or offset never matches, and offset 8 falls in a gap in the topic's offsets.
    unmatched_records = [
        make_record_on_day(-1, 6),
        make_record_on_day(-3, 8),
        make_record_on_day(-3, 8),
        make_record_on_day(-3, None),
        make_record_on_day(-3, 7, None),
        make_record_on_day(0, None),
    ]
    table = Table(spark, path, by_day("msg_timestamp"))
    table.append(
        create_local_df(
            spark, wrong_day_records + unmatched_records, LANDED_RECORD_SCHEMA
        )
    )
    initial_commit = table.commit

    log.deliver(record(0, FRAMED_PAGEVIEW, topic="other"))
    merge_topic(table, log, "pageviews", framed)
    assert table.commit == initial_commit

    partition_offsets = [
        (0, LONG_MIN),
        (0, LONG_MAX),
        (0, None),
        (None, 7),
        (99, None),
        *((p, 7) for p in range(partitions)),
    ]
    new_records = [
        record(offset, None, None, partition) for partition, offset in partition_offsets
    ]
    log.deliver(*new_records, *new_records)
    merge_topic(table, log, "pageviews", framed)
    assert to_multiset(table.read()) == to_multiset(unmatched_records + new_records)
    assert [
        day
        for day, folder_names in initial_commit.folders.items()
        if table.commit.folders.get(day) == folder_names
    ] == ["2025-02-28"]


def test_upsert_applies_batches_in_numeric_order_and_resumes(spark, path):
    batches_df = create_local_df(
        spark,
        [("a", 5, 9), ("a", 1, 10), ("b", 1, 10), ("b", 0, 11)],
        "key string, rank int, batch int",
    )
    table = KeyedTable(spark, path, MergeRule(["key"], ["rank"], later_batch_wins=True))
    upsert_batches_in_order(table, batches_df.where("batch < 11"), "batch")
    upsert_batches_in_order(table, batches_df, "batch")
    assert (to_multiset(table.read()), table.commit.version) == (
        to_multiset([("a", 1, 10), ("b", 0, 11)]),
        3,
    )


def test_upsert_accepts_new_rows_in_latest_batch_and_rejects_older_batch(spark, path):
    def upsert_rows(*rows):
        upsert_batches_in_order(
            table,
            create_local_df(spark, rows, "key string, rank int, batch int"),
            "batch",
        )

    table = KeyedTable(spark, path, MergeRule(["key"], ["rank"], later_batch_wins=True))
    upsert_rows(("a", 1, 10))
    upsert_rows(("a", 1, 10), ("b", 1, 10))
    with pytest.raises(ValueError, match=r"\['9'\] are older than 10"):
        upsert_rows(("a", 5, 9), ("c", 1, 11))
    assert to_multiset(table.read()) == to_multiset([("a", 1, 10), ("b", 1, 10)])


def test_repeated_visitor_erasure_is_noop(spark, log, path):
    table = Table(spark, path)
    table.append(
        make_views_df(
            spark,
            [(user, "p", 0) for user in ("gone", "back", "blank", "unknown", None)],
        )
    )
    log.deliver(
        record(0, None, b"gone"),
        record(1, None, b"back"),
        record(2, b"x", b"back"),
        record(3, b"", b"blank"),
    )
    for _ in range(2):
        erase_visitors(table, log.read_topic())
    assert to_multiset(table.read().select("userid")) == to_multiset(
        [("back",), ("blank",), ("unknown",), (None,)]
    )
    assert table.commit.version == 2


def test_failed_reload_leaves_table_unchanged(spark, log, path, framed):
    log.deliver(record(0, FRAMED_PAGEVIEW))
    table = CatalogTable(spark, unique_name("landed"), path)
    reload_table(table, log, "pageviews", framed)
    reload_table(table, log, "pageviews", framed)
    log.deliver(record(1, b"bad"))
    with pytest.raises(Exception, match="bad row: too_short"):
        reload_table(table, log, "pageviews", framed)
    assert table.read().count() == 1


def test_schema_migration_is_idempotent(spark, log, path):
    log.deliver(
        record(0, FRAMED_PAGEVIEW),
        record(0, FRAMED_PAGEVIEW),
        record(1, encode_frame(-7, "p", 0, 1, 30, "u", 5)),
        record(2, None),
    )
    migrate_to_latest_schema(log, "pageviews", REGISTRY, f"{path}/once")
    migrate_to_latest_schema(
        FileLog(spark, f"{path}/once"), "pageviews", REGISTRY, f"{path}/twice"
    )
    expected = [
        encode_frame(300, 5, "u", "p", "direct", 0),
        encode_frame(300, 5, "u", "p", "direct", 1, 30),
        None,
    ]
    for name in ("once", "twice"):
        assert (
            collect_by_offset(read_table(spark, f"{path}/{name}"), "msg_value")
            == expected
        )
