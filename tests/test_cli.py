"""End-to-end tests that chain CLI commands into typical workflows. The corrupt value is synthetic."""

import pytest

from logwharf.cli import build_parser
from logwharf.sinks.keyed_table import open_table
from logwharf.sinks.quarantine import read_quarantine
from logwharf.sources.topics import FileLog
from logwharf.storage import unique_name
from logwharf.streaming.traffic import FinalHourlyCounts, read_sessions
from tests.support import (
    avro,
    to_multiset,
    collect_by_offset,
    encode_frame,
    at_minute,
    record,
    schema,
    write_rows,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner for the test session. Streaming commands run with --drain and a new checkpoint."""

    def run_command(command: str) -> None:
        if command.startswith(("stream-", "count-words")):
            command += f" --drain --checkpoint {tmp_path / unique_name('checkpoint')}"
        args = build_parser().parse_args(command.split())
        args.run(spark, args)

    return run_command


@pytest.fixture
def source(log, framed, quarantine):
    """Populate a small pageview topic and return the CLI options to read it."""
    log.deliver(
        record(0, encode_frame(1, 5, "u", "p")),
        record(1, encode_frame(2, 5, "u", "p", "r")),
        record(2, b"bad"),
    )
    return (
        f"--log {log.path} --registry {framed.registry_path} --quarantine {quarantine}"
    )


def test_produce_repartition_inspect_and_mirror(spark, run, tmp_path, capsys):
    (tmp_path / "lines.txt").write_text("a=1\nb=2\nb=\nc=3\nc=\nc=4\n")
    run(
        f"produce {tmp_path}/lines.txt letters {tmp_path}/topics --delimiter = --partitions 2"
    )
    run(
        f"repartition letters wide-letters {tmp_path}/topics --log {tmp_path}/topics --partitions 7"
    )
    run(f"stream-compacted wide-letters {tmp_path}/mirror --log {tmp_path}/topics")
    mirrored_df = (
        open_table(spark, f"{tmp_path}/mirror").read().select("msg_key", "msg_value")
    )
    assert to_multiset(mirrored_df) == to_multiset([(b"a", b"1"), (b"c", b"4")])
    run(f"inspect letters --log {tmp_path}/topics")
    assert capsys.readouterr().out.count("|letters|") == 6


def test_batch_commands(spark, run, source, log, path, quarantine, capsys):
    run(f"archive pageviews {path}/raw --log {log.path}")
    run(f"validate {source}")
    run(f"migrate pageviews {path}/migrated {source}")
    run(f"ingest-all {path}/all {source}")
    run(
        f"ingest pageviews {path}/typed {source} --records-per-run 2 --replay-quarantine"
    )
    counts = [
        spark.read.parquet(f"{path}/{name}").count()
        for name in ("raw/pageviews", "migrated", "all/pageviews")
    ]
    assert counts == [3, 2, 2]
    assert collect_by_offset(read_quarantine(spark, quarantine), "reason") == [
        "too_short"
    ]
    run(f"scan {path}/typed/pageviews --format committed")
    assert "direct" in capsys.readouterr().out


def test_append_repair_and_maintain_committed_table(spark, run, source, path, capsys):
    for _ in range(2):
        run(f"stream-append pageviews --table-path {path} {source}")
    run(f"merge-files {path}")
    assert open_table(spark, path).read().count() == 4
    run(f"merge pageviews {path} {source}")
    run(f"backfill pageviews 2025-03-03 {path} {source}")
    assert collect_by_offset(open_table(spark, path).read(), "msg_offset") == [0, 1]
    run(f"stale-folders {path} --keep-commits 0")
    assert len(capsys.readouterr().out.split()) == 4


def test_catalog_commands(spark, run, source, path):
    typed_table = unique_name("typed")
    landed_table = unique_name("landed")
    run(f"stream-typed pageviews --table {typed_table} --reader-version 2 {source}")
    assert collect_by_offset(spark.table(typed_table), "referrer") == ["direct", "r"]
    for attempt in range(2):
        run(
            f"rebuild pageviews --table {landed_table} --location {path}/{attempt} {source}"
        )
    assert spark.table(landed_table).count() == 2
    run(f"drop-table {landed_table}")
    assert not spark.catalog.tableExists(landed_table)


def test_streaming_commands_with_unframed_records(spark, run, log, path, tmp_path):
    (tmp_path / "view.avsc").write_text(
        schema(("pageid", "string"), ("userid", "string"), ("viewtime", "long"))
    )
    log.deliver(
        record(0, avro("p", "u", 5)),
        record(1, avro("p", "u", 5)),
        record(0, None, b"u", topic="profiles"),
    )
    source_options = f"--log {log.path} --schema {tmp_path}/view.avsc"
    run(f"stream-upsert pageviews {path} --keys msg_timestamp {source_options}")
    run(f"stream-distinct pageviews {path}/distinct {source_options}")
    run(f"stream-hourly-counts pageviews {path}/hourly {source_options}")
    run(f"stream-pageviews pageviews --table-path {path}/views {source_options}")
    run(f"erase profiles {path}/distinct --log {log.path}")
    expected_counts = {"pageviews": 1, "distinct": 0, "hourly": 1, "views": 2}
    assert {
        name: open_table(spark, f"{path}/{name}").read().count()
        for name in expected_counts
    } == expected_counts

    run(
        f"stream-republish pageviews json {path}/topics --partitions 5 {source_options}"
    )
    run(
        f"stream-page-counts pageviews counts {path}/topics --partitions 3 {source_options}"
    )
    published_df = FileLog(spark, f"{path}/topics").read_topic()
    assert to_multiset(published_df.groupBy("topic").count()) == to_multiset(
        [("json", 2), ("counts", 1)]
    )


def test_traffic_commands(spark, run, log, path):
    views = [
        record(offset, avro(5, "u", "p"), at=at_minute(minute))
        for offset, minute in enumerate((58, 61))
    ]
    log.deliver(*views, record(0, b"member", b"u", topic="profiles"))
    run(f"count-pages pageviews {path}/counts --log {log.path}")
    delivery_options = f"--grace-minutes 1 --delivered-at {at_minute(61).isoformat()}"
    run(
        f"stream-final-counts pageviews {path}/final {delivery_options} --log {log.path}"
    )
    run(f"stream-sessions pageviews {path}/sessions --idle-minutes 2 --log {log.path}")
    run(f"stream-enriched pageviews profiles {path}/enriched --log {log.path}")
    assert to_multiset(open_table(spark, f"{path}/counts").read()) == to_multiset(
        [("p", 2)]
    )
    assert to_multiset(
        FinalHourlyCounts(spark, f"{path}/final").published()
    ) == to_multiset([(at_minute(0), "p", 1)])
    assert read_sessions(spark, f"{path}/sessions").count() == 2
    assert to_multiset(
        open_table(spark, f"{path}/enriched").read().select("profile")
    ) == to_multiset([("member",)] * 2)


def test_load_and_promote_landed_files(spark, run, path, tmp_path):
    write_rows(
        tmp_path / "landed",
        "landed_records",
        [record(0, '{"viewtime":5,"userid":"u","pageid":"p"}', "k")],
    )
    views_table = unique_name("views")
    run(f"load {tmp_path}/landed {path} --by-day msg_timestamp")
    run(f"promote {tmp_path}/landed --table {views_table}")
    assert list(open_table(spark, path).commit.folders) == ["2025-03-03"]
    assert spark.table(views_table).first().viewtime == 5


@pytest.mark.parametrize(
    "command",
    [
        "count-words --quiet",
        "count-words-per-batch --quiet",
        "count-words-per-window --slide-minutes 10",
    ],
)
def test_counts_words_in_text_files(spark, run, path, tmp_path, command):
    (tmp_path / "lines.txt").write_text("a b a\n")
    run(f"{command} {tmp_path}/lines.txt {path}")
    assert to_multiset(
        open_table(spark, path).read().select("value", "count")
    ) == to_multiset([("a", 2), ("b", 1)])


def test_plan_command_saves_result(spark, run, odd_tables, path):
    run(f"plan basics.predicate_hit_rate {odd_tables} --save {path}")
    assert spark.read.parquet(path).first().total == 440
