"""Streaming tests covering multiple micro-batches, restarts and replays. The corrupt values are synthetic."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from logwharf.operators.records import decode_key_value_utf8
from logwharf.plans import words
from logwharf.schemas import PAGEVIEW_ROW_SCHEMA
from logwharf.sinks.console import write_to_console
from logwharf.sinks.keyed_table import open_table
from logwharf.sinks.micro_batches import StreamSettings
from logwharf.sinks.table import Table
from logwharf.sinks.topic_log import TopicLog
from logwharf.sources.files import stream_files
from logwharf.sources.lines import stream_lines
from logwharf.sources.payloads import FramedAvro, PlainAvro
from logwharf.sources.topics import FileLog
from logwharf.streaming import publishing, traffic, word_counts
from tests.support import (
    REGISTRY_ROWS,
    avro,
    to_multiset,
    collect_by_offset,
    encode_frame,
    killed,
    at_minute,
    record,
    write_rows,
)


def crash_after_commit(start_job, last_name=".json"):
    """Kill a job between the sink commit and Spark's checkpoint commit, forcing the batch to be replayed."""
    with killed("after", f"{last_name}$"):
        start_job().wait()


@pytest.fixture
def feed(tmp_path):
    """Return the input directory for a file-based streaming source."""
    return str(tmp_path / "feed")


def deliver_views(feed, *views):
    write_rows(
        feed,
        "pageview_history",
        [(0, user, page, at_minute(minute)) for user, page, minute in views],
    )


def test_running_counts_accumulate_across_replay(spark, feed, path, drain, capsys):
    def start_job():
        return word_counts.count_words_cumulatively(
            stream_lines(spark, feed), path, drain
        )

    Path(feed).mkdir()
    Path(feed, "1.txt").write_text("a b a\n")
    start_job().wait()
    Path(feed, "2.txt").write_text("b c\n")
    crash_after_commit(start_job)
    Path(feed, "3.txt").write_text("c\n")
    capsys.readouterr()
    for _ in range(2):
        start_job().wait()
    assert to_multiset(open_table(spark, path).read()) == to_multiset(
        [("a", 2), ("b", 2), ("c", 2)]
    )
    assert "|    a|    2|" in capsys.readouterr().out


def test_batch_counts_reset_each_second_and_include_late_lines(
    spark, feed, path, drain, capsys
):
    def start_job():
        return word_counts.count_words_per_batch(
            stream_lines(spark, feed, "parquet"), path, drain
        )

    write_rows(feed, "text_lines", [(at_minute(0), "a b a")])
    crash_after_commit(start_job)
    start_job().wait()
    write_rows(
        feed,
        "text_lines",
        [(at_minute(1), "b c d e f g h i j k l"), (at_minute(0.01), "a")],
    )
    start_job().wait()
    next_batch_counts = [(at_minute(1), word, 1) for word in "bcdefghijkl"]
    assert to_multiset(open_table(spark, path).read()) == to_multiset(
        [(at_minute(0), "a", 3), (at_minute(0), "b", 1), *next_batch_counts]
    )
    preview = capsys.readouterr().out
    assert " k|" in preview and " l|" not in preview


def test_window_counts_are_independent_of_batch_boundaries(spark, feed, path, drain):
    for minute in (500, 7, 7):
        write_rows(feed, "text_lines", [(at_minute(minute), "a")])
        word_counts.count_words_per_window(
            stream_lines(spark, feed, "parquet"), path, drain
        ).wait()
    expected_counts = {0: 2, 5: 2, 495: 1, 500: 1}
    assert to_multiset(open_table(spark, path).read()) == to_multiset(
        [(at_minute(minute), "a", count) for minute, count in expected_counts.items()]
    )


def test_only_changed_page_counts_are_published(spark, log, path, drain):
    def start_job():
        return publishing.publish_page_counts(
            log, "pageviews", TopicLog(spark, path, "counts", 1), PlainAvro(), drain
        )

    log.deliver(record(0, avro(1, "u", "a")), record(1, avro(1, "u", "")))
    crash_after_commit(start_job)
    crash_after_commit(start_job, last_name="segment-0000000001")
    start_job().wait()
    log.deliver(record(2, avro(1, "u", "a")))
    start_job().wait()
    published_df = decode_key_value_utf8(
        FileLog(spark, path).read_topic("counts")
    ).select("msg_offset", "msg_key", "msg_value")
    assert to_multiset(published_df) == to_multiset(
        [(0, "", "1"), (1, "a", "1"), (2, "a", "2")]
    )


@pytest.mark.parametrize("sets_aside", [False, True])
def test_republishing_reads_each_record_once(
    spark, log, path, drain, quarantine, sets_aside
):
    payload = avro(1, "u", "p")
    target = TopicLog(spark, path, "json", 1)
    log.deliver(record(0, payload), record(0, payload), record(1, payload, key=None))
    job = publishing.republish_as_json(
        log, "pageviews", target, PlainAvro(), drain, quarantine if sets_aside else None
    )
    job.wait()
    assert sum(progress.numInputRows for progress in job.query.recentProgress) == 3
    assert collect_by_offset(target.read(), "msg_key") == [b"k", b"k", None]


def test_republishing_fails_on_corrupt_value_by_default(spark, log, path, drain):
    log.deliver(record(0, avro(1, "u", "p")), record(1, b"bad"))
    with pytest.raises(StreamingQueryException, match="bad_body"):
        publishing.republish_as_json(
            log, "pageviews", TopicLog(spark, path, "json", 1), PlainAvro(), drain
        ).wait()
    assert TopicLog(spark, path, "json", 1).progress == {"end_offsets": [0]}


def test_late_pageview_updates_hourly_count(spark, log, path, drain):
    for offset, minute in enumerate((10, 9000, 59)):
        log.deliver(record(offset, avro(1, "u", "p"), at=at_minute(minute)))
        traffic.count_pages_hourly(log, "pageviews", path, PlainAvro(), drain).wait()
    assert to_multiset(open_table(spark, path).read()) == to_multiset(
        [(at_minute(0), "p", 2), (at_minute(9000), "p", 1)]
    )


def test_running_query_picks_up_newly_registered_schema(spark, log, path, tmp_path):
    payload_format = FramedAvro(str(tmp_path / "growing registry"))
    write_rows(payload_format.registry_path, "schema_registry", REGISTRY_ROWS[:1])
    log.deliver(record(0, encode_frame(1, 5, "u", "p")))
    job = traffic.count_pages_hourly(
        log,
        "pageviews",
        path,
        payload_format,
        StreamSettings(str(tmp_path / "checkpoint")),
    )
    try:
        job.query.processAllAvailable()
        write_rows(payload_format.registry_path, "schema_registry", REGISTRY_ROWS[1:2])
        log.deliver(record(1, encode_frame(2, 6, "u", "p", "search")))
        job.query.processAllAvailable()
    finally:
        job.stop()
    assert to_multiset(open_table(spark, path).read()) == to_multiset(
        [(at_minute(0), "p", 2)]
    )


def test_late_pageview_merges_two_sessions(spark, feed, path, drain):
    def ingest_and_read_sessions(*views):
        deliver_views(feed, *views)
        traffic.track_sessions(
            stream_files(spark, feed, PAGEVIEW_ROW_SCHEMA), path, drain
        ).wait()
        return traffic.read_sessions(spark, path)

    assert ingest_and_read_sessions(("u", "p", -20), ("u", None, 40)).count() == 2
    assert to_multiset(
        ingest_and_read_sessions(("u", "p", 10), ("u", "p", 41))
    ) == to_multiset([("u", at_minute(-20), at_minute(41), 4)])
    with pytest.raises(ValueError, match="another idle limit"):
        traffic.track_sessions(
            stream_files(spark, feed, PAGEVIEW_ROW_SCHEMA),
            path,
            drain,
            timedelta(minutes=5),
        )


@pytest.mark.parametrize("batch_bytes", [None, 1])
def test_published_hourly_counts_are_immutable_for_any_batch_size(
    spark, log, path, drain, batch_bytes
):
    def ingest(delivery_minute, *event_minutes):
        for minute in event_minutes:
            log.deliver(record(minute, avro(0, "u", "p"), at=at_minute(minute)))
        source = FileLog(spark, log.path, batch_bytes)
        counts = traffic.FinalHourlyCounts(spark, path)
        counts.take_delivery(
            source, "pageviews", PlainAvro(), drain, at_minute(delivery_minute)
        )
        return counts

    far_future_minute = 60 * 10**6
    assert ingest(69, far_future_minute, 5).published().isEmpty()
    with killed("after", "published/_commits"):
        ingest(70, 70, 6)
    with killed("after", "late/_commits"):
        ingest(75, 7, 61)
    counts = ingest(75)
    assert to_multiset(Table(spark, f"{path}/published").read()) == to_multiset(
        [(at_minute(0), "p", 2)]
    )
    assert to_multiset(counts.late()) == to_multiset([(0, "u", "p", at_minute(7))])
    assert to_multiset(counts.by_outcome().groupBy("outcome").sum()) == to_multiset(
        [("published", 2), ("late", 1), ("pending", 3)]
    )


def test_word_count_plans_preview_every_batch(spark, tmp_path, capsys):
    write_rows(
        tmp_path / "text_lines.parquet",
        "text_lines",
        [(at_minute(minute), "tick") for minute in range(700)],
    )
    words.per_second_word_count(spark, str(tmp_path))
    assert capsys.readouterr().out.count("| tick| 1|") == 700
    words.running_word_count(spark, str(tmp_path))
    assert "| tick|  700|" in capsys.readouterr().out


def test_console_sink_supports_streaming_dataframes(log, drain):
    log.deliver(record(0, b"v"), record(1, b"v"))
    query = write_to_console(
        log.stream_topic().groupBy("topic").count(), drain, mode="complete"
    )
    query.awaitTermination()
    assert query.lastProgress.sink.numOutputRows == 1
