"""Test sources and the options passed to connectors that are not bundled with Spark."""

import json
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from logwharf.jobs.archive import copy_topic
from logwharf.operators.records import CONNECTOR_COLUMNS
from logwharf.sinks.folders import insert
from logwharf.small_tables import create_local_df
from logwharf.sources.files import read_table
from logwharf.sources.lines import read_numbered_lines, stream_lines
from logwharf.sources.topics import FileLog, KafkaLog
from tests.support import (
    BASE_TIME,
    to_multiset,
    collect_by_offset,
    record,
    make_records_df,
)


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_read_table_infers_schema_and_partition_column(spark, path, file_format):
    rows = [("", BASE_TIME, 1), (None, None, 2), ("\xe9", BASE_TIME, None)]
    source_df = create_local_df(spark, rows, "a string, b timestamp, c int")
    insert(source_df, path, partition_by="c", file_format=file_format)
    result_df = read_table(spark, path, file_format)
    assert result_df.dtypes == source_df.dtypes
    assert to_multiset(result_df) == to_multiset(source_df)


def test_create_local_df_infers_types_from_rows(spark):
    assert create_local_df(spark, [("1", 1)], ["text", "number"]).dtypes == [
        ("text", "string"),
        ("number", "bigint"),
    ]


def test_file_log_filters_by_topic_and_offset(log):
    log.deliver(
        record(0, b"v"),
        record(5, b"v"),
        record(1, b"v", partition=1),
        record(9, b"v", topic="other"),
    )
    assert collect_by_offset(log.read_topic(), "msg_offset") == [0, 1, 5, 9]
    assert collect_by_offset(
        log.read_topic_since("pageviews", {0: 3}), "msg_offset"
    ) == [1, 5]


def test_file_log_rejects_non_topic_schema(spark, path):
    spark.range(1).write.parquet(path)
    with pytest.raises(ValueError, match="not topic records"):
        FileLog(spark, path).read_topic()


def test_kafka_options_use_read_committed_and_earliest_or_saved_offsets(spark):
    kafka = KafkaLog(
        spark, "broker.invalid:9092", {"known": 3}, {"failOnDataLoss": "false"}
    )
    default_options = kafka.options(["a", "b"])
    assert (default_options["subscribe"], default_options["startingOffsets"]) == (
        "a,b",
        "earliest",
    )
    assert (
        default_options["kafka.isolation.level"],
        default_options["failOnDataLoss"],
    ) == ("read_committed", "false")
    resume_options = kafka.options(["known"], {1: 40, 7: 5})
    assert json.loads(resume_options["startingOffsets"]) == {
        "known": {"0": -2, "1": 40, "2": -2}
    }
    with pytest.raises(RuntimeError, match="give the partition counts"):
        kafka.options(["unknown"], {1: 40})
    with patch.object(KafkaLog, "_consumer") as mock_consumer:
        mock_consumer().partitionsFor.return_value = [
            Mock(**{"partition.return_value": partition}) for partition in (1, 0)
        ]
        assert json.loads(kafka.options(["unknown"], {1: 40})["startingOffsets"]) == {
            "unknown": {"0": -2, "1": 40}
        }

    bounded_options = kafka.options(["t"], start={1: 40}, stop={1: 50, 2: 9})
    assert "subscribe" not in bounded_options
    assert [
        json.loads(bounded_options[name])["t"]
        for name in ("assign", "startingOffsets", "endingOffsets")
    ] == [
        [1, 2],
        {"1": 40, "2": -2},
        {"1": 50, "2": 9},
    ]


def test_archives_kafka_topic_to_hudi_via_connectors(spark):
    kafka_df = make_records_df(spark, [record(0, b"v", topic="a-b")]).toDF(
        *CONNECTOR_COLUMNS
    )
    with (
        patch.object(DataFrameReader, "load", return_value=kafka_df) as mock_load,
        patch.object(DataFrameWriter, "save", autospec=True) as mock_save,
    ):
        copy_topic(KafkaLog(spark, "broker.invalid:9092"), "a-b", "base", output="hudi")
    assert {
        "format": "kafka",
        "subscribe": "a-b",
    }.items() <= mock_load.call_args.kwargs.items()
    expected = {"format": "hudi", "path": "base/a_b", "hoodie.table.name": "a_b"}
    assert expected.items() <= mock_save.call_args.kwargs.items()
    assert (
        mock_save.call_args.kwargs["hoodie.datasource.write.operation"] == "bulk_insert"
    )
    assert to_multiset(mock_save.call_args.args[0]._df) == to_multiset(
        [record(0, b"v", topic="a-b")]
    )


def test_socket_source_has_same_schema_as_file_source(spark):
    lines_df = stream_lines(spark, "socket://feed.invalid:9999")
    assert lines_df.isStreaming
    assert lines_df.dtypes == [("received_at", "timestamp"), ("line_text", "string")]


def test_lines_are_numbered_in_file_order(spark, tmp_path):
    (tmp_path / "a.txt").write_text("one\ntwo\nthree\n")
    assert [
        line.line_text
        for line in read_numbered_lines(spark, str(tmp_path)).sort("line_no").collect()
    ] == [
        "one",
        "two",
        "three",
    ]
    (tmp_path / "b.txt").write_text("four\n")
    with pytest.raises(ValueError, match="no common order"):
        read_numbered_lines(spark, str(tmp_path))
