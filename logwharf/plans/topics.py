"""Plans that write, replay and audit topics."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from logwharf.jobs.topics import copy_with_partitions, produce_lines
from logwharf.operators import topic_audits
from logwharf.operators.offsets import replay_from
from logwharf.operators.records import encode_key_value_hex, decode_key_value_utf8
from logwharf.plans.basics import PARSED_LINES_SQL
from logwharf.plans.inputs import (
    PAGEVIEWS_TOPIC,
    PROFILES_TOPIC,
    InputTables,
    Workspace,
)
from logwharf.plans.sql_parts import ENVELOPE_METADATA_COLUMNS, crc32_sql, text
from logwharf.schemas import DECLARED_TOPICS
from logwharf.small_tables import create_local_df

REPLAY_FROM = datetime(2025, 3, 10, 12, tzinfo=UTC)


def produce_keyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the key:value lines to a new profile topic and return the record produced for each line."""
    lines_df = InputTables(spark, data_dir).table("keyed_lines")
    base_path = Workspace(spark, "produced").base_path
    topic = produce_lines(
        lines_df, base_path, PROFILES_TOPIC, partitions=DECLARED_TOPICS[PROFILES_TOPIC]
    )
    return decode_key_value_utf8(topic.read()).select(
        "line_no", "msg_key", "msg_value", "msg_partition", "msg_offset"
    )


PRODUCED_RECORDS_SQL = f"""
WITH placed AS (
    SELECT *, ((coalesce({crc32_sql("encode(msg_key)")}, line_no) % 5 + 5) % 5)::INT AS msg_partition
    FROM ({PARSED_LINES_SQL})
)
SELECT *, row_number() OVER (PARTITION BY msg_partition ORDER BY line_no) - 1 AS msg_offset FROM placed
"""


def repartition_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the pageview topic to a 12-partition topic and return each record's new and old partition and offset."""
    log = InputTables(spark, data_dir).log("framed_log")
    base_path = Workspace(spark, "repartitioned").base_path
    repartitioned_topic = copy_with_partitions(
        log, PAGEVIEWS_TOPIC, base_path, "pageviews-wide", partitions=12
    )
    return encode_key_value_hex(repartitioned_topic.read()).selectExpr(
        "msg_partition AS new_partition",
        "msg_offset AS new_offset",
        "key_hex",
        "value_hex",
        "source_partition AS msg_partition",
        "source_offset AS msg_offset",
        "msg_timestamp",
    )


REPARTITIONED_RECORDS_SQL = f"""
WITH placed AS (
    SELECT *, ((coalesce({crc32_sql("msg_key")}, msg_offset) % 12 + 12) % 12)::INT AS new_partition
    FROM (SELECT DISTINCT * FROM framed_log WHERE topic = 'pageviews')
)
SELECT new_partition,
    row_number() OVER (PARTITION BY new_partition ORDER BY msg_offset, msg_partition) - 1 AS new_offset,
    hex(msg_key) AS key_hex, hex(msg_value) AS value_hex, msg_partition, msg_offset, msg_timestamp
FROM placed
"""


def replay_from_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records a consumer of the framed log reads after seeking to ``REPLAY_FROM``."""
    return encode_key_value_hex(
        replay_from(InputTables(spark, data_dir).table("framed_log"), REPLAY_FROM)
    )


REPLAYED_RECORDS_SQL = f"""
SELECT DISTINCT hex(msg_key) AS key_hex, hex(msg_value) AS value_hex, {ENVELOPE_METADATA_COLUMNS},
    min(msg_offset) FILTER (msg_timestamp >= TIMESTAMPTZ '2025-03-10 12:00:00+00')
        OVER (PARTITION BY topic, msg_partition) AS start_offset
FROM framed_log QUALIFY msg_offset >= start_offset
"""


def declared_partition_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the declared topics with all three logs to find empty and undeclared partitions."""
    inputs = InputTables(spark, data_dir)
    records_df = (
        inputs.table("framed_log")
        .union(inputs.table("plain_log"))
        .union(inputs.table("keyed_log"))
    )
    declared_topics_df = create_local_df(
        spark, DECLARED_TOPICS.items(), "topic string, partitions int"
    )
    return topic_audits.compute_partition_coverage(records_df, declared_topics_df)


PARTITION_COVERAGE_SQL = """
WITH expected AS (
    SELECT topic, unnest(range(n))::INT AS msg_partition, true AS declared
    FROM (VALUES ('pageviews', 5), ('pageviews-count', 3), ('pageviews-processed', 5), ('pageviews-compacted', 5))
        AS topics(topic, n)
), found AS (
    SELECT topic, msg_partition, count(DISTINCT msg_offset) AS records
    FROM (FROM framed_log UNION ALL FROM plain_log UNION ALL FROM keyed_log) GROUP BY ALL
)
SELECT topic, msg_partition, coalesce(declared, false) AS declared, coalesce(records, 0) AS records
FROM expected FULL JOIN found USING (topic, msg_partition)
"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in the framed and keyed logs caused by compaction, transactions or data loss."""
    inputs = InputTables(spark, data_dir)
    return topic_audits.detect_offset_gaps(
        inputs.table("framed_log").union(inputs.table("keyed_log"))
    )


OFFSET_GAPS_SQL = """
SELECT topic, msg_partition,
    lag(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) + 1 AS gap_start,
    msg_offset - 1 AS gap_end, gap_end - gap_start + 1 AS missing
FROM (FROM framed_log UNION ALL FROM keyed_log) QUALIFY missing > 0
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag as a count of unread records rather than an offset difference."""
    inputs = InputTables(spark, data_dir)
    return topic_audits.compute_consumer_lag(
        inputs.table("framed_log"), inputs.table("saved_offsets")
    )


CONSUMER_LAG_SQL = """
WITH readers AS (
    SELECT consumer_group, topic, msg_partition FROM saved_offsets
    UNION
    SELECT consumer_group, topic, log.msg_partition
    FROM saved_offsets JOIN (SELECT DISTINCT topic, msg_partition FROM framed_log) AS log USING (topic)
)
SELECT consumer_group, topic, msg_partition, next_offset, max(msg_offset) + 1 AS end_offset,
    count(DISTINCT msg_offset) FILTER (coalesce(msg_offset >= next_offset, true)) AS pending,
    min(msg_timestamp) FILTER (coalesce(msg_offset >= next_offset, true)) AS oldest_pending
FROM readers LEFT JOIN saved_offsets USING (consumer_group, topic, msg_partition)
LEFT JOIN framed_log USING (topic, msg_partition) GROUP BY ALL
"""


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the volume, redeliveries, keys and skew of each partition of the framed log."""
    return topic_audits.partition_profile(
        InputTables(spark, data_dir).table("framed_log")
    )


PARTITION_PROFILE_SQL = """
SELECT topic, msg_partition, count(*) AS records, sum(copies - 1)::BIGINT AS redelivered,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(DISTINCT msg_key) AS distinct_keys,
    count(*) - count(msg_key) AS null_keys, count(*) - count(msg_value) AS tombstones,
    sum(coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0))::BIGINT AS total_bytes,
    count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM (SELECT *, count(*) AS copies FROM framed_log GROUP BY ALL) GROUP BY topic, msg_partition
"""


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent keys in each partition of the framed log."""
    return topic_audits.hot_keys(
        InputTables(spark, data_dir).table("framed_log"), count=10
    )


HOT_KEYS_SQL = f"""
WITH counted AS (
    SELECT topic, msg_partition, msg_key, count(DISTINCT msg_offset) AS records,
        records / sum(records) OVER (PARTITION BY topic, msg_partition) AS partition_share
    FROM framed_log GROUP BY topic, msg_partition, msg_key
)
SELECT topic, msg_partition,
    (row_number() OVER (PARTITION BY topic, msg_partition ORDER BY records DESC, msg_key))::INT AS place,
    {text("msg_key")} AS key_text, records, partition_share
FROM counted WHERE msg_key IS NOT NULL QUALIFY place <= 10
"""


def out_of_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find framed records timestamped more than ten minutes before a preceding record in the same partition."""
    return topic_audits.detect_out_of_order_records(
        InputTables(spark, data_dir).table("framed_log"), timedelta(minutes=10)
    )


OUT_OF_ORDER_SQL = """
SELECT topic, msg_partition, msg_offset, msg_timestamp,
    max(msg_timestamp) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS latest_before,
    epoch_ms(latest_before) - epoch_ms(msg_timestamp) AS behind_ms
FROM (SELECT DISTINCT * FROM framed_log) QUALIFY behind_ms > 600000
"""


def timestamp_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in the unframed log that an upsert keyed by record timestamp would overwrite."""
    return topic_audits.timestamp_collisions(
        InputTables(spark, data_dir).table("plain_log")
    )


TIMESTAMP_COLLISIONS_SQL = """
SELECT topic, msg_timestamp, count(*) AS records, count(*) - 1 AS overwritten,
    count(DISTINCT (msg_key, msg_value)) AS distinct_payloads
FROM (SELECT DISTINCT * FROM plain_log) GROUP BY topic, msg_timestamp HAVING count(*) > 1
"""


def reconcile_topic_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the landing table with the pageview topic to find missing and duplicate records."""
    inputs = InputTables(spark, data_dir)
    topic_df = inputs.log("framed_log").read_topic(PAGEVIEWS_TOPIC)
    landed_df = inputs.table("landed_records")
    return topic_audits.reconcile(
        topic_df, landed_df.where(landed_df.topic == PAGEVIEWS_TOPIC)
    ).drop("topic")


RECONCILIATION_SQL = """
WITH log AS (SELECT DISTINCT msg_partition, msg_offset, true AS in_log FROM framed_log WHERE topic = 'pageviews'),
stored AS (
    SELECT msg_partition, msg_offset, count(*) AS copies FROM landed_records WHERE topic = 'pageviews' GROUP BY ALL
),
positions AS (
    SELECT msg_partition, msg_offset, copies,
        CASE WHEN in_log AND copies = 1 THEN 'landed' WHEN in_log AND copies > 1 THEN 'doubled'
            WHEN in_log THEN
                if(count(copies) OVER (PARTITION BY msg_partition ORDER BY msg_offset DESC) > 0, 'missing', 'pending')
            ELSE if(count(in_log) OVER (PARTITION BY msg_partition ORDER BY msg_offset) > 0, 'unexpected', 'expired')
        END AS status
    FROM log FULL JOIN stored USING (msg_partition, msg_offset)
)
SELECT msg_partition, status, count(*) AS positions, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    coalesce(sum(copies), 0)::BIGINT AS table_rows
FROM positions GROUP BY ALL
"""


def producer_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate records written by producer retries in each partition of the framed log."""
    return topic_audits.producer_retries(
        InputTables(spark, data_dir).table("framed_log")
    )


PRODUCER_RETRIES_SQL = """
SELECT topic, msg_partition, count(*) AS records, count(*) FILTER (attempt > 1) AS retries,
    max(attempt) AS most_attempts
FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, msg_partition, msg_key, msg_value) AS attempt
    FROM (SELECT DISTINCT * FROM framed_log WHERE msg_value IS NOT NULL)
) GROUP BY ALL
"""


def scattered_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that span multiple partitions of the keyed log, which compaction cannot fully deduplicate."""
    return topic_audits.scattered_keys(InputTables(spark, data_dir).table("keyed_log"))


MULTI_PARTITION_KEYS_SQL = f"""
SELECT topic, {text("bytes")} AS msg_key, partitions, live_partitions
FROM (
    SELECT topic, msg_key AS bytes, count(*) AS partitions, count(msg_value) AS live_partitions
    FROM (
        FROM keyed_log WHERE msg_key IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY topic, msg_partition, msg_key ORDER BY msg_offset DESC) = 1
    ) GROUP BY ALL
) WHERE partitions > 1
"""


def compaction_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the space that compaction would reclaim in each partition of the keyed log."""
    return topic_audits.compaction_savings(
        InputTables(spark, data_dir).table("keyed_log")
    )


COMPACTION_SAVINGS_SQL = """
SELECT topic, msg_partition, count(*) AS records, sum(size)::BIGINT AS total_bytes,
    count(*) FILTER (kept) AS kept_records, sum(if(kept, size, 0))::BIGINT AS kept_bytes,
    1 - kept_bytes / nullif(total_bytes, 0) AS dirty_ratio
FROM (
    SELECT *, coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0) AS size,
        msg_key IS NOT NULL AND msg_value IS NOT NULL
            AND msg_offset = max(msg_offset) OVER (PARTITION BY topic, msg_partition, msg_key) AS kept
    FROM (SELECT DISTINCT * FROM keyed_log)
) GROUP BY topic, msg_partition
"""
