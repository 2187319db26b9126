"""Plans for the column helpers and basic record inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwharf.functions.predicates import delivered_within, is_even
from logwharf.functions.text import utf8_text
from logwharf.operators import records
from logwharf.operators.counting import hit_rate
from logwharf.plans.inputs import InputTables
from logwharf.plans.sql_parts import text


def add_constant_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a constant column to the pageview history."""
    return (
        InputTables(spark, data_dir)
        .table("pageview_history")
        .transform(records.with_constant)
    )


TAGGED_VIEWS_SQL = "SELECT *, 'data is fun' AS happy FROM pageview_history"


def flag_even_viewtimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each viewtime in the pageview history is even."""
    return (
        InputTables(spark, data_dir)
        .table("pageview_history")
        .withColumn("is_even", is_even(F.col("viewtime")))
    )


EVEN_VIEWTIMES_SQL = "SELECT *, viewtime & 1 = 0 AS is_even FROM pageview_history"


def predicate_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of historical pageviews recorded within one second of their event time."""
    is_on_time = delivered_within(F.col("viewtime"), F.col("ts"), millis=1000)
    return hit_rate(
        InputTables(spark, data_dir).table("pageview_history"), is_on_time, scale=100
    )


PROMPT_DELIVERY_RATE_SQL = """
SELECT count(*) FILTER (epoch_ms(ts)::HUGEINT - viewtime BETWEEN 0 AND 1000) AS matches, count(*) AS total,
    100 * matches / nullif(total, 0) AS rate
FROM pageview_history
"""


def parse_keyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the producer's key:value lines into keys and values; an empty value denotes a tombstone."""
    return records.parse_keyed_lines(InputTables(spark, data_dir).table("keyed_lines"))


PARSED_LINES_SQL = """
SELECT line_no, nullif(regexp_extract(line_text, '^([^:]*):', 1), '') AS msg_key,
    nullif(regexp_replace(line_text, '^[^:]*:', ''), '') AS msg_value
FROM keyed_lines WHERE line_text != ''
"""


def inspect_text_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyed log record as text, with its key and value sizes and its position."""
    value_text = utf8_text(F.col("msg_value")).alias("value_text")
    return records.inspect_records(
        InputTables(spark, data_dir).table("keyed_log"), value_text
    )


INSPECTED_TEXT_SQL = f"""
SELECT {text("msg_key")} AS key_text, octet_length(msg_key)::INT AS key_bytes,
    {text("msg_value")} AS value_text, octet_length(msg_value)::INT AS value_bytes,
    epoch_ms(msg_timestamp) AS timestamp_ms, topic, msg_partition, msg_offset
FROM keyed_log
"""
