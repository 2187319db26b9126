"""Strict validation and profiling of the JSON values in landed tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwharf.functions.times import utc_date
from logwharf.operators.joins import look_up
from logwharf.schemas import REASON_COLUMN
from logwharf.scratch import materialize
from logwharf.session import overridden

_TOPIC_DAY_KEYS = ["topic", "record_date"]
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A variant preserves the original JSON type, whereas a string field would accept any JSON value.
_PAGEVIEW_JSON_SCHEMA = (
    "array<struct<viewtime: bigint, userid: variant, pageid: variant, _marker: bigint>>"
)


def parse_json_pageviews(landed_df: DataFrame) -> DataFrame:
    """Parse landed values as JSON pageviews, adding ``record`` and ``reason``.

    A value must be a single complete object with a 64-bit integer ``viewtime`` and string ``userid`` and
    ``pageid``. Types are not coerced. A null value has neither record nor reason.
    """
    json_text = F.col("msg_value")
    wrapped_json, marker = _wrap_with_marker(json_text)
    payload = F.get("_parsed", 0)
    trailer = F.get("_parsed", 1)
    is_valid = (trailer["_marker"] == marker) & payload.viewtime.isNotNull()
    is_valid &= _is_string(payload.userid) & _is_string(payload.pageid)
    record = F.struct(
        payload.viewtime.alias("viewtime"),
        payload.userid.cast("string").alias("userid"),
        payload.pageid.cast("string").alias("pageid"),
    )
    # Use a generator so the record is computed once instead of being inlined into every filter on it.
    return (
        landed_df.withColumn(
            "_parsed",
            F.from_json(wrapped_json, _PAGEVIEW_JSON_SCHEMA, _STRICT_JSON_OPTIONS),
        )
        .withColumn("record", F.explode_outer(F.array(F.when(is_valid, record))))
        .withColumn(
            REASON_COLUMN,
            F.when(json_text.isNotNull() & F.isnull("record"), "bad_json"),
        )
        .drop("_parsed")
    )


def profile_json(landed_df: DataFrame) -> DataFrame:
    """Count top-level JSON fields by name (``member``) and value type (``kind``), per topic and UTC day.

    For duplicate keys, the last value is used. Rows that are not a single complete object are counted under an
    empty member name, as tombstone or invalid. ``share`` is the fraction of the topic's rows for that day, and
    ``distinct_values`` is reported only for integers and strings.
    """
    dated_df = landed_df.withColumn("record_date", utc_date(F.col("msg_timestamp")))
    with overridden(
        landed_df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        member_counts = materialize(_count_members(dated_df), "json_members")
    profile_df = look_up(
        member_counts,
        materialize(dated_df.groupBy(*_TOPIC_DAY_KEYS).count(), "daily_rows"),
        _TOPIC_DAY_KEYS,
        "inner",
    )
    return profile_df.selectExpr(
        *_TOPIC_DAY_KEYS,
        "member",
        "kind",
        "row_count",
        "row_count / count AS share",
        "distinct_values"
    )


def _count_members(dated_df: DataFrame) -> DataFrame:
    json_text = F.col("msg_value")
    value = F.col("value")
    wrapped_json, marker = _wrap_with_marker(json_text)
    # Use a generator so the JSON is parsed only once.
    parsed_df = dated_df.withColumn(
        "parsed", F.explode_outer(F.array(F.try_parse_json(wrapped_json)))
    )
    is_complete = F.try_variant_get("parsed", "$[1]._marker", "bigint") == marker
    member_map = F.try_variant_get("parsed", "$[0]", "map<string, variant>")
    objects = parsed_df.withColumn("members", F.when(is_complete, member_map))
    type_name = F.lower(F.regexp_substr(F.schema_of_variant(value), F.lit("[A-Z]+")))
    kind = (
        F.when(json_text.isNull(), "tombstone")
        .when(F.isnull("members"), "invalid")
        .when(value.isNull() | (type_name == "void"), "null")
        .when(type_name == "bigint", "integer")
        .when(type_name.isin("decimal", "double"), "number")
        .otherwise(type_name)
    )
    members = objects.where("members IS NULL OR size(members) > 0").select(
        "*", F.explode_outer("members")
    )
    classified_df = members.select(
        *_TOPIC_DAY_KEYS,
        F.coalesce("key", F.lit("")).alias("member"),
        kind.alias("kind"),
        value
    )
    is_int_or_string = F.col("kind").isin("integer", "string")
    return classified_df.groupBy(*_TOPIC_DAY_KEYS, "member", "kind").agg(
        F.count("*").alias("row_count"),
        F.when(
            is_int_or_string,
            F.count_distinct(F.when(is_int_or_string, value.cast("string"))),
        ).alias("distinct_values"),
    )


def _wrap_with_marker(json_text: Column) -> tuple[Column, Column]:
    """Wrap ``json_text`` in a JSON array ending in a marker object with its hash. Return the array and the hash.

    Spark's parsers stop after the first value and ignore trailing content. The marker is parsed as the second
    element only if the text is exactly one complete JSON value.
    """
    marker = F.xxhash64(json_text)
    return (
        F.concat(
            F.lit("["),
            json_text,
            F.lit(',{"_marker":'),
            marker.cast("string"),
            F.lit("}]"),
        ),
        marker,
    )


def _is_string(variant: Column) -> Column:
    return F.schema_of_variant(variant) == "STRING"
