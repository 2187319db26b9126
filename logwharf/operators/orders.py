"""Incremental revenue from order changes, and attribution of checkouts to pageviews."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwharf.functions.times import floor_time, to_micros, utc_date

REVENUE_GROUP_KEYS = ["order_date", "status", "sku"]


def order_state(record: Column) -> Column:
    """Extract the fields needed to compute revenue from a decoded order, or null for a tombstone."""
    lines = F.transform(
        record["items"], lambda item: F.struct(item.sku, item.quantity, item.price)
    )
    typed_lines = lines.cast(
        "array<struct<sku: string, quantity: bigint, price: decimal(17,2)>>"
    ).alias("lines")
    state = F.struct(
        utc_date(record.placed_at).alias("order_date"),
        record.status.alias("status"),
        typed_lines,
    )
    return F.when(record.isNotNull(), state)


def revenue_changes(changes: DataFrame) -> DataFrame:
    """Compute ``orders``, ``units`` and ``revenue`` deltas from ``old_state`` to ``state`` per date, status and SKU."""
    signed_states = changes.selectExpr(
        "stack(2, 1, state, -1, old_state) AS (sign, state)"
    ).select("sign", "state.*")
    lines = signed_states.select("*", F.posexplode("lines").alias("place", "line"))
    is_first_of_sku = (
        F.array_position("lines.sku", F.col("line.sku")) == F.col("place") + 1
    )
    units_delta = F.col("sign") * F.col("line.quantity")
    return lines.groupBy("order_date", "status", F.col("line.sku").alias("sku")).agg(
        F.sum(F.when(is_first_of_sku, F.col("sign"))).alias("orders"),
        F.sum(units_delta).alias("units"),
        F.sum(units_delta * F.col("line.price")).alias("revenue"),
    )


def attribute_checkouts(
    checkouts: DataFrame, views: DataFrame, lookback: timedelta
) -> DataFrame:
    """Enrich each checkout with its visitor's view count in the ``lookback`` window and the last view's page and time.

    Both inputs need ``userid`` and ``moment`` columns. A range join would pair every checkout of a high-volume visitor
    with every one of their views. Instead, time is split into buckets of length ``lookback``, so each window covers
    the end of one bucket and the start of the next. Running totals within the buckets give both parts.
    """
    event_time = F.col("moment")
    view = F.struct("moment", "msg_partition", "msg_offset", "pageid").alias("view")
    ranges = checkouts.withColumn(
        "since", F.timestamp_micros(F.unix_micros(event_time) - to_micros(lookback))
    )
    range_bounds = ranges.select(
        "userid", F.explode(F.array("since", event_time)).alias("moment")
    )
    events = views.select("userid", event_time, view).unionByName(
        range_bounds, allowMissingColumns=True
    )
    timeline = events.groupBy("userid", event_time).agg(
        F.count("view").alias("views"), F.max("view").alias("view")
    )

    def accumulate_views(order_by: Column) -> Column:
        window = Window.partitionBy("userid", floor_time(event_time, lookback)).orderBy(
            order_by
        )
        return F.struct(
            F.sum("views").over(window).alias("views"),
            F.max("view").over(window).alias("view"),
        )

    forward_totals = timeline.select(
        "userid", event_time, accumulate_views(event_time).alias("late")
    )
    reverse_totals = timeline.select(
        "userid",
        event_time.alias("since"),
        accumulate_views(event_time.desc()).alias("early"),
    )
    joined = ranges.join(forward_totals, ["userid", "moment"], "left").join(
        reverse_totals, ["userid", "since"], "left"
    )
    last_view = F.coalesce("late.view", "early.view")
    return joined.select(
        *checkouts.columns,
        F.zeroifnull(F.col("early.views") + F.col("late.views")).alias("views"),
        last_view.pageid.alias("pageid"),
        last_view.moment.alias("viewed_at"),
    )
