"""Sharding by balanced label propagation (Ugander and Backstrom, 2013), using only DataFrame operations."""

from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwharf.llm.tables import (
    Materializer,
    salted_join,
    with_row_numbers,
    working_tables,
)
from logwharf.scratch import materialize
from logwharf.small_tables import collect_metadata

ShardMoveCounts = dict[tuple[int, int], int]


def build_group_edges(docs: DataFrame, group_col: Column | str) -> DataFrame:
    """Build edges ``(src, dst)`` from each document to the minimum id in its group (a star graph, not all pairs).

    Documents with a null group or id get no edge.
    """
    members = (
        docs.select(F.col("doc_id").alias("src"), group_col)
        .toDF("src", "group")
        .dropna()
    )
    hubs = (
        members.groupBy("group")
        .agg(F.min("src").alias("dst"), F.count("*").alias("size"))
        .where("size > 1")
    )
    return (
        salted_join(members, materialize(hubs, "hubs"), "group", ["src"])
        .where("src != dst")
        .select("src", "dst")
    )


def assign_balanced_shards(
    docs: DataFrame, edges: DataFrame, num_shards: int, max_sweeps: int = 10
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive, zero-based ``slot`` in it, so that few ``edges`` cross shards.

    Shard row counts differ by at most one. Connected documents start evenly distributed. In each sweep they move
    to the shard that holds most of their neighbours, subject to its capacity and with the largest gains first, so
    a group too large for one shard is split. Isolated documents then fill the remaining capacity.
    Quotas are computed per pair of shards, which scales to a few hundred shards.

    Edges are undirected; duplicates count once, and edges to unknown ids are ignored. Rows with a null or
    duplicate id are treated as isolated. Texts are not read. Other columns are preserved, except that
    ``shard`` and ``slot`` are overwritten. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    rows = docs.drop("shard", "slot").select("doc_id", F.struct("*").alias("row"))
    base_size, remainder = divmod(rows.count(), num_shards)
    capacities = [base_size + (shard < remainder) for shard in range(num_shards)]
    with working_tables() as materialize_temp:
        symmetric_edges = edges.select("src", "dst").union(edges.select("dst", "src"))
        adjacency = materialize_temp(
            symmetric_edges.where("src != dst").distinct().toDF("doc_id", "neighbour")
        )
        unique_ids = rows.groupBy("doc_id").count().where("count = 1")
        degrees = (
            adjacency.groupBy("doc_id")
            .agg(F.count("*").alias("size"))
            .join(unique_ids, "doc_id", "left_semi")
        )
        labels, loads = _propagate_labels(
            adjacency,
            materialize_temp(degrees),
            capacities,
            max_sweeps,
            materialize_temp,
        )
        labelled_rows = materialize(
            rows.join(labels.drop("size"), "doc_id", "left").fillna(-1, "shard"),
            "shards",
        )
    return _assign_slots(labelled_rows, loads, capacities)


def _propagate_labels(
    edges: DataFrame,
    degrees: DataFrame,
    capacities: list[int],
    max_sweeps: int,
    materialize_temp: Materializer,
) -> tuple[DataFrame, list[int]]:
    """Return the shard of each connected document and the number of such documents per shard."""
    num_shards = len(capacities)
    num_connected = degrees.count()
    round_robin_shard = (F.col("number") % num_shards).cast("int").alias("shard")
    labels = materialize_temp(
        with_row_numbers(degrees, "doc_id").select("doc_id", "size", round_robin_shard)
    )
    loads = [
        len(range(shard, num_connected, num_shards)) for shard in range(num_shards)
    ]
    idle_sweeps = 0
    for sweep in range(max_sweeps):
        proposals = materialize_temp(
            _propose_moves(edges, labels, towards_lower_ids=sweep % 2 == 0)
        )
        move_counts = collect_metadata(
            proposals.groupBy("shard", "target", "may_move").count(), "pairs of shards"
        )
        free_slots = [capacity - load for capacity, load in zip(capacities, loads)]
        quotas = compute_move_quotas(
            {
                (row.shard, row.target): row["count"]
                for row in move_counts
                if row.may_move
            },
            free_slots,
        )
        idle_sweeps = 0 if quotas else idle_sweeps + 1
        if not move_counts or idle_sweeps == 2:
            break
        if quotas:
            labels = materialize_temp(
                _apply_moves(labels, proposals.where("may_move"), quotas)
            )
        for (source, target), quota in quotas.items():
            loads[source] -= quota
            loads[target] += quota
    return labels, loads


def _propose_moves(
    edges: DataFrame, labels: DataFrame, towards_lower_ids: bool
) -> DataFrame:
    """Return documents with more neighbours in a ``target`` shard than in their own, with the difference as ``gain``.

    Two neighbours moving simultaneously would just swap shards. To prevent this, ``may_move`` only allows moves
    towards a neighbour with a lower id in one sweep, and towards one with a higher id in the next.
    """
    neighbour_labels = salted_join(
        edges, labels.toDF("neighbour", "size", "target"), "neighbour", ["doc_id"]
    )
    is_eligible = (
        F.col("neighbour") < F.col("doc_id")
        if towards_lower_ids
        else F.col("neighbour") > F.col("doc_id")
    )
    neighbour_counts = neighbour_labels.groupBy("doc_id", "target").agg(
        F.count("*").alias("pull"),
        F.bool_or(is_eligible).alias("may_move"),
        F.bitwise_not(F.min("neighbour")).alias("age"),
    )
    best_targets = (
        neighbour_counts.join(labels, "doc_id")
        .groupBy("doc_id", "shard")
        .agg(
            F.max(F.struct("pull", "may_move", "age", "target")).alias("best"),
            F.max(
                F.when(F.col("target") == F.col("shard"), F.col("pull")).otherwise(0)
            ).alias("held"),
        )
    )
    gain = (F.col("best.pull") - F.col("held")).alias("gain")
    return best_targets.select(
        "doc_id", "shard", "best.target", "best.may_move", gain
    ).where("gain > 0")


def compute_move_quotas(
    move_counts: ShardMoveCounts, free_slots: list[int]
) -> ShardMoveCounts:
    """Return the number of moves allowed per shard pair: all one-for-one swaps, then moves into ``free_slots``."""
    quotas = Counter(
        {
            pair: min(requested, move_counts.get(pair[::-1], 0))
            for pair, requested in move_counts.items()
        }
    )
    free_slots = list(free_slots)
    for (source, target), requested in sorted(
        move_counts.items(), key=lambda item: item[::-1]
    ):
        granted = min(requested - quotas[source, target], free_slots[target])
        quotas[source, target] += granted
        free_slots[target] -= granted
        free_slots[source] += granted
    return dict(+quotas)


def _apply_moves(
    labels: DataFrame, proposals: DataFrame, quotas: ShardMoveCounts
) -> DataFrame:
    values_sql = ", ".join(
        f"({source}, {target}, {quota}L)" for (source, target), quota in quotas.items()
    )
    quotas_df = F.broadcast(
        labels.sparkSession.sql(f"VALUES {values_sql} AS quotas(shard, target, quota)")
    )
    prioritized = proposals.withColumn("priority", -F.floor(F.log2("gain")))
    ranked = with_row_numbers(
        prioritized, "doc_id", within=["shard", "target"], first_by=["priority"]
    )
    moves = (
        ranked.join(quotas_df, ["shard", "target"])
        .where("number < quota")
        .select("doc_id", "target")
    )
    return labels.join(moves, "doc_id", "left").select(
        "doc_id", "size", F.coalesce("target", "shard").alias("shard")
    )


def _assign_slots(
    labelled_rows: DataFrame, loads: list[int], capacities: list[int]
) -> DataFrame:
    """Number the rows within each shard, and fill the remaining slots with unassigned rows (shard -1)."""
    cumulative_free = F.lit(
        list(accumulate(capacity - load for capacity, load in zip(capacities, loads)))
    )
    row_number = F.col("number")
    is_unassigned = F.col("shard") < 0
    spare_shard = F.size(F.filter(cumulative_free, lambda end: end <= row_number))
    rows = with_row_numbers(labelled_rows, "doc_id", within=["shard"]).withColumn(
        "spare", F.when(is_unassigned, spare_shard)
    )
    spare_slot = F.get(F.lit(capacities), "spare") - (
        F.get(cumulative_free, "spare") - row_number
    )
    shard = F.coalesce("spare", "shard")
    slot = F.coalesce(spare_slot, row_number)
    return rows.select("row.*", shard.alias("shard"), slot.alias("slot"))
