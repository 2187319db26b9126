"""Relational helpers shared by several operators. All use only the DataFrame API and tolerate key skew."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwharf.scratch import materialized
from logwharf.session import overridden

# Groups with more rows than this are salted across several reducers.
HOT_GROUP_ROWS = 1_000
# Maximum number of hot keys to broadcast for salting. Any other group has less than 1 / MAX_HOT_GROUPS of the rows.
MAX_HOT_GROUPS = 100_000

# A materialized table's shuffle files are never read again, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def working_tables() -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in the shared scratch directory. They are deleted on exit."""
    with ExitStack() as stack:

        def materialize_temp(rows: DataFrame) -> DataFrame:
            with overridden(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
                return stack.enter_context(materialized(rows))

        yield materialize_temp


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hash_bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash ``keys`` to a bucket in ``[0, num_buckets)``. Deterministic, so task retries give the same result."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))


def text_digest(text: Column | str) -> Column:
    return F.unhex(F.sha2(text, 256))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the greatest text. All rows with a null id are kept.

    The ids are checked first, so texts are only shuffled if there are duplicates.
    """
    docs_with_id = docs.where(F.col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    deduped = docs_with_id.groupBy("doc_id").agg(
        F.max_by(F.struct("*"), F.struct("text")).alias("row")
    )
    return deduped.select("row.*").unionByName(docs.where(F.col("doc_id").isNull()))


def salted_join(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``groups``, which has one row per ``key`` with the expected row count in ``size``.

    Hot keys are salted with a hash of ``salt_cols``. ``groups`` is read twice, so it should be materialized.
    """
    # Break ties by key so that both sides of the join salt the same groups.
    hot_groups = (
        groups.where(F.col("size") > HOT_GROUP_ROWS)
        .orderBy(F.desc("size"), key)
        .limit(MAX_HOT_GROUPS)
    )
    salts_needed = F.least(
        F.ceil(F.col("size") / HOT_GROUP_ROWS), F.lit(get_shuffle_partitions(rows))
    )
    hot_keys = hot_groups.select(key, salts_needed.alias("_ways"))
    if hot_keys.first() is None:
        return rows.join(groups, key, how)
    broadcast_keys = F.broadcast(hot_keys)
    num_salts = F.coalesce("_ways", F.lit(1))
    salted = rows.join(broadcast_keys, key, "left").withColumn(
        "_salt", hash_bucket(num_salts, *salt_cols)
    )
    replicated = groups.join(broadcast_keys, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_ways")
        .join(replicated.drop("_ways"), [key, "_salt"], how)
        .drop("_salt")
    )


def with_row_numbers(
    rows: DataFrame,
    id_col: str,
    within: Sequence[str] = (),
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Add a consecutive, zero-based ``number`` per ``within`` group, ordered by ``first_by`` and then pseudo-randomly.

    Each group is numbered in hash buckets of ``id_col``, so only the bucket counts go to a single task. The
    grouping and ordering columns must be non-null and should have low cardinality.
    """
    bucket_keys = [*within, *first_by, "_bucket"]
    rows = rows.withColumn(
        "_bucket", hash_bucket(4 * get_shuffle_partitions(rows), id_col)
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*within).orderBy(*first_by, "_bucket")
    )
    offsets = (
        rows.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, (running_count - F.col("count")).alias("_offset"))
    )
    numbered = rows.withColumn(
        "number",
        F.row_number().over(Window.partitionBy(*bucket_keys).orderBy(id_col)) - 1,
    )
    return (
        numbered.join(offsets, bucket_keys)
        .withColumn("number", F.expr("_offset + number"))
        .drop("_bucket", "_offset")
    )


def find_connected_components(
    edges: DataFrame, materialize_temp: Materializer
) -> DataFrame:
    """Map each node to the minimum id in its component, given edges ``(child, parent)`` with the smaller id as parent.

    Alternates small-star and large-star steps until only stars remain (Kiveris et al., 2014). The number of
    steps is logarithmic in the component size. Root nodes have no row of their own in the output.
    """
    child = F.col("child")
    parent = F.col("parent")
    min_parent = F.col("lowest")
    small_star = "child", [
        F.when(parent == min_parent, child).otherwise(parent),
        min_parent,
    ]
    large_star = "parent", [child, F.coalesce(min_parent, parent)]
    endpoints = F.array(
        F.struct(child.alias("node"), parent),
        F.struct(parent.alias("node"), F.lit(None).alias("parent")),
    )
    for join_key, new_edge_cols in cycle([small_star, large_star]):
        by_node = edges.select(F.inline(endpoints)).groupBy("node")
        nodes = materialize_temp(
            by_node.agg(F.min("parent").alias("lowest"), F.count("*").alias("size"))
        )
        if nodes.where(min_parent.isNotNull() & (F.col("size") > 1)).isEmpty():
            return edges
        joined_edges = salted_join(
            edges,
            nodes.withColumnRenamed("node", join_key),
            join_key,
            ["child", "parent"],
        )
        edges = materialize_temp(
            joined_edges.select(*new_edge_cols).toDF("child", "parent").distinct()
        )
