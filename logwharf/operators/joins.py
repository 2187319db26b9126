"""Lookup join with automatic skew handling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwharf.operators.sketches import estimate_frequent_values
from logwharf.small_tables import SMALL_BYTES, collect_metadata, estimate_size_bytes

# A key is hot if it alone would fill a shuffle partition. Keys below this share are left to adaptive execution.
MIN_HOT_SHARE = 0.0001


def look_up(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per join key. Supports inner, left, left_semi and left_anti.

    A small table is broadcast. Otherwise hot keys are detected in one pass and salted across all shuffle
    partitions, replicating only their lookup rows. Adaptive execution alone often misses this skew because
    it measures compressed bytes, and duplicate rows compress to almost nothing.
    """
    if estimate_size_bytes(table) <= SMALL_BYTES:
        return rows.join(F.broadcast(table), list(keys), how)
    key_hash = F.xxhash64(*keys).alias("value")
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_key_hashes = []
    if estimate_size_bytes(rows) > SMALL_BYTES:
        frequent_hashes = estimate_frequent_values(
            rows.select(key_hash), max(1 / num_partitions, MIN_HOT_SHARE)
        )
        hot_key_hashes = [
            value for value, _ in collect_metadata(frequent_hashes, "hot keys")
        ]
    if not hot_key_hashes:
        return rows.join(table, list(keys), how)
    num_salts = F.when(key_hash.isin(hot_key_hashes), num_partitions).otherwise(1)
    salted_df = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
