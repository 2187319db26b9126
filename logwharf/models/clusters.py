"""Cluster visitors by the pages they view, using MLlib's k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwharf.operators.joins import look_up
from logwharf.operators.ordered import BLOCK_BITS, with_row_number
from logwharf.operators.visits import select_distinct_views
from logwharf.scratch import materialize, new_scratch_path


def cluster_visitors(
    weights: DataFrame, scale: Column, clusters: int, seed: int
) -> DataFrame:
    """Return the ``scale`` and ``cluster`` of each ``userid``, given ``(userid, pageid, weight)`` rows.

    A visitor's feature vector holds their weights normalized by ``scale``, an aggregate of those weights.
    Vectors are materialized in MLlib's sparse vector layout and read back as ``VectorUDT``, which avoids
    both a UDF and recomputation on each iteration.
    """
    page_index = materialize(build_page_index(weights), "page_dimensions")
    entries = look_up(weights, page_index, ["pageid"], "inner")
    num_features = page_index.count()
    features_df = entries.groupBy("userid").agg(
        scale.alias("scale"),
        F.sort_array(F.collect_list(F.struct("dimension", "weight"))).alias("entries"),
    )
    vector_sql = (
        f"struct(0Y AS type, {num_features} AS size, entries.dimension AS indices, "
    )
    vector_sql += (
        "transform(entries.weight, weight -> weight / scale) AS values) AS vector"
    )
    spark = weights.sparkSession
    vectors_path = new_scratch_path(spark, "visitor_vectors")
    features_df.selectExpr("userid", "scale", vector_sql).write.parquet(vectors_path)
    vectors = spark.read.schema(
        features_df.drop("entries").schema.add("vector", VectorUDT())
    ).parquet(vectors_path)
    if num_features == 0:
        return vectors.withColumn("cluster", F.lit(0)).drop("vector")
    # The block solver fails when there are fewer distinct vectors than clusters.
    kmeans = KMeans(
        featuresCol="vector",
        predictionCol="cluster",
        k=clusters,
        tol=0.005,
        seed=seed,
        solver="row",
    )
    return kmeans.fit(vectors).transform(vectors).drop("vector")


def segment_visitors(views: DataFrame, segments: int = 6, seed: int = 1) -> DataFrame:
    """Count each visitor's distinct ``views`` and assign a ``segment`` based on their page distribution."""
    view_counts = (
        select_distinct_views(views)
        .groupBy("userid", "pageid")
        .agg(F.count("*").alias("weight"))
    )
    return cluster_visitors(view_counts, F.sum("weight"), segments, seed).toDF(
        "userid", "views", "segment"
    )


def build_page_index(weights: DataFrame) -> DataFrame:
    """Assign each ``pageid`` a unique zero-based ``dimension``. Scales to any number of pages."""
    pages = weights.select("pageid").distinct()
    block = F.shiftright(F.hash("pageid"), BLOCK_BITS)
    page_index = with_row_number(pages, [], [block, "pageid"], block, "dimension")
    return page_index.withColumn("dimension", F.col("dimension").cast("int"))
