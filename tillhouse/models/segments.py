"""Cluster clients by the departments they purchase from."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.concurrency import run_concurrently
from tillhouse.operators.joins import lookup, star_join
from tillhouse.operators.running import rank_distinct_values
from tillhouse.operators.skew import transform_by_key
from tillhouse.schema import PRODUCTS
from tillhouse.sources.scratch import materialize
from tillhouse.star import open_star_schema

NUM_SEGMENTS = 8
# A poor initialization can merge two distinct clusters, so keep the best of several runs.
NUM_KMEANS_RUNS = 3


def build_client_profiles(
    lines: DataFrame, products: DataFrame, raw_lines: DataFrame | None = None
) -> DataFrame:
    """Return each client's `line_count` and share of lines per department as sparse `features`.

    Args:
        raw_lines: the lines before deduplication, which are cheaper to scan for hot keys.
    """

    def count_lines(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("client_id", (F.col("axis") - 1).alias("axis"))
            .count()
            .groupBy("client_id")
            .agg(
                F.sum("count").alias("line_count"),
                F.sort_array(F.collect_list(F.struct("axis", "count"))).alias("counts"),
            )
        )

    catalogue = products.select("product_id", "department_id").dropna()
    indices = rank_distinct_values(catalogue, "department_id", "axis")
    indexed = materialize(
        lookup(catalogue, indices, "department_id").select("product_id", "axis")
    )
    # Keep the order id: it distinguishes a client's lines for one product so they can be salted.
    purchases = lines.drop("store_id", "quantity", "order_date")
    joined = star_join(purchases, {"product_id": indexed}, raw_lines, narrow=True)
    joined = joined.select("client_id", "axis").dropna()
    line_counts = transform_by_key(
        joined, ["client_id"], count_lines, key_source=raw_lines
    )
    shares = F.transform("counts", lambda entry: entry["count"] / F.col("line_count"))
    features = _sparse_vector(indices.count(), F.col("counts.axis"), shares)
    return line_counts.select("client_id", "line_count", features.alias("features"))


def segment_clients(
    profiles: DataFrame, k: int = NUM_SEGMENTS, seed: int = 1
) -> DataFrame:
    """Assign each client to the `segment` with the nearest k-means centroid."""
    vectors = materialize(profiles)
    if vectors.isEmpty():
        predictions = vectors.withColumn("segment", F.lit(0))
    else:
        kmeans = KMeans(k=k, maxIter=60, tol=1e-3, predictionCol="segment")
        runs = [
            partial(kmeans.fit, vectors, {kmeans.seed: seed + n})
            for n in range(NUM_KMEANS_RUNS)
        ]
        models = run_concurrently(vectors.sparkSession, *runs)
        predictions = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(vectors)
    return predictions.select("client_id", "line_count", "segment")


def client_segments(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster clients into eight segments by the departments they purchase from.

    Features are shares rather than totals, so segments reflect preferences, not purchase volume.

    Returns one row per `client_id` with its `line_count` in known departments and its `segment`.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    products = star.dimension(PRODUCTS)
    raw_lines = star.lines(keep_copies=True)
    return segment_clients(build_client_profiles(star.lines(), products, raw_lines))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via JSON, since Spark has no built-in function for it."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*[column.alias(name) for name, column in fields.items()]).alias(
        "vector"
    )
    return F.from_json(
        F.to_json(F.struct(vector)), StructType().add("vector", VectorUDT())
    ).vector
