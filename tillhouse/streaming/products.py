"""Streaming upserts of product dumps, which may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.cleaning import clean
from tillhouse.operators.keys import get_latest_per_key
from tillhouse.schema import PRODUCTS
from tillhouse.sources.scratch import scratch_folder
from tillhouse.sources.tables import PartitionedTable
from tillhouse.streaming.running import catch_up, raw_schema, read_stream

# Bucket by contiguous id range, because each dump file holds such a range. IDS_PER_RANGE is the
# minimum range size; it is increased if the first batch would fill more than RANGES_PER_BATCH.
IDS_PER_RANGE = 1 << 10
RANGES_PER_BATCH = 16
NUM_BUCKETS = 256


class ProductSink:
    """Upserts the latest row per product. Idempotent and order-independent, so replays are safe.

    The table is partitioned into id buckets, and each batch rewrites only the affected buckets.
    """

    def __init__(self, spark: SparkSession, root: str):
        schema = f"{raw_schema(PRODUCTS)}, bucket int"
        self._stored = PartitionedTable.named(spark, root, "products", schema, "bucket")

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        layout = next(
            iter(self._stored.notes().values()), None
        ) or _choose_bucket_layout(batch_df)
        bucket = F.expr(
            f"int(pmod(product_id div {layout['ids_per_run']}, {NUM_BUCKETS}))"
        )
        incoming = clean(batch_df, PRODUCTS, keep_copies=True).withColumn(
            "bucket", bucket
        )
        buckets = [
            row.bucket
            for row in incoming.select("bucket").dropna().distinct().collect()
        ]
        candidates = incoming.unionByName(self._stored.read_partitions(buckets))
        latest = get_latest_per_key(candidates, PRODUCTS)
        self._stored.replace_partitions(buckets, latest, notes=layout)

    def read(self) -> DataFrame:
        """Return the latest row for each product."""
        return self._stored.read().drop("bucket")


def stream_products_upsert(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest row for each product; an older row never overwrites a newer one.

    Returns one row per `product_id` ever received with a name, including that row's `load_date`.
    """
    root = target_dir or scratch_folder(spark, "product_stream")
    sink = ProductSink(spark, root)
    catch_up(read_stream(spark, source_dir, PRODUCTS, files_per_batch), sink, root)
    return sink.read()


def _choose_bucket_layout(first_batch: DataFrame) -> dict[str, int]:
    product_count = first_batch.agg(F.approx_count_distinct("product_id")).first()[0]
    return {"ids_per_run": max(IDS_PER_RANGE, product_count // RANGES_PER_BATCH)}
