"""Snapshots built from landed files cluster lines by order ID for better compression."""

from pyspark.sql import functions as F

from tests.measuring import measure_bytes_read
from tests.tables import march, write_sources
from tillhouse.plans.bronze import land_dump
from tillhouse.plans.silver import clean_landing
from tillhouse.schema import ORDERS
from tillhouse.sources.dumps import DumpFolder
from tillhouse.sources.layers import Lake


def test_lines_with_same_order_id_are_written_to_one_file(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines = [(n // 10, n, 1, 1, "1", "2024-02-01", march(1)) for n in range(200)]
    source = DumpFolder(session, write_sources(tmp_path, {"shop_orders": lines * 2}))
    lake = Lake(session)
    land_dump(lake, ORDERS, source.dump(ORDERS))
    clean_landing(lake, ORDERS, march(1))
    order_files_df = (
        lake.silver(ORDERS).read_date(march(1)).select("order_id", F.input_file_name())
    )
    assert (order_files_df.count(), order_files_df.distinct().count()) == (200, 20)


def test_bronze_is_scanned_once_for_hot_keys_and_once_for_cleaning(spark, tmp_path):
    lines = [(n // 10, n, 1, 1, "1", "2024-02-01", march(1)) for n in range(300_000)]
    source = DumpFolder(spark, write_sources(tmp_path, {"shop_orders": lines}))
    lake = Lake(spark)
    land_dump(lake, ORDERS, source.dump(ORDERS))
    bytes_read = measure_bytes_read(
        spark, lambda: clean_landing(lake, ORDERS, march(1))
    )
    assert bytes_read // sum(lake.bronze(ORDERS).file_sizes(march(1))) == 2
