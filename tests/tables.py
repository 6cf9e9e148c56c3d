"""Helpers for building small source datasets for tests."""

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import create_literal_df
from tillhouse.schema import ORDERS
from tillhouse.sources.scratch import materialize

_ID = pa.int64()
_TEXT = pa.string()
_DATE = pa.date32()
_SHOP_COLUMNS = {
    "orders": {
        "order_id": _ID,
        "product_id": _ID,
        "client_id": _ID,
        "store_id": _ID,
        "quantity": _TEXT,
        "order_date": _TEXT,
    },
    "clients": {"id": _ID, "fullname": _TEXT, "location_area_id": _ID},
    "products": {
        "product_id": _ID,
        "product_name": _TEXT,
        "aisle_id": _ID,
        "department_id": _ID,
    },
    "stores": {"store_id": _ID, "location_area_id": _ID, "store_type_id": _ID},
    "aisles": {"aisle_id": _ID, "aisle": _TEXT},
    "departments": {"department_id": _ID, "department": _TEXT},
    "location_areas": {"area_id": _ID, "area": _TEXT},
    "store_types": {"store_type_id": _ID, "type": _TEXT},
}
SOURCE_COLUMNS = {
    **{
        f"shop_{name}": {**columns, "load_date": _DATE}
        for name, columns in _SHOP_COLUMNS.items()
    },
    "oos_responses": {"response_id": _ID, "load_date": _DATE, "body": _TEXT},
    "landed_csv": {
        "file_id": _ID,
        "load_date": _DATE,
        "table_name": _TEXT,
        "content": _TEXT,
    },
}


def march(day: int) -> date:
    """Return the date for the given day in March 2024."""
    return date(2024, 3, day)


def build_response_body(*records: tuple[object, object]) -> str:
    """Build a JSON response body from (product_id, date) pairs."""
    payload = [{"product_id": product_id, "date": day} for product_id, day in records]
    return json.dumps(payload, default=str)


def build_valid_tables(*days: int) -> dict[str, list[tuple]]:
    """Build source tables with no key violations. The product name and orders vary by day."""
    tables = defaultdict(list)
    for day in days:
        load_date = march(day)
        tables["shop_aisles"].append((1, "dairy", load_date))
        tables["shop_departments"].append((1, "food", load_date))
        tables["shop_location_areas"].append((1, "north", load_date))
        tables["shop_store_types"].append((1, "kiosk", load_date))
        tables["shop_stores"].append((1, 1, 1, load_date))
        tables["shop_clients"].append((1, "Ann", 1, load_date))
        tables["shop_products"].append((1, f"milk {day}", 1, 1, load_date))
        tables["shop_orders"] += [
            (n, 1, 1, 1, "2", "2024-02-01", load_date) for n in range(day)
        ]
        tables["oos_responses"].append(
            (day, load_date, build_response_body((1, load_date)))
        )
    return tables


def create_order_lines_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a typed DataFrame from (order, product, client, store, quantity, date) rows."""
    return create_file_backed_df(spark, rows, ORDERS.ddl)


def create_file_backed_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame backed by multiple files to mimic real job input."""
    return materialize(create_literal_df(spark, list(rows), schema).repartition(3))


def inject_read_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that fails any task reading a row."""
    return df.filter(F.raise_error(F.lit("made to fail")).isNull())


def write_sources(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write each source table as a single Parquet file. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SOURCE_COLUMNS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_partitioned_sources(
    folder: Path, tables: Mapping[str, Iterable[Sequence]]
) -> str:
    """Write the given source tables partitioned by `load_date`."""
    for name, rows in tables.items():
        pq.write_to_dataset(
            _to_arrow_table(name, rows), folder / f"{name}.parquet", ["load_date"]
        )
    return str(folder)


def write_dump(
    folder: Path, name: str, load_date: date, columns: Mapping[str, list]
) -> None:
    """Add a `load_date` partition with an arbitrary schema to a partitioned source table."""
    partition_dir = folder / f"{name}.parquet" / f"load_date={load_date}"
    partition_dir.mkdir(parents=True)
    pq.write_table(pa.table(columns), partition_dir / "part.parquet")


def append_source_file(folder: Path, name: str, rows: Iterable[Sequence]) -> str:
    """Append a part file to a source table stored as a directory."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(name, rows), table_dir / f"part-{uuid.uuid4().hex}.parquet"
    )
    return str(folder)


def _to_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    columns = SOURCE_COLUMNS[name]
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(columns))
