"""ETL jobs that load source data through Bronze and Silver into the warehouse.

`daily_warehouse_load` runs all stages; the other jobs run a single stage or build a single table.
If no lake or warehouse directory is given, a new scratch directory is used.
"""

from tillhouse.plans.bronze import api_to_bronze, db_to_bronze
from tillhouse.plans.daily import daily_warehouse_load
from tillhouse.plans.gold import (
    gold_aisles,
    gold_clients,
    gold_departments,
    gold_location_areas,
    gold_oos,
    gold_orders,
    gold_products,
    gold_store_types,
    gold_stores,
    silver_to_warehouse,
)
from tillhouse.plans.publish import publish_valid_star
from tillhouse.plans.reconcile import load_reconciliation
from tillhouse.plans.replay import csv_replay_clients, csv_replay_orders
from tillhouse.plans.sample import sample_star_by_client
from tillhouse.plans.silver import api_to_silver, backfill_run_dates, db_to_silver

__all__ = [
    "api_to_bronze",
    "api_to_silver",
    "backfill_run_dates",
    "csv_replay_clients",
    "csv_replay_orders",
    "daily_warehouse_load",
    "db_to_bronze",
    "db_to_silver",
    "gold_aisles",
    "gold_clients",
    "gold_departments",
    "gold_location_areas",
    "gold_oos",
    "gold_orders",
    "gold_products",
    "gold_store_types",
    "gold_stores",
    "load_reconciliation",
    "publish_valid_star",
    "sample_star_by_client",
    "silver_to_warehouse",
]
