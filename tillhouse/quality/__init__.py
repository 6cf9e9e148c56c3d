"""Data quality checks for source data and loaded tables."""

from tillhouse.quality.csv_files import csv_file_check
from tillhouse.quality.deliveries import (
    cast_loss_report,
    column_profile,
    dump_drift,
    oos_day_status,
)
from tillhouse.quality.keys import fk_orphans, key_audit, pk_violations
from tillhouse.quality.orders import (
    late_order_lines,
    order_conflicts,
    orders_quarantine,
)
from tillhouse.quality.stores import store_volume_check

__all__ = [
    "cast_loss_report",
    "column_profile",
    "csv_file_check",
    "dump_drift",
    "fk_orphans",
    "key_audit",
    "late_order_lines",
    "oos_day_status",
    "order_conflicts",
    "orders_quarantine",
    "pk_violations",
    "store_volume_check",
]
