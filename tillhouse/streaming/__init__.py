"""Restartable streaming jobs that process source files incrementally.

Each call processes the files that have arrived since the last call with the same `target_dir`, in
batches of `files_per_batch` if set, and returns the stored table. The result does not depend on
file order or batch boundaries. To run a sink continuously instead, pass it
to `running.start`.
"""

from tillhouse.streaming.orders import (
    stream_area_week_totals,
    stream_orders_out_of_stock,
    stream_orders_to_silver,
)
from tillhouse.streaming.products import stream_products_upsert
from tillhouse.streaming.stock_outs import stream_oos_alerts, stream_oos_ingest

__all__ = [
    "stream_area_week_totals",
    "stream_oos_alerts",
    "stream_oos_ingest",
    "stream_orders_out_of_stock",
    "stream_orders_to_silver",
    "stream_products_upsert",
]
