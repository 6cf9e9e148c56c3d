"""Persistent, incrementally updated tables built from sources that only provide current state.

Jobs that persist a table write it to a subdirectory of `target_dir` and resume from the state
stored there. Without a `target_dir`, they start from scratch in a temporary directory.
"""

from tillhouse.history.clients import clients_upsert
from tillhouse.history.dimensions import dimension_change_feed
from tillhouse.history.orders import orders_change_feed, orders_merge
from tillhouse.history.products import (
    inferred_products,
    orders_product_as_of,
    products_history,
)
from tillhouse.history.stock_outs import oos_for_date, oos_history_merge
from tillhouse.history.store_totals import store_day_refresh
from tillhouse.history.surrogate_keys import star_surrogate_keys

__all__ = [
    "clients_upsert",
    "dimension_change_feed",
    "inferred_products",
    "oos_for_date",
    "oos_history_merge",
    "orders_change_feed",
    "orders_merge",
    "orders_product_as_of",
    "products_history",
    "star_surrogate_keys",
    "store_day_refresh",
]
