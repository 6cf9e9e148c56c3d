"""Analytical reports on the star schema.

Reports read the warehouse in `warehouse_dir` if given, and otherwise clean the latest dumps
on the fly. Net units are units purchased minus units returned. Dimensions are deduplicated
by key before they are joined.
"""

from tillhouse.reports.baskets import (
    anchor_products,
    basket_pairs,
    frequent_bundles,
    product_families,
)
from tillhouse.reports.clients import (
    client_activity_scores,
    client_area_flows,
    client_duplicate_groups,
    cohort_retention,
    product_reorder_rate,
)
from tillhouse.reports.estimates import (
    approx_basket_quantiles,
    approx_client_reach,
    approx_heavy_keys,
)
from tillhouse.reports.headers import order_headers
from tillhouse.reports.returns import returns_to_purchases
from tillhouse.reports.sales import (
    department_aisle_rollup,
    order_lines_wide,
    product_abc_classes,
    store_daily_trend,
    store_type_area_cube,
    top_products_per_area,
)
from tillhouse.reports.stock_outs import (
    oos_lost_units,
    oos_rate_by_department,
    oos_spells,
    oos_substitutes,
)

__all__ = [
    "anchor_products",
    "approx_basket_quantiles",
    "approx_client_reach",
    "approx_heavy_keys",
    "basket_pairs",
    "client_activity_scores",
    "client_area_flows",
    "client_duplicate_groups",
    "cohort_retention",
    "department_aisle_rollup",
    "frequent_bundles",
    "oos_lost_units",
    "oos_rate_by_department",
    "oos_spells",
    "oos_substitutes",
    "order_headers",
    "order_lines_wide",
    "product_abc_classes",
    "product_families",
    "product_reorder_rate",
    "returns_to_purchases",
    "store_daily_trend",
    "store_type_area_cube",
    "top_products_per_area",
]
