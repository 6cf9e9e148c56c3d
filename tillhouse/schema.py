"""Star schema definition: nine tables with their cleaning rules, column types and keys.

Every load, audit and report is driven by these declarations, so a new source table or key
only needs to be added here.
"""

from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a source table and its target warehouse table.

    Attributes:
        name: table name in the source system and in the lake.
        warehouse_name: name of the dimension or fact table.
        columns: the declared columns and their warehouse types. A dump may have extra columns.
        primary_key: the column that must be unique and non-null; fact tables have none.
        required: rows without a value in this column are dropped during cleaning.
        trimmed: the name column whose leading and trailing spaces are removed during cleaning.
        clustered_by: the preferred id column for clustering stored rows.
        empty_is_null: whether empty strings count as null. True for sources delivered as CSV,
            which cannot distinguish the two.
    """

    name: str
    warehouse_name: str
    columns: dict[str, str]
    primary_key: str | None = None
    required: str | None = None
    trimmed: str | None = None
    clustered_by: str | None = None
    empty_is_null: bool = True

    @property
    def id_columns(self) -> list[str]:
        """The declared id columns."""
        return [
            name for name, data_type in self.columns.items() if data_type == "bigint"
        ]

    @property
    def ddl(self) -> str:
        """The declared columns and their warehouse types as a Spark DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def attributes(self) -> list[str]:
        """The declared columns other than the primary key."""
        return [name for name in self.columns if name != self.primary_key]


@dataclass(frozen=True)
class Key:
    """A key column: either the primary key of `dimension` or a foreign key referencing it."""

    table: Table
    column: str
    dimension: Table

    @property
    def is_primary(self) -> bool:
        """Whether this is the dimension's primary key."""
        return self.table is self.dimension


AISLES = Table(
    "aisles",
    "dim_aisles",
    {"aisle_id": "bigint", "aisle": "string"},
    primary_key="aisle_id",
    required="aisle",
    trimmed="aisle",
)
CLIENTS = Table(
    "clients",
    "dim_clients",
    {"id": "bigint", "fullname": "string", "location_area_id": "bigint"},
    primary_key="id",
    required="fullname",
    trimmed="fullname",
)
DEPARTMENTS = Table(
    "departments",
    "dim_departments",
    {"department_id": "bigint", "department": "string"},
    primary_key="department_id",
    required="department",
    trimmed="department",
)
LOCATION_AREAS = Table(
    "location_areas",
    "dim_location_areas",
    {"area_id": "bigint", "area": "string"},
    primary_key="area_id",
    required="area",
    trimmed="area",
)
PRODUCTS = Table(
    "products",
    "dim_products",
    {
        "product_id": "bigint",
        "product_name": "string",
        "aisle_id": "bigint",
        "department_id": "bigint",
    },
    primary_key="product_id",
    required="product_name",
    trimmed="product_name",
)
STORE_TYPES = Table(
    "store_types",
    "dim_store_types",
    {"store_type_id": "bigint", "type": "string"},
    primary_key="store_type_id",
    required="type",
    trimmed="type",
)
STORES = Table(
    "stores",
    "dim_stores",
    {"store_id": "bigint", "location_area_id": "bigint", "store_type_id": "bigint"},
    primary_key="store_id",
)
ORDERS = Table(
    "orders",
    "fct_orders",
    {
        "order_id": "bigint",
        "product_id": "bigint",
        "client_id": "bigint",
        "store_id": "bigint",
        "quantity": "int",
        "order_date": "date",
    },
    required="product_id",
    clustered_by="order_id",
)
OOS = Table(
    "oos", "fct_oos", {"product_id": "bigint", "date": "date"}, empty_is_null=False
)

DIMENSIONS = (
    AISLES,
    CLIENTS,
    DEPARTMENTS,
    LOCATION_AREAS,
    PRODUCTS,
    STORE_TYPES,
    STORES,
)
SHOP_TABLES = (*DIMENSIONS, ORDERS)
ALL_TABLES = (*SHOP_TABLES, OOS)

PRIMARY_KEYS = tuple(Key(table, table.primary_key, table) for table in DIMENSIONS)

# Star schema relationships. A client's home area is descriptive and intentionally excluded.
FOREIGN_KEYS = (
    Key(ORDERS, "client_id", CLIENTS),
    Key(ORDERS, "product_id", PRODUCTS),
    Key(ORDERS, "store_id", STORES),
    Key(PRODUCTS, "aisle_id", AISLES),
    Key(PRODUCTS, "department_id", DEPARTMENTS),
    Key(STORES, "location_area_id", LOCATION_AREAS),
    Key(STORES, "store_type_id", STORE_TYPES),
    Key(OOS, "product_id", PRODUCTS),
)
ALL_KEYS = (*PRIMARY_KEYS, *FOREIGN_KEYS)


def foreign_keys_of(table: Table) -> list[Key]:
    """Return the foreign keys defined on `table`."""
    return [key for key in FOREIGN_KEYS if key.table is table]
