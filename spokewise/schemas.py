"""Declared schema of the nine retail tables and of the sales fact table.

Everything that validates, loads or joins the store tables reads its column
types, NOT NULL rules, length limits, keys and references from here, so the
rules live in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    not_null: bool = False
    max_chars: int | None = None


def _s(name: str, not_null: bool = False, max_chars: int = 255) -> Column:
    return Column(name, "string", not_null, max_chars)


# Column order is the file order of each table.
TABLES: dict[str, tuple[Column, ...]] = {
    "brands": (
        Column("brand_id", "bigint", True),
        _s("brand_name", True),
    ),
    "categories": (
        Column("category_id", "bigint", True),
        _s("category_name", True),
    ),
    "stores": (
        Column("store_id", "bigint", True),
        _s("store_name", True),
        _s("phone", max_chars=25),
        _s("email"),
        _s("street"),
        _s("city", max_chars=100),
        _s("state", max_chars=50),
        _s("zip_code", max_chars=10),
    ),
    "staffs": (
        Column("staff_id", "bigint", True),
        _s("first_name", True, 50),
        _s("last_name", True, 50),
        _s("email", True),
        _s("phone", max_chars=25),
        Column("active", "smallint", True),
        Column("store_id", "bigint", True),
        Column("manager_id", "bigint"),
    ),
    "products": (
        Column("product_id", "bigint", True),
        _s("product_name", True),
        Column("brand_id", "bigint", True),
        Column("category_id", "bigint", True),
        Column("model_year", "smallint", True),
        Column("list_price", "decimal(10,2)", True),
    ),
    "stocks": (
        Column("store_id", "bigint", True),
        Column("product_id", "bigint", True),
        Column("quantity", "int", True),
    ),
    "customers": (
        Column("customer_id", "bigint", True),
        _s("first_name", True),
        _s("last_name", True),
        _s("phone", max_chars=25),
        _s("email"),
        _s("street"),
        _s("city", max_chars=100),
        _s("state", max_chars=50),
        _s("zip_code", max_chars=10),
    ),
    "store_orders": (
        Column("order_id", "bigint", True),
        Column("customer_id", "bigint"),
        Column("order_status", "smallint", True),
        Column("order_date", "date", True),
        Column("required_date", "date", True),
        Column("shipped_date", "date"),
        Column("store_id", "bigint", True),
        Column("staff_id", "bigint", True),
    ),
    "order_items": (
        Column("order_id", "bigint", True),
        Column("item_id", "int", True),
        Column("product_id", "bigint", True),
        Column("quantity", "int", True),
        Column("list_price", "decimal(10,2)", True),
        Column("discount", "decimal(4,2)", True),
    ),
}

# Load order: parents before children.
TABLE_NAMES: tuple[str, ...] = (
    "brands", "categories", "stores", "staffs", "products",
    "stocks", "customers", "store_orders", "order_items",
)

PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "brands": ("brand_id",),
    "categories": ("category_id",),
    "stores": ("store_id",),
    "staffs": ("staff_id",),
    "products": ("product_id",),
    "stocks": ("store_id", "product_id"),
    "customers": ("customer_id",),
    "store_orders": ("order_id",),
    "order_items": ("order_id", "item_id"),
}


@dataclass(frozen=True)
class Reference:
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


# The eleven declared foreign keys, the staff self-reference included.
REFERENCES: tuple[Reference, ...] = (
    Reference("products", "brand_id", "brands", "brand_id"),
    Reference("products", "category_id", "categories", "category_id"),
    Reference("stocks", "store_id", "stores", "store_id"),
    Reference("stocks", "product_id", "products", "product_id"),
    Reference("staffs", "store_id", "stores", "store_id"),
    Reference("staffs", "manager_id", "staffs", "staff_id"),
    Reference("store_orders", "customer_id", "customers", "customer_id"),
    Reference("store_orders", "store_id", "stores", "store_id"),
    Reference("store_orders", "staff_id", "staffs", "staff_id"),
    Reference("order_items", "order_id", "store_orders", "order_id"),
    Reference("order_items", "product_id", "products", "product_id"),
)

# Column defaults applied when a column is absent from an input file.
DEFAULTS: dict[str, dict[str, str]] = {
    "staffs": {"active": "CAST(1 AS SMALLINT)"},
    "stocks": {"quantity": "CAST(0 AS INT)"},
    "order_items": {"discount": "CAST(0.00 AS DECIMAL(4,2))"},
}

# Display names of the load report's row counts.
DISPLAY_NAMES: dict[str, str] = {
    "brands": "Brands",
    "categories": "Categories",
    "stores": "Stores",
    "staffs": "Staffs",
    "customers": "Customers",
    "products": "Products",
    "stocks": "Stocks",
    "store_orders": "Orders",
    "order_items": "Order Items",
}

# Dimension tables are sized once for the whole data set and do not grow with
# order volume; they are the only tables ever broadcast, and only after their
# row count is checked against this bound.
DIMENSION_TABLES: tuple[str, ...] = (
    "brands", "categories", "stores", "staffs", "products", "stocks",
)
MAX_BROADCAST_ROWS = 200_000

# Tables whose source holds each row once, so reading them needs no dedup.
# Customers, orders and order lines may carry re-sent copies of a row.
ONCE_TABLES: tuple[str, ...] = DIMENSION_TABLES

FACT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("order_id", "bigint"),
    ("item_id", "int"),
    ("order_date", "date"),
    ("order_status", "smallint"),
    ("customer_name", "string"),
    ("city", "string"),
    ("state", "string"),
    ("product_name", "string"),
    ("brand_name", "string"),
    ("category_name", "string"),
    ("quantity", "int"),
    ("list_price", "decimal(10,2)"),
    ("discount", "decimal(4,2)"),
    ("revenue", "decimal(26,2)"),
    ("store_name", "string"),
    ("staff_name", "string"),
    ("shipped_date", "date"),
)
FACT_NAMES: tuple[str, ...] = tuple(c for c, _ in FACT_COLUMNS)


def ddl(columns) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in columns)


def table_ddl(table: str) -> str:
    return ddl((c.name, c.type) for c in TABLES[table])


def struct_type(table: str) -> T.StructType:
    """Declared schema of a table (needs an active session to parse)."""
    return T.StructType.fromDDL(table_ddl(table))


def fact_schema() -> T.StructType:
    """Schema of the fact table (needs an active session to parse)."""
    return T.StructType.fromDDL(ddl(FACT_COLUMNS))
