"""The sales fact table: one row per order line with its order, customer,
product, brand, category, store and staff member.

Join plan. Order lines are the largest table, orders about half as many rows,
customers grow with the data, and the six other tables are dimensions of a
bounded size. So:

1. orders join customers on customer_id; this is a shuffle join, because
   customers grow with the data. A customer holding a large share of orders is
   split by adaptive skew-join handling. Only then are orders deduplicated on
   order_id: that shuffle also brings them to their lines.
2. stores and staff are broadcast into that join (checked sizes).
3. order lines are deduplicated on (order_id, item_id), a shuffle that spreads
   even a huge order, and joined to the orders on order_id, where all lines of
   one order meet in a task.
4. products with brand and category names are one broadcast table, so the hot
   product (on a tenth of all lines) never forms a shuffle partition.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.columns import full_name, line_revenue
from ..session import new_work_dir
from ..sources.stored import store_for_joining
from ..sources.tables import RetailTables, retail_tables


def product_names(tables: RetailTables) -> DataFrame:
    """product_id with product, brand and category names (bounded by products)."""
    brands = tables.dimension("brands", tables.table("brands").select("brand_id", "brand_name"))
    cats = tables.dimension("categories", tables.table("categories").select("category_id", "category_name"))
    prods = (tables.table("products")
             .select("product_id", "product_name", "brand_id", "category_id")
             .join(brands, "brand_id").join(cats, "category_id")
             .select("product_id", "product_name", "brand_name", "category_name"))
    return tables.small("products", prods)


def orders_with_names(tables: RetailTables, keep=()) -> DataFrame:
    """Distinct orders with customer, store and staff names (inner joins).

    The id columns are dropped unless named in ``keep``.
    """
    orders = tables.raw("store_orders").select(
        "order_id", "customer_id", "order_status", "order_date", "shipped_date", "store_id", "staff_id")
    customers = tables.distinct_rows("customers", "customer_id", "first_name", "last_name", "city", "state").select(
        "customer_id", full_name("first_name", "last_name").alias("customer_name"), "city", "state")
    stores = tables.dimension("stores", tables.table("stores").select("store_id", "store_name"))
    staffs = tables.dimension("staffs", tables.table("staffs").select(
        "staff_id", full_name("first_name", "last_name").alias("staff_name")))
    named = (orders.join(customers, "customer_id")
             .join(stores, "store_id")
             .join(staffs, "staff_id")
             .drop(*[c for c in ("customer_id", "store_id", "staff_id") if c not in keep]))
    return tables.without_copies("store_orders", named)


def sales_facts(tables: RetailTables, keep=()) -> DataFrame:
    """One fact row per distinct order line whose order, customer, product,
    brand, category, store and staff member all exist.

    Orders without a customer drop out; every status stays. revenue is the
    line's quantity * list_price * (1 - discount) rounded to cents. ``keep``
    adds order columns (customer_id, store_id, staff_id) after the fact columns.
    """
    items = tables.table("order_items")
    facts = (items.join(orders_with_names(tables, keep), "order_id")
             .join(product_names(tables), "product_id")
             .withColumn("revenue", line_revenue()))
    return facts.select(*schemas.FACT_NAMES, *keep)


def build_sales_summary(spark: SparkSession, data_dir: str, view_name: str = "sales_summary") -> DataFrame:
    """Build the fact table from the nine tables and register it as a view."""
    facts = sales_facts(retail_tables(spark, data_dir))
    facts.createOrReplaceTempView(view_name)
    return facts


def sales_from_stored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact rows by way of orders and lines that were stored for joining first."""
    return sales_facts(store_for_joining(RetailTables(spark, data_dir), new_work_dir(spark, "joined_orders")))


def register_sales_view(sales: DataFrame, view_name: str = "sales_summary") -> DataFrame:
    """Make a fact DataFrame queryable by name in SQL."""
    sales.createOrReplaceTempView(view_name)
    return sales


_PINNED: dict[tuple[int, str], DataFrame] = {}


def facts_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact rows of a data folder (the persisted copy inside `pinned_facts`)."""
    key = (id(spark), data_dir.rstrip("/"))
    if key in _PINNED:
        return _PINNED[key]
    return sales_facts(retail_tables(spark, data_dir))


@contextmanager
def pinned_facts(spark: SparkSession, data_dir: str):
    """Persist the fact rows while a group of jobs runs over them.

    Jobs inside the block that read the facts of ``data_dir`` share one
    persisted copy (memory, spilling to disk; lost blocks are recomputed from
    the tables); it is released when the block ends.
    """
    key = (id(spark), data_dir.rstrip("/"))
    facts = sales_facts(retail_tables(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    _PINNED[key] = facts
    try:
        yield facts
    finally:
        _PINNED.pop(key, None)
        facts.unpersist()


# --- validation gate ---------------------------------------------------------

def validation_summary(sales: DataFrame) -> DataFrame:
    """Range checks that must pass before an export, as one row.

    row_count, smallest quantity and list_price, NULL discounts, discounts
    outside [0, 1] and the verdict ``passed`` (false when any part is NULL).
    """
    d = F.col("discount")
    s = sales.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("quantity").alias("min_quantity"),
        F.min("list_price").alias("min_list_price"),
        F.count_if(d.isNull()).alias("null_discounts"),
        F.count_if((d < 0) | (d > 1)).alias("discounts_out_of_range"),
    )
    passed = ((F.col("row_count") > 0) & (F.col("min_quantity") >= 0) & (F.col("min_list_price") > 0)
              & (F.col("null_discounts") == 0) & (F.col("discounts_out_of_range") == 0))
    return s.withColumn("passed", F.coalesce(passed, F.lit(False)))


def sales_validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation_summary(facts_of(spark, data_dir))


class ValidationError(RuntimeError):
    pass


def require_valid(sales: DataFrame) -> dict:
    """Run the gate; raise `ValidationError` when any check fails."""
    row = validation_summary(sales).first().asDict()
    if not row["passed"]:
        raise ValidationError(f"sales rows failed validation: {row}")
    return row


SALES_SUMMARY_SQL = """
SELECT i.order_id, i.item_id, o.order_date, o.order_status,
       c.first_name || ' ' || c.last_name AS customer_name, c.city, c.state,
       p.product_name, b.brand_name, g.category_name, i.quantity, i.list_price, i.discount,
       round(i.quantity * i.list_price * (1 - i.discount), 2) AS revenue,
       s.store_name, f.first_name || ' ' || f.last_name AS staff_name, o.shipped_date
FROM (SELECT DISTINCT * FROM order_items) i
JOIN (SELECT DISTINCT * FROM store_orders) o ON i.order_id = o.order_id
JOIN (SELECT DISTINCT * FROM customers) c ON o.customer_id = c.customer_id
JOIN (SELECT DISTINCT * FROM products) p ON i.product_id = p.product_id
JOIN (SELECT DISTINCT * FROM brands) b ON p.brand_id = b.brand_id
JOIN (SELECT DISTINCT * FROM categories) g ON p.category_id = g.category_id
JOIN (SELECT DISTINCT * FROM stores) s ON o.store_id = s.store_id
JOIN (SELECT DISTINCT * FROM staffs) f ON o.staff_id = f.staff_id
"""

SALES_VALIDATION_SQL = f"""
WITH f AS ({SALES_SUMMARY_SQL})
SELECT row_count, min_quantity, min_list_price, null_discounts, discounts_out_of_range,
       coalesce(row_count > 0 AND min_quantity >= 0 AND min_list_price > 0
                AND null_discounts = 0 AND discounts_out_of_range = 0, false) AS passed
FROM (SELECT count(*) AS row_count, min(quantity) AS min_quantity, min(list_price) AS min_list_price,
             count(*) FILTER (WHERE discount IS NULL) AS null_discounts,
             count(*) FILTER (WHERE discount < 0 OR discount > 1) AS discounts_out_of_range
      FROM f)
"""
