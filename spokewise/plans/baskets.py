"""Products that are bought together, for cross-selling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import materialize
from ..sources.tables import RetailTables, retail_tables

COUNTS = ("orders_a", "orders_b", "orders_together")


def baskets_of(lines: DataFrame) -> DataFrame:
    """One row per order with its distinct products in ascending order, as ``products``.

    Cancelled lines (quantity 0) do not count. The array is bounded by the
    product table, however many lines an order has: copies are dropped before
    the shuffle already. The hot product is one entry in many small arrays.
    """
    bought = lines.where(F.col("quantity") > 0).select("order_id", "product_id")
    return bought.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))


def pair_counts(baskets: DataFrame) -> DataFrame:
    """Orders with both products of each pair, ``product_a`` being the smaller id.

    Each product is paired with those after it, so a pair is met once per
    order. The counts are combined before the shuffle.
    """
    rest = baskets.select(F.posexplode("products").alias("_at", "product_a"), "products").where(
        F.col("_at") + 1 < F.size("products"))
    pairs = rest.select("product_a", F.explode(F.slice("products", F.col("_at") + 2, F.size("products"))).alias("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))


def association(baskets: DataFrame) -> DataFrame:
    """All pairs with support, confidence both ways, and lift.

    ``baskets`` is read twice, so pass a written table. Lift says how much
    oftener the two are together than if buyers chose them independently.
    """
    orders = baskets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"))
    total = F.broadcast(baskets.agg(F.count(F.lit(1)).alias("_all")))
    pairs = pair_counts(baskets)
    for side in ("a", "b"):
        # One row per product.
        pairs = pairs.join(orders.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")),
                           f"product_{side}")
    a, b, both = (F.col(c).cast("double") for c in COUNTS)
    return pairs.crossJoin(total).select(
        "product_a", "product_b", *COUNTS, (both / F.col("_all")).alias("support"), (both / a).alias("confidence_ab"),
        (both / b).alias("confidence_ba"), (both * F.col("_all") / (a * b)).alias("lift"))


def products_bought_together_of(tables: RetailTables) -> DataFrame:
    """`association` of all orders, with product names where the product table has them."""
    names = tables.table("products").select("product_id", "product_name")
    found = association(materialize(baskets_of(tables.raw("order_items"))))
    for side in ("a", "b"):
        own = names.select(F.col("product_id").alias(f"product_{side}"), F.col("product_name").alias(f"name_{side}"))
        found = found.join(tables.small("products", own), f"product_{side}", "left")
    return found.select("product_a", "product_b", "name_a", "name_b", *COUNTS, "support", "confidence_ab",
                        "confidence_ba", "lift")


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of products that some order has, and how much oftener than by chance."""
    return products_bought_together_of(retail_tables(spark, data_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE quantity > 0),
n AS (SELECT CAST(count(DISTINCT order_id) AS DOUBLE) AS n FROM b),
o AS (SELECT product_id, count(*) AS orders FROM b GROUP BY product_id),
t AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, pa.product_name AS name_a, pb.product_name AS name_b, oa.orders AS orders_a,
       ob.orders AS orders_b, together AS orders_together, together / n AS support, together / oa.orders AS confidence_ab,
       together / ob.orders AS confidence_ba, together * n / (CAST(oa.orders AS DOUBLE) * ob.orders) AS lift
FROM t JOIN o oa ON oa.product_id = product_a JOIN o ob ON ob.product_id = product_b CROSS JOIN n
LEFT JOIN products pa ON pa.product_id = product_a LEFT JOIN products pb ON pb.product_id = product_b
"""
