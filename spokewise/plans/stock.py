"""Stock on hand, and reorder advice that takes it into account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import RetailTables, retail_tables
from .portfolio import GROUP, REORDER_PRIORITY_SQL, reorder_priority
from .sales import SALES_SUMMARY_SQL, facts_of, product_names, sales_facts


def stock_per_product(tables: RetailTables) -> DataFrame:
    """Units on hand and stores in or out of stock per product_id with stock rows."""
    return (tables.table("stocks").groupBy("product_id")
            .agg(F.sum("quantity").cast("bigint").alias("units_on_hand"),
                 F.count_if(F.col("quantity") > 0).alias("stores_in_stock"),
                 F.count_if(F.col("quantity") == 0).alias("stores_out_of_stock")))


def stock_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product: units on hand across stores, stores stocking it or out.

    Store-product pairs without a stock row count in neither; stock rows of a
    missing product are left out.
    """
    tables = retail_tables(spark, data_dir)
    products = tables.table("products").select("product_id")
    per = stock_per_product(tables)
    return (products.join(per, "product_id", "left")
            .select("product_id",
                    F.coalesce("units_on_hand", F.lit(0)).cast("bigint").alias("units_on_hand"),
                    F.coalesce("stores_in_stock", F.lit(0)).cast("bigint").alias("stores_in_stock"),
                    F.coalesce("stores_out_of_stock", F.lit(0)).cast("bigint").alias("stores_out_of_stock")))


STOCK_ON_HAND_SQL = """
SELECT p.product_id, CAST(coalesce(sum(s.quantity), 0) AS BIGINT) AS units_on_hand,
       count(*) FILTER (WHERE s.quantity > 0) AS stores_in_stock,
       count(*) FILTER (WHERE s.quantity = 0) AS stores_out_of_stock
FROM (SELECT DISTINCT product_id FROM products) p
LEFT JOIN (SELECT DISTINCT * FROM stocks) s ON p.product_id = s.product_id
GROUP BY p.product_id
"""


def group_stock(tables: RetailTables) -> DataFrame:
    """Stock of each product group (name, category name, brand name):
    units on hand, stock rows at 0, stores with no stock row for any product
    of the group."""
    stocks = tables.table("stocks")
    groups = product_names(tables).select("product_id", *GROUP)
    stores = tables.dimension("stores", tables.table("stores").select("store_id").distinct())
    n_stores = stores.agg(F.count(F.lit(1)).alias("_stores"))
    rows = stocks.join(groups, "product_id")
    # Only stores of the stores table count as having a record.
    known = rows.join(stores.withColumn("_known", F.lit(True)), "store_id", "left")
    per = known.groupBy(*GROUP).agg(
        F.sum("quantity").cast("bigint").alias("units_on_hand"),
        F.count_if(F.col("quantity") == 0).alias("stores_out_of_stock"),
        F.count_distinct(F.when(F.col("_known"), F.col("store_id"))).alias("_stocked"))
    return per.crossJoin(F.broadcast(n_stores)).select(
        *GROUP, "units_on_hand", "stores_out_of_stock",
        (F.col("_stores") - F.col("_stocked")).alias("stores_without_record"))


def reorder_candidates_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups to reorder now with their urgency and stock across all stores."""
    tables = retail_tables(spark, data_dir)
    prio = reorder_priority(spark, data_dir).select(*GROUP, "urgency_score")
    stock = group_stock(tables)
    n_stores = tables.table("stores").agg(F.count_distinct("store_id").alias("_stores"))
    out = prio.join(stock, list(GROUP), "left").crossJoin(F.broadcast(n_stores))
    return out.select(
        *GROUP, "urgency_score",
        F.coalesce("units_on_hand", F.lit(0)).cast("bigint").alias("units_on_hand"),
        F.coalesce("stores_out_of_stock", F.lit(0)).cast("bigint").alias("stores_out_of_stock"),
        F.coalesce("stores_without_record", F.col("_stores")).cast("bigint").alias("stores_without_record"))


REORDER_CANDIDATES_STOCK_SQL = f"""WITH rp AS ({REORDER_PRIORITY_SQL}),
g AS (SELECT p.product_id, p.product_name, c.category_name, b.brand_name
      FROM products p JOIN categories c ON p.category_id = c.category_id JOIN brands b ON p.brand_id = b.brand_id),
st AS (SELECT g.product_name, g.category_name, g.brand_name, sum(s.quantity) AS units,
              count(*) FILTER (WHERE s.quantity = 0) AS outs,
              count(DISTINCT s.store_id) FILTER (WHERE s.store_id IN (SELECT store_id FROM stores)) AS stocked
       FROM (SELECT DISTINCT * FROM stocks) s JOIN g ON s.product_id = g.product_id
       GROUP BY ALL)
SELECT rp.product_name, rp.category_name, rp.brand_name, rp.urgency_score,
       CAST(coalesce(st.units, 0) AS BIGINT) AS units_on_hand, coalesce(st.outs, 0) AS stores_out_of_stock,
       (SELECT count(DISTINCT store_id) FROM stores) - coalesce(st.stocked, 0) AS stores_without_record
FROM rp LEFT JOIN st ON rp.product_name = st.product_name AND rp.category_name = st.category_name
                     AND rp.brand_name = st.brand_name
"""


def brand_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from order to delivery per brand name: the longest, where several brands share a name."""
    times = spark.read.parquet(f"{data_dir.rstrip('/')}/brand_lead_times.parquet")
    brands = retail_tables(spark, data_dir).table("brands").select("brand_id", "brand_name")
    return brands.join(times, "brand_id").groupBy("brand_name").agg(F.max("lead_time_days").cast("int").alias("lead_time_days"))


def with_cover_of(candidates: DataFrame, sales: DataFrame, lead_times: DataFrame) -> DataFrame:
    """Add how long the stock of a product group lasts, and whether to order now.

    daily_units = units sold / days from the first to the last sale of all
    groups; cover_days = units on hand / daily_units. An order is due when the
    stock lasts no longer than the delivery takes. This is decided on whole
    numbers, so a tie counts as due. Groups without sales, stock or lead time stay.
    """
    per = sales.groupBy(*GROUP).agg(F.sum("quantity").cast("bigint").alias("_sold"), F.min("order_date").alias("_first"),
                                    F.max("order_date").alias("_last"))
    # One row per product group.
    everyone = Window.partitionBy()
    per = per.select(*GROUP, "_sold", (F.datediff(F.max("_last").over(everyone), F.min("_first").over(everyone)) + 1)
                     .cast("bigint").alias("_days"))
    sells = F.col("_sold") > 0
    daily = F.col("_sold") / F.col("_days")
    due = F.col("units_on_hand") * F.col("_days") <= F.col("lead_time_days") * F.col("_sold")
    return (candidates.join(per, list(GROUP), "left").join(lead_times, "brand_name", "left")
            .select(*GROUP, "urgency_score", "units_on_hand", daily.alias("daily_units"),
                    F.when(sells, F.col("units_on_hand") / daily).alias("cover_days"), "lead_time_days",
                    F.when(sells, due).alias("order_now")))


def reorder_with_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products to reorder, how long their stock lasts, and whether an order is due now."""
    candidates = reorder_candidates_stock(spark, data_dir).select(*GROUP, "urgency_score", "units_on_hand")
    return with_cover_of(candidates, facts_of(spark, data_dir), brand_lead_times(spark, data_dir))


REORDER_WITH_COVER_SQL = f"""WITH c AS ({REORDER_CANDIDATES_STOCK_SQL}),
f AS ({SALES_SUMMARY_SQL}),
d AS (SELECT date_diff('day', min(order_date), max(order_date)) + 1 AS days FROM f),
u AS (SELECT product_name, category_name, brand_name, CAST(sum(quantity) AS BIGINT) AS units FROM f GROUP BY ALL),
l AS (SELECT brand_name, max(lead_time_days) AS lead FROM brands JOIN brand_lead_times USING (brand_id) GROUP BY ALL)
SELECT c.product_name, c.category_name, c.brand_name, c.urgency_score, c.units_on_hand, u.units / d.days AS daily_units,
       CASE WHEN u.units > 0 THEN c.units_on_hand / (u.units / d.days) END AS cover_days, l.lead AS lead_time_days,
       CASE WHEN u.units > 0 THEN c.units_on_hand * d.days <= l.lead * u.units END AS order_now
FROM c LEFT JOIN u USING (product_name, category_name, brand_name) LEFT JOIN l USING (brand_name) CROSS JOIN d
"""


def stock_cover_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of stock left per product at its average daily sales.

    avg_daily_units = units the product sold in the fact rows / days from the
    first to the last order date of all fact rows; cover_days = units on hand
    across stores / avg_daily_units (NULL when the product sold nothing).
    One pass over the facts: sums and date bounds per product, then the
    overall bounds by a window over the product table (bounded by products).
    """
    tables = retail_tables(spark, data_dir)
    facts = sales_facts(tables, keep=("product_id",))
    per = facts.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units_sold"),
                                          F.min("order_date").alias("_first"), F.max("order_date").alias("_last"))
    everyone = Window.partitionBy()
    per = per.withColumn("_days", F.datediff(F.max("_last").over(everyone), F.min("_first").over(everyone)) + 1)
    on_hand = stock_on_hand(spark, data_dir).select("product_id", "units_on_hand")
    daily = F.col("units_sold").cast("double") / F.col("_days").cast("double")
    return (on_hand.join(per, "product_id", "left")
            .select("product_id", "units_on_hand", F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
                    F.coalesce(daily, F.lit(0.0)).alias("avg_daily_units"),
                    F.when(daily > 0, F.col("units_on_hand").cast("double") / daily).alias("cover_days")))


STOCK_COVER_DAYS_SQL = f"""WITH oh AS ({STOCK_ON_HAND_SQL}),
f AS ({SALES_SUMMARY_SQL.replace("SELECT i.order_id,", "SELECT i.product_id, i.order_id,")}),
d AS (SELECT date_diff('day', min(order_date), max(order_date)) + 1 AS days FROM f),
u AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units FROM f GROUP BY product_id)
SELECT oh.product_id, oh.units_on_hand, coalesce(u.units, 0) AS units_sold,
       coalesce(CAST(u.units AS DOUBLE) / d.days, 0.0) AS avg_daily_units,
       CASE WHEN u.units > 0 THEN oh.units_on_hand / (CAST(u.units AS DOUBLE) / d.days) END AS cover_days
FROM oh LEFT JOIN u ON oh.product_id = u.product_id, d
"""
