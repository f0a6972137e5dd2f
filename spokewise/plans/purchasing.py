"""What each store has to order so that its stock covers the demand of a month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import RetailTables, retail_tables

PERIOD_DAYS = 30
#: Share of periods whose demand the stock has to cover, as a whole-number ratio.
COVERED = (95, 100)

ITEM = ["store_id", "product_id"]


def period_demand(daily: DataFrame, calendar: DataFrame, days: int = PERIOD_DAYS, covered=COVERED) -> DataFrame:
    """Units per store and product that suffice in a share ``covered`` of all periods of ``days`` days.

    ``daily`` has units per store, product and ``order_date``, ``calendar`` one
    row with the ``_first`` and ``_last`` day. Periods overlap; one starts on
    every day but the last ones. A day's units belong to the periods that start
    within the ``days`` days up to it, so the demand of a period changes only
    where one of these stretches begins or ends. Between such points periods
    are equal and are counted together; days without sales cost nothing.
    """
    share, whole = covered
    bounded = daily.crossJoin(F.broadcast(calendar)).withColumn("_ends", F.date_sub("_last", days - 2))
    begins = F.greatest(F.date_sub("order_date", days - 1), "_first")
    ends = F.least(F.date_add("order_date", 1), "_ends")
    points = F.array(F.struct(begins.alias("at"), F.col("units").alias("more")), F.struct(ends.alias("at"), (-F.col("units")).alias("more")))
    ordered = Window.partitionBy(*ITEM).orderBy("at")
    steps = bounded.where(begins < ends).select(*ITEM, "_first", "_ends", F.explode(points).alias("p")).groupBy(
        *ITEM, "_first", "_ends", F.col("p.at").alias("at")).agg(F.sum("p.more").alias("more"))
    levels = steps.select(*ITEM, F.datediff("_ends", "_first").alias("_periods"), F.sum("more").over(ordered).alias("units"),
                          F.coalesce(F.datediff(F.lead("at").over(ordered), "at"), F.lit(0)).alias("_n"))
    counted = levels.groupBy(*ITEM, "_periods", "units").agg(F.sum("_n").alias("_n"))
    above = F.coalesce(F.sum("_n").over(Window.partitionBy(*ITEM).orderBy(F.desc("units")).rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    # Enough are units with few enough periods above them; with few enough periods above 0, none are needed.
    enough = counted.withColumn("_above", above).where(F.col("_above") * whole <= (whole - share) * F.col("_periods"))
    sold = F.sum(F.when(F.col("units") > 0, F.col("_n"))).over(Window.partitionBy(*ITEM))
    idle = counted.select(*ITEM, (F.coalesce(sold, F.lit(0)) * whole <= (whole - share) * F.col("_periods")).alias("_idle")).distinct()
    return enough.groupBy(*ITEM).agg(F.min("units").alias("units")).join(idle, ITEM).select(
        *ITEM, F.when(F.col("_idle"), 0).otherwise(F.greatest("units", F.lit(0))).cast("bigint").alias("units_needed"))


def purchase_plan_of(tables: RetailTables, days: int = PERIOD_DAYS) -> DataFrame:
    """Per store and product with a sale or a stock row: units needed, on hand and to order.

    Orders of every status count, and lines without an order do not. Units
    needed are null while the orders span fewer than ``days`` days.
    """
    orders = tables.table("store_orders").select("order_id", "store_id", "order_date")
    daily = tables.table("order_items").join(orders, "order_id").groupBy(*ITEM, "order_date").agg(
        F.sum("quantity").cast("bigint").alias("units"))
    calendar = orders.agg(F.min("order_date").alias("_first"), F.max("order_date").alias("_last"))
    stock = tables.table("stocks").groupBy(*ITEM).agg(F.sum("quantity").cast("bigint").alias("units_on_hand"))
    known = daily.select(*ITEM).unionByName(stock.select(*ITEM)).distinct()
    long_enough = F.datediff("_last", "_first") + 1 >= days
    needed = F.when(long_enough, F.coalesce("units_needed", F.lit(0))).cast("bigint")
    on_hand = F.coalesce("units_on_hand", F.lit(0)).cast("bigint")
    return (known.join(period_demand(daily, calendar, days), ITEM, "left").join(stock, ITEM, "left").crossJoin(F.broadcast(calendar))
            .select(*ITEM, needed.alias("units_needed"), on_hand.alias("units_on_hand"))
            .withColumn("units_to_order", F.when(F.col("units_needed").isNotNull(), F.greatest(
                F.col("units_needed") - F.col("units_on_hand"), F.lit(0))).cast("bigint")))


def store_purchase_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of every product that each store lacks to cover thirty days of demand in 95% of cases."""
    return purchase_plan_of(retail_tables(spark, data_dir))


STORE_PURCHASE_PLAN_SQL = """
WITH o AS (SELECT DISTINCT order_id, store_id, order_date FROM store_orders),
e AS (SELECT min(order_date) AS a, max(order_date) AS z FROM o),
s AS (SELECT store_id, product_id, order_date, sum(quantity) AS units
      FROM (SELECT DISTINCT * FROM order_items) i JOIN o USING (order_id) GROUP BY ALL),
k AS (SELECT store_id, product_id FROM s UNION SELECT store_id, product_id FROM stocks),
d AS (SELECT store_id, product_id, CAST(unnest(generate_series(a, z, INTERVAL 1 DAY)) AS DATE) AS order_date FROM k, e),
p AS (SELECT store_id, product_id, order_date, a, z, sum(coalesce(units, 0)) OVER (PARTITION BY store_id, product_id
             ORDER BY order_date ROWS BETWEEN CURRENT ROW AND 29 FOLLOWING) AS units
      FROM d LEFT JOIN s USING (store_id, product_id, order_date), e),
r AS (SELECT store_id, product_id, units, cume_dist() OVER w AS upto, row_number() OVER w AS r, count(*) OVER () AS n
      FROM p WHERE order_date + 29 <= z WINDOW w AS (PARTITION BY store_id, product_id ORDER BY units)),
n AS (SELECT store_id, product_id, min(units) AS needed FROM r WHERE round(upto * 1e9) >= 950000000 GROUP BY ALL)
SELECT store_id, product_id, CAST(needed AS BIGINT) AS units_needed, CAST(coalesce(quantity, 0) AS BIGINT) AS units_on_hand,
       CAST(greatest(needed - coalesce(quantity, 0), 0) AS BIGINT) AS units_to_order
FROM k LEFT JOIN n USING (store_id, product_id) LEFT JOIN (SELECT DISTINCT * FROM stocks) USING (store_id, product_id)
"""
