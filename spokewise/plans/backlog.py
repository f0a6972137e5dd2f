"""Orders waiting to be shipped, day by day and store by store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import retail_tables

COUNTS = ["orders_in", "orders_shipped", "orders_waiting", "orders_overdue"]
REJECTED, COMPLETED = 3, 4


def order_backlog_of(orders: DataFrame) -> DataFrame:
    """Per store and day: orders placed, shipped, waiting at the end of the day, and those of them overdue.

    ``orders`` has each order once. Rejected orders and completed ones without
    a shipping date never wait; others wait from their order date to the day
    before they ship, or without end. An order is overdue after its required
    date. Each store has every day from its first order to the last one of all
    stores.

    An order is a few changes of the counts, which are summed up per store and
    day before the shuffle. The running totals are over the calendar of one
    store, never over its orders.
    """
    waits = ~((F.col("order_status") == REJECTED) | ((F.col("order_status") == COMPLETED) & F.col("shipped_date").isNull()))
    end = F.greatest("shipped_date", "order_date")
    shipped = F.when(F.col("shipped_date").isNotNull(), end)
    late = F.greatest(F.date_add("required_date", 1), "order_date")

    def change(day, placed: int, gone: int, waiting: int, overdue: int):
        return F.struct(day.alias("day"), *[F.lit(n).alias(c) for c, n in zip(COUNTS, (placed, gone, waiting, overdue))])

    is_late = shipped.isNull() | (late < shipped)
    changes = F.array(change(F.col("order_date"), 1, 0, 1, 0), change(shipped, 0, 1, -1, 0),
                      F.when(is_late, change(late, 0, 0, 0, 1)), F.when(is_late, change(shipped, 0, 0, 0, -1)))
    moved = orders.where(waits).select("store_id", F.explode(changes).alias("c")).select("store_id", "c.*").where(
        "day is not null")
    last = F.broadcast(orders.agg(F.max("order_date").alias("_last")))
    days = orders.groupBy("store_id").agg(F.min("order_date").alias("_first")).crossJoin(last).select(
        "store_id", F.explode(F.sequence("_first", "_last")).alias("day"), *[F.lit(0).alias(c) for c in COUNTS])
    so_far = Window.partitionBy("store_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    sums = moved.unionByName(days).groupBy("store_id", "day").agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTS])
    return (sums.select("store_id", "day", *COUNTS[:2], *[F.sum(c).over(so_far).cast("bigint").alias(c) for c in COUNTS[2:]])
            .crossJoin(last).where("day <= _last").drop("_last"))


def store_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many orders each store had waiting at the end of each day, for staff scheduling."""
    return order_backlog_of(retail_tables(spark, data_dir).table("store_orders"))


STORE_ORDER_BACKLOG_SQL = """
WITH o AS (SELECT DISTINCT * FROM store_orders),
d AS (SELECT store_id, CAST(unnest(generate_series(min(order_date), (SELECT max(order_date) FROM o), INTERVAL 1 DAY)) AS DATE)
        AS day FROM o GROUP BY store_id),
w AS (SELECT store_id, order_date, required_date, greatest(shipped_date, order_date) AS done, shipped_date IS NOT NULL AS ships
      FROM o WHERE order_status <> 3 AND NOT (order_status = 4 AND shipped_date IS NULL))
SELECT d.store_id, d.day, count(*) FILTER (WHERE order_date = d.day) AS orders_in,
       count(*) FILTER (WHERE ships AND done = d.day) AS orders_shipped,
       count(*) FILTER (WHERE order_date <= d.day AND (NOT ships OR done > d.day)) AS orders_waiting,
       count(*) FILTER (WHERE order_date <= d.day AND (NOT ships OR done > d.day) AND required_date < d.day) AS orders_overdue
FROM d LEFT JOIN w ON w.store_id = d.store_id AND w.order_date <= d.day
GROUP BY d.store_id, d.day
"""
