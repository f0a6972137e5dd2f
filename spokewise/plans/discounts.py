"""What discounts cost, and what a deeper discount brings on the same product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .portfolio import GROUP
from .reports import FACTS_CTE
from .sales import facts_of

#: Whole numbers, so that products with one discount add exactly nothing to a slope.
_WHOLE = "decimal(38,0)"


def discount_effect_of(sales: DataFrame) -> DataFrame:
    """Per category: lines, revenue given up, and the change of a line per point (0.01) of discount.

    The slopes are those of a regression with an own level for every product
    group: a product that sells well and is never reduced does not count
    against discounts. They follow from sums that each task builds for itself,
    so neither a hot product nor a large category is ever in one place. Null
    when no group of the category has two different discounts.
    """
    points, cents = (F.col("discount") * 100).cast(_WHOLE), (F.col("revenue") * 100).cast(_WHOLE)
    units = F.col("quantity").cast(_WHOLE)
    total = lambda c: F.sum(c).cast(_WHOLE)
    groups = sales.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("quantity") * F.col("list_price") - F.col("revenue")).alias("given"),
        total(points).alias("d"), total(units).alias("q"), total(cents).alias("r"), total(points * points).alias("dd"),
        total(points * units).alias("dq"), total(points * cents).alias("dr"))

    def spread(both: str, one: str, other: str) -> Column:
        """Sum of (x - X)(y - Y) over a group, X and Y being its means."""
        times = F.col("lines").cast(_WHOLE) * F.col(both) - F.col(one) * F.col(other)
        return times.cast("double") / F.col("lines")

    sums = groups.groupBy("category_name").agg(
        F.sum("lines").cast("bigint").alias("line_count"), F.sum("given").cast("decimal(38,2)").alias("discount_given"),
        F.sum(spread("dd", "d", "d")).alias("_dd"), F.sum(spread("dq", "d", "q")).alias("_dq"),
        F.sum(spread("dr", "d", "r")).alias("_dr"))
    moves = F.col("_dd") > 0
    return sums.select("category_name", "line_count", "discount_given",
                       F.when(moves, F.col("_dq") / F.col("_dd")).alias("units_per_point"),
                       F.when(moves, F.col("_dr") / F.col("_dd") / 100).alias("revenue_per_point"))


def discount_effect_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """What discounts cost and bring, per category."""
    return discount_effect_of(facts_of(spark, data_dir))


DISCOUNT_EFFECT_BY_CATEGORY_SQL = f"""{FACTS_CTE},
m AS (SELECT *, CAST(discount AS DOUBLE) - avg(CAST(discount AS DOUBLE)) OVER g AS d,
             quantity - avg(quantity) OVER g AS q, CAST(revenue AS DOUBLE) - avg(CAST(revenue AS DOUBLE)) OVER g AS r,
             min(discount) OVER g < max(discount) OVER g AS moves
      FROM f WINDOW g AS (PARTITION BY product_name, category_name, brand_name))
SELECT category_name, count(*) AS line_count, CAST(sum(quantity * list_price - revenue) AS DECIMAL(38,2)) AS discount_given,
       sum(d * q) FILTER (WHERE moves) / sum(d * d) FILTER (WHERE moves) / 100 AS units_per_point,
       sum(d * r) FILTER (WHERE moves) / sum(d * d) FILTER (WHERE moves) / 100 AS revenue_per_point
FROM m GROUP BY category_name
"""
