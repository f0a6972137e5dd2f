"""Daily revenue outside the range that the weeks before let expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.timeseries import zero_filled
from .reports import FACTS_CTE, daily_revenue_of
from .sales import facts_of

WINDOW_DAYS, WIDTH = 28, 3


def revenue_alerts_of(daily: DataFrame, keys=("store_name",), days: int = WINDOW_DAYS, width: int = WIDTH) -> DataFrame:
    """Limits of ``revenue`` per series and day, and on which side a day lies outside them.

    ``daily`` has one row per series and day with sales. Days without sales
    count as 0 up to the last day of all series, so a store that stopped
    selling is still watched. Limits are the mean of the ``days`` days before
    plus and minus ``width`` sample standard deviations; a day is never part of
    its own limits, and days with fewer before them are left out. The
    comparison is made on whole cents: a day on its limit is no alert. A
    window holds one series, which the calendar bounds.
    """
    keys = list(keys)
    ordered = Window.partitionBy(*keys).orderBy("order_date")
    before = ordered.rowsBetween(-days, -1)
    cents = (F.col("revenue") * 100).cast("decimal(16,0)")
    sums = (zero_filled(daily, keys, value="revenue")
            .select(*keys, "order_date", "revenue", cents.alias("_x"), F.count("revenue").over(before).alias("_n"),
                    F.sum(cents).over(before).cast("decimal(18,0)").alias("_sum"),
                    F.sum(cents * cents).over(before).cast("decimal(35,0)").alias("_squares"))
            .where(F.col("_n") == days))
    # Times days: the distance from the mean, and times days squared: the sum of squares around it.
    off = F.col("_x") * days - F.col("_sum")
    spread = F.col("_squares") * days - F.col("_sum") * F.col("_sum")
    outside = off * off * (days - 1) > spread * (width * width * days)
    mean = F.col("_sum").cast("double") / (100 * days)
    deviation = F.sqrt(spread.cast("double") / (days * (days - 1))) / 100
    return sums.select(*keys, "order_date", "revenue", mean.alias("expected_revenue"),
                       (mean - width * deviation).alias("lower_limit"), (mean + width * deviation).alias("upper_limit"),
                       F.when(outside, F.when(off < 0, "low").otherwise("high")).alias("alert"))


def store_revenue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's days against the range expected from its four weeks before."""
    return revenue_alerts_of(daily_revenue_of(facts_of(spark, data_dir), ["store_name"]))


STORE_REVENUE_ALERTS_SQL = f"""{FACTS_CTE},
s AS (SELECT store_name, min(order_date) AS first_day FROM f GROUP BY ALL),
d AS (SELECT store_name, CAST(unnest(generate_series(first_day, (SELECT max(order_date) FROM f), INTERVAL 1 DAY)) AS DATE)
        AS order_date FROM s),
r AS (SELECT d.store_name, d.order_date, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS revenue
      FROM d LEFT JOIN f USING (store_name, order_date) GROUP BY ALL),
w AS (SELECT *, avg(CAST(revenue AS DOUBLE)) OVER b AS m, stddev_samp(CAST(revenue AS DOUBLE)) OVER b AS s, count(*) OVER b AS n
      FROM r WINDOW b AS (PARTITION BY store_name ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT store_name, order_date, revenue, m AS expected_revenue, m - 3 * s AS lower_limit, m + 3 * s AS upper_limit,
       CASE WHEN revenue < m - 3 * s THEN 'low' WHEN revenue > m + 3 * s THEN 'high' END AS alert
FROM w WHERE n = 28
"""
