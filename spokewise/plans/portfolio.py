"""Product portfolio: which product groups to reorder, watch or drop.

A product group is (product_name, category_name, brand_name) as exact text.
Groups are bounded by the product dimension (sized once for the whole data
set), so the few table-wide steps over groups (median, maxima, percentile
ranks) run over at most one row per product, never over order lines.

Thresholds on average discount are compared as exact ratios of integers
(discount hundredths over lines), so a mean of exactly 0.15 is never "above
0.15" because of floating-point noise.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import exact_mean, money_sum
from ..operators.ranking import materialize, percentile_rank
from ..operators.splits import holdout_split
from .reports import FACTS_CTE
from .sales import facts_of

GROUP = ("product_name", "category_name", "brand_name")
NUMERIC_FEATURES = ("total_revenue", "units_sold", "avg_discount", "avg_list_price", "order_count")
NOMINAL_FEATURES = ("category_name", "brand_name")
FEATURE_COLUMNS = (*GROUP, "total_revenue", "units_sold", "avg_discount", "avg_list_price", "order_count")

REORDER, MONITOR, DROP = "REORDER NOW", "MONITOR", "CONSIDER DROPPING"


def product_features_of(sales: DataFrame, keep_exact: bool = False) -> DataFrame:
    """Per product group: revenue, units, mean discount and price, distinct orders.

    With ``keep_exact`` the integer discount hundredths (``_disc_units``) and
    line count (``_lines``) stay, for exact threshold tests.
    """
    out = sales.groupBy(*GROUP).agg(
        money_sum("revenue").alias("total_revenue"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        exact_mean("discount", 2).alias("avg_discount"),
        exact_mean("list_price", 2).alias("avg_list_price"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum((F.col("discount") * 100).cast("bigint")).alias("_disc_units"),
        F.count("discount").alias("_lines"),
    )
    return out if keep_exact else out.drop("_disc_units", "_lines")


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_features_of(facts_of(spark, data_dir))


PRODUCT_FEATURES_SQL = f"""{FACTS_CTE}
SELECT product_name, category_name, brand_name,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(CAST(discount * 100 AS BIGINT)) AS DOUBLE) / CAST(count(discount) * 100 AS DOUBLE) AS avg_discount,
       CAST(sum(CAST(list_price * 100 AS BIGINT)) AS DOUBLE) / CAST(count(list_price) * 100 AS DOUBLE) AS avg_list_price,
       count(DISTINCT order_id) AS order_count
FROM f GROUP BY product_name, category_name, brand_name
"""


def median_of(df: DataFrame, value: str, name: str = "median") -> DataFrame:
    """Exact median of a decimal column as one decimal row ``name``.

    The middle value for an odd count, the exact mean of the two middle values
    for an even count. Runs one ordered pass over ``df``, which must be a
    bounded table (one row per product group here).
    """
    w = Window.orderBy(value)
    ranked = (df.filter(F.col(value).isNotNull())
              .select(value, (F.row_number().over(w) - 1).alias("_r"),
                      F.count(F.lit(1)).over(Window.partitionBy()).alias("_n")))
    lo = F.floor((F.col("_n") - 1) / 2)
    hi = F.ceil((F.col("_n") - 1) / 2)
    mids = ranked.filter((F.col("_r") == lo) | (F.col("_r") == hi))
    # The two middle rows (one when n is odd): sum of the lower and upper value halved.
    pair = mids.agg(F.min(value).alias("_a"), F.max(value).alias("_b"))
    return pair.select(((F.col("_a") + F.col("_b")) / 2).alias(name))


def revenue_median_of(features: DataFrame) -> DataFrame:
    return median_of(features, "total_revenue", "_median")


def product_revenue_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median total revenue over product groups, as a double (NULL with no groups)."""
    med = revenue_median_of(product_features(spark, data_dir))
    return med.select(F.col("_median").cast("double").alias("median_revenue"))


PRODUCT_REVENUE_MEDIAN_SQL = f"""WITH p AS ({PRODUCT_FEATURES_SQL}),
r AS (SELECT total_revenue, row_number() OVER (ORDER BY total_revenue) - 1 AS r, count(*) OVER () AS n FROM p)
SELECT CAST((min(total_revenue) + max(total_revenue)) / 2 AS DOUBLE) AS median_revenue
FROM r WHERE r = (n - 1) // 2 OR r = n // 2
"""


def approx_product_revenue_median(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median of group revenue for very many groups.

    ``percentile_approx`` returns a value of the data whose rank error is at
    most n / accuracy, with a bounded sketch instead of a global sort.
    """
    feats = product_features(spark, data_dir)
    return feats.agg(F.percentile_approx("total_revenue", 0.5, accuracy).cast("double").alias("median_revenue"))


def _ratio_cmp(units: Column, count: Column, scale: int, threshold: float, op: str) -> Column:
    """Exact test of units / (10**scale * count) against a decimal threshold."""
    t = Fraction(str(threshold))
    left = units * F.lit(t.denominator)
    right = count * F.lit(t.numerator * 10 ** scale)
    return left > right if op == ">" else left < right


def with_group_globals(features: DataFrame) -> DataFrame:
    """Attach the exact revenue median (``_median``, decimal), maximum revenue
    and maximum order count to every product group.

    One pass of window functions over the group table: groups are bounded by
    the product dimension, so the single ordered partition holds at most one
    row per product, and the facts are read once.
    """
    everyone = Window.partitionBy()
    ordered = Window.orderBy("total_revenue")
    n = F.count("total_revenue").over(everyone)
    r = F.row_number().over(ordered) - 1
    g = features.withColumn("_r", F.when(F.col("total_revenue").isNotNull(), r)).withColumn("_cnt", n)
    middle = (F.col("_r") == F.floor((F.col("_cnt") - 1) / 2)) | (F.col("_r") == F.ceil((F.col("_cnt") - 1) / 2))
    lo = F.min(F.when(middle, F.col("total_revenue"))).over(everyone)
    hi = F.max(F.when(middle, F.col("total_revenue"))).over(everyone)
    return (g.withColumn("_median", (lo + hi) / 2)
            .withColumn("_max_rev", F.max("total_revenue").over(everyone))
            .withColumn("_max_orders", F.max("order_count").over(everyone))
            .drop("_r", "_cnt"))


def portfolio_master_of(features: DataFrame, reorder_discount: float = 0.1,
                        drop_discount: float = 0.15) -> DataFrame:
    """Value label, stock action, revenue per unit and restock priority per group.

    ``features`` is `product_features_of(..., keep_exact=True)`.
    """
    g = with_group_globals(features)
    above = F.col("total_revenue") > F.col("_median")
    below = F.col("total_revenue") < F.col("_median")
    low_disc = _ratio_cmp(F.col("_disc_units"), F.col("_lines"), 2, reorder_discount, "<")
    high_disc = _ratio_cmp(F.col("_disc_units"), F.col("_lines"), 2, drop_discount, ">")
    action = F.when(above & low_disc, REORDER).when(below & high_disc, DROP).otherwise(MONITOR)
    rev = F.col("total_revenue").cast("double")
    units = F.col("units_sold")
    per_unit = rev / F.when(units == 0, F.lit(1)).otherwise(units).cast("double")
    max_rev = F.col("_max_rev").cast("double")
    max_orders = F.col("_max_orders").cast("double")
    priority = F.when((max_rev != 0) & (max_orders != 0),
                      (F.lit(0.4) * (rev / max_rev) + F.lit(0.3) * (F.lit(1.0) - F.col("avg_discount"))
                       + F.lit(0.3) * (F.col("order_count").cast("double") / max_orders)) * 100)
    return g.select(*FEATURE_COLUMNS, action.alias("stock_action"), above.cast("int").alias("high_value"),
                    per_unit.alias("revenue_per_unit"), priority.alias("restock_priority"),
                    "_disc_units", "_lines")


def portfolio_master_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio_master_of(product_features_of(facts_of(spark, data_dir), keep_exact=True))


def portfolio_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio_master_full(spark, data_dir).drop("_disc_units", "_lines")


PORTFOLIO_MASTER_SQL = f"""WITH p AS ({PRODUCT_FEATURES_SQL.replace(
    "count(DISTINCT order_id) AS order_count",
    "count(DISTINCT order_id) AS order_count, sum(CAST(discount * 100 AS BIGINT)) AS du, count(discount) AS dn")}),
r AS (SELECT total_revenue, row_number() OVER (ORDER BY total_revenue) - 1 AS r, count(*) OVER () AS n FROM p),
m AS (SELECT (min(total_revenue) + max(total_revenue)) / 2 AS med FROM r WHERE r = (n - 1) // 2 OR r = n // 2),
x AS (SELECT max(total_revenue) AS mr, max(order_count) AS mo FROM p)
SELECT product_name, category_name, brand_name, total_revenue, units_sold, avg_discount, avg_list_price, order_count,
       CASE WHEN total_revenue > m.med AND du * 10 < dn * 100 THEN 'REORDER NOW'
            WHEN total_revenue < m.med AND du * 20 > dn * 300 THEN 'CONSIDER DROPPING'
            ELSE 'MONITOR' END AS stock_action,
       CAST(total_revenue > m.med AS INTEGER) AS high_value,
       CAST(total_revenue AS DOUBLE) / CAST(CASE WHEN units_sold = 0 THEN 1 ELSE units_sold END AS DOUBLE)
         AS revenue_per_unit,
       CASE WHEN x.mr <> 0 AND x.mo <> 0 THEN
         (0.4 * (CAST(total_revenue AS DOUBLE) / CAST(x.mr AS DOUBLE)) + 0.3 * (1.0 - avg_discount)
          + 0.3 * (CAST(order_count AS DOUBLE) / CAST(x.mo AS DOUBLE))) * 100 END AS restock_priority
FROM p, m, x
"""


def reorder_priority_of(master: DataFrame) -> DataFrame:
    """Groups to reorder now, ranked by an urgency score.

    urgency = 100 * (0.5 r(total_revenue) + 0.3 r(1 - avg_discount) + 0.2 r(order_count)),
    r the average-tie percentile rank among the reorder rows only.
    """
    rows = master.filter(F.col("stock_action") == REORDER)
    rows = rows.withColumn("_neg_disc", -F.col("avg_discount"))
    rows = percentile_rank(rows, "total_revenue", "_r1")
    rows = percentile_rank(rows, "_neg_disc", "_r2")
    rows = percentile_rank(rows, "order_count", "_r3")
    score = (F.lit(0.5) * F.col("_r1") + F.lit(0.3) * F.col("_r2") + F.lit(0.2) * F.col("_r3")) * 100
    return (rows.select(*GROUP, "total_revenue", "units_sold", "avg_discount", "order_count",
                        score.alias("urgency_score"))
            .orderBy(F.desc("urgency_score"), "product_name", "category_name", "brand_name"))


def reorder_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    return reorder_priority_of(portfolio_master_full(spark, data_dir))


REORDER_PRIORITY_SQL = f"""WITH pm AS ({PORTFOLIO_MASTER_SQL}),
c AS (SELECT * FROM pm WHERE stock_action = 'REORDER NOW'),
k AS (SELECT *,
        (rank() OVER (ORDER BY total_revenue) - 1 + (count(*) OVER (PARTITION BY total_revenue) + 1) / 2.0)
          / count(*) OVER () AS r1,
        (rank() OVER (ORDER BY avg_discount DESC) - 1 + (count(*) OVER (PARTITION BY avg_discount) + 1) / 2.0)
          / count(*) OVER () AS r2,
        (rank() OVER (ORDER BY order_count) - 1 + (count(*) OVER (PARTITION BY order_count) + 1) / 2.0)
          / count(*) OVER () AS r3
      FROM c)
SELECT product_name, category_name, brand_name, total_revenue, units_sold, avg_discount, order_count,
       (0.5 * r1 + 0.3 * r2 + 0.2 * r3) * 100 AS urgency_score
FROM k ORDER BY urgency_score DESC, product_name, category_name, brand_name
"""


def drop_candidates_of(master: DataFrame, drop_discount: float = 0.15, min_orders: int = 5) -> DataFrame:
    """Groups to consider dropping, with the first reason that applies."""
    rows = master.filter(F.col("stock_action") == DROP)
    high_disc = _ratio_cmp(F.col("_disc_units"), F.col("_lines"), 2, drop_discount, ">")
    reason = (F.when(high_disc, "High discount, low revenue")
              .when(F.col("order_count") < min_orders, "Low order frequency")
              .otherwise("Underperforming"))
    return rows.select(*GROUP, "total_revenue", "units_sold", "avg_discount", "order_count",
                       reason.alias("drop_reason"))


def drop_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_candidates_of(portfolio_master_full(spark, data_dir))


DROP_CANDIDATES_SQL = f"""WITH pm AS ({PORTFOLIO_MASTER_SQL})
SELECT product_name, category_name, brand_name, total_revenue, units_sold, avg_discount, order_count,
       'High discount, low revenue' AS drop_reason
FROM pm WHERE stock_action = 'CONSIDER DROPPING'
"""


def decision_matrix_of(master: DataFrame) -> DataFrame:
    """Revenue, discount, action and units per group, with a chart bubble size.

    The maximum is a window aggregate over the (product-bounded) group table.
    """
    g = master.withColumn("_max_units", F.max("units_sold").over(Window.partitionBy()))
    bubble = F.when(F.col("_max_units") != 0,
                    F.col("units_sold").cast("double") / F.col("_max_units").cast("double") * 100)
    return g.select(*GROUP, "total_revenue", "avg_discount", "stock_action", "units_sold",
                    bubble.alias("bubble_size"))


def decision_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return decision_matrix_of(portfolio_master(spark, data_dir))


DECISION_MATRIX_SQL = f"""WITH pm AS ({PORTFOLIO_MASTER_SQL})
SELECT product_name, category_name, brand_name, total_revenue, avg_discount, stock_action, units_sold,
       CASE WHEN max(units_sold) OVER () <> 0
            THEN CAST(units_sold AS DOUBLE) / CAST(max(units_sold) OVER () AS DOUBLE) * 100 END AS bubble_size
FROM pm
"""


def product_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group features with value label and stock action."""
    master = portfolio_master(spark, data_dir)
    return master.select(*FEATURE_COLUMNS, "high_value", "stock_action")


PRODUCT_PORTFOLIO_SQL = f"""WITH pm AS ({PORTFOLIO_MASTER_SQL})
SELECT product_name, category_name, brand_name, total_revenue, units_sold, avg_discount, avg_list_price,
       order_count, high_value, stock_action FROM pm
"""


def stock_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of product groups per stock action."""
    return portfolio_master(spark, data_dir).groupBy("stock_action").agg(F.count(F.lit(1)).alias("products"))


STOCK_ACTION_COUNTS_SQL = f"""WITH pm AS ({PORTFOLIO_MASTER_SQL})
SELECT stock_action, count(*) AS products FROM pm GROUP BY stock_action
"""


def portfolio_extremes_of(master: DataFrame, k: int = 10) -> DataFrame:
    """Top-k revenue reorder groups and bottom-k revenue drop groups."""
    cols = [*GROUP, "total_revenue", "stock_action"]
    top = (master.filter(F.col("stock_action") == REORDER)
           .orderBy(F.desc("total_revenue"), *GROUP).limit(k)
           .select(F.lit("reorder").alias("side"), *cols))
    bottom = (master.filter(F.col("stock_action") == DROP)
              .orderBy(F.asc("total_revenue"), *GROUP).limit(k)
              .select(F.lit("drop").alias("side"), *cols))
    return top.unionByName(bottom)


def portfolio_extremes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return portfolio_extremes_of(portfolio_master(spark, data_dir), k)


PORTFOLIO_EXTREMES_SQL = f"""WITH pm AS ({PORTFOLIO_MASTER_SQL})
SELECT * FROM (SELECT 'reorder' AS side, product_name, category_name, brand_name, total_revenue, stock_action
               FROM pm WHERE stock_action = 'REORDER NOW'
               ORDER BY total_revenue DESC, product_name, category_name, brand_name LIMIT 10)
UNION ALL
SELECT * FROM (SELECT 'drop' AS side, product_name, category_name, brand_name, total_revenue, stock_action
               FROM pm WHERE stock_action = 'CONSIDER DROPPING'
               ORDER BY total_revenue, product_name, category_name, brand_name LIMIT 10)
"""


def product_split_of(master: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded shuffled split of product groups: ceil(0.2 n) test groups.

    The groups are written first, as the split reads them more than once.
    """
    return holdout_split(materialize(master.select(*GROUP, "high_value")), list(GROUP), test_fraction, seed)


def product_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_split_of(portfolio_master(spark, data_dir))
