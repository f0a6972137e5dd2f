"""Customer features and churn labels.

A customer is a customer_name compared as exact text, so namesakes merge
(``customer_features_by_id`` keeps them apart). Recency is measured against
the snapshot date, the latest order date in the data, not today's date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import exact_mean, mode_or, money_sum
from ..operators.ranking import materialize, with_globals
from ..operators.splits import stratified_split
from ..sources.tables import retail_tables
from .reports import FACTS_CTE
from .sales import SALES_SUMMARY_SQL, facts_of, sales_facts

NUMERIC_FEATURES = ("total_orders", "total_revenue", "avg_revenue", "avg_discount",
                    "avg_quantity", "days_since_order")
NOMINAL_FEATURES = ("favourite_category", "favourite_state")
CHURN_DAYS = 365


def customer_aggregates(sales: DataFrame, key=("customer_name",)) -> DataFrame:
    """Per customer: distinct orders, revenue, per-line means, last order date
    (``_last``) and favourite category and state.

    Means are exact ratios rounded once to double. Lines are first summed up per
    customer and order, where the join of lines and orders left them, so only
    one row per customer and task is shuffled and a customer with a huge share
    of orders is spread over tasks. Favourites are counted per distinct
    category and state, which are few however many lines a customer has.
    """
    return sales.groupBy(*key).agg(
        F.count_distinct("order_id").alias("total_orders"),
        money_sum("revenue").alias("total_revenue"),
        exact_mean("revenue", 2).alias("avg_revenue"),
        exact_mean("discount", 2).alias("avg_discount"),
        exact_mean("quantity").alias("avg_quantity"),
        F.max("order_date").alias("_last"),
        mode_or("category_name", "Unknown").alias("favourite_category"),
        mode_or("state", "Unknown").alias("favourite_state"),
    )


def customer_features_of(sales: DataFrame, key=("customer_name",)) -> DataFrame:
    """Customer features with days since the last order up to the snapshot date.

    The per-customer table is materialized once, so the snapshot date (its
    latest order date) and the rows come from one pass over the facts.
    """
    per_customer = materialize(customer_aggregates(sales, key))
    out = with_globals(per_customer, F.max("_last").alias("_snapshot"))
    return out.select(
        *key, "total_orders", "total_revenue", "avg_revenue", "avg_discount", "avg_quantity",
        F.datediff("_snapshot", "_last").alias("days_since_order"),
        "favourite_category", "favourite_state")


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_features_of(facts_of(spark, data_dir))


def customer_features_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features keyed by customer_id, so namesakes stay apart."""
    sales = sales_facts(retail_tables(spark, data_dir), keep=("customer_id",))
    return customer_features_of(sales, key=("customer_id", "customer_name"))


def _features_sql(key: str) -> str:
    return f"""{FACTS_CTE},
g AS (
  SELECT {key}, count(DISTINCT order_id) AS total_orders,
         CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue,
         CAST(sum(CAST(revenue * 100 AS BIGINT)) AS DOUBLE) / CAST(count(revenue) * 100 AS DOUBLE) AS avg_revenue,
         CAST(sum(CAST(discount * 100 AS BIGINT)) AS DOUBLE) / CAST(count(discount) * 100 AS DOUBLE) AS avg_discount,
         CAST(sum(quantity) AS DOUBLE) / CAST(count(quantity) AS DOUBLE) AS avg_quantity,
         max(order_date) AS last_date
  FROM f GROUP BY {key}),
cat AS (SELECT {key}, category_name AS v,
          row_number() OVER (PARTITION BY {key} ORDER BY count(*) DESC, category_name) AS r
        FROM f WHERE category_name IS NOT NULL GROUP BY {key}, category_name),
st AS (SELECT {key}, state AS v,
          row_number() OVER (PARTITION BY {key} ORDER BY count(*) DESC, state) AS r
       FROM f WHERE state IS NOT NULL GROUP BY {key}, state)
SELECT g.{key}, total_orders, total_revenue, avg_revenue, avg_discount, avg_quantity,
       CAST(date_diff('day', last_date, (SELECT max(order_date) FROM f)) AS INTEGER) AS days_since_order,
       coalesce(cat.v, 'Unknown') AS favourite_category, coalesce(st.v, 'Unknown') AS favourite_state
FROM g LEFT JOIN cat ON g.{key} = cat.{key} AND cat.r = 1
       LEFT JOIN st ON g.{key} = st.{key} AND st.r = 1
"""


CUSTOMER_FEATURES_SQL = _features_sql("customer_name")

CUSTOMER_FEATURES_BY_ID_SQL = _features_sql("customer_id").replace(
    f"WITH f AS ({SALES_SUMMARY_SQL})",
    "WITH f AS (" + SALES_SUMMARY_SQL.replace("SELECT i.order_id,", "SELECT o.customer_id, i.order_id,") + ")",
).replace("SELECT g.customer_id, total_orders",
          "SELECT g.customer_id, (SELECT min(customer_name) FROM f WHERE f.customer_id = g.customer_id) "
          "AS customer_name, total_orders")


def churn_labels_of(features: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """churned = 1 when the customer has been inactive for more than ``days``."""
    return features.withColumn("churned", (F.col("days_since_order") > days).cast("int"))


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = churn_labels_of(customer_features(spark, data_dir))
    return labelled.select("customer_name", "days_since_order", "churned")


CHURN_LABELS_SQL = f"""WITH c AS ({CUSTOMER_FEATURES_SQL})
SELECT customer_name, days_since_order, CAST(days_since_order > {CHURN_DAYS} AS INTEGER) AS churned FROM c
"""


def churn_rate_of(labels: DataFrame) -> DataFrame:
    """Customers, churned customers and their share (NULL with no customers)."""
    return labels.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("churned") == 1).alias("churned"),
    ).withColumn("churn_rate", F.try_divide(F.col("churned").cast("double"), F.col("customers").cast("double")))


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_rate_of(churn_labels(spark, data_dir))


CHURN_RATE_SQL = f"""WITH l AS ({CHURN_LABELS_SQL})
SELECT count(*) AS customers, count(*) FILTER (WHERE churned = 1) AS churned,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE churned = 1) AS DOUBLE) / count(*) END AS churn_rate
FROM l
"""


def customer_split_of(labels: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Stratified split of customers by churn label (exact seats per class)."""
    return stratified_split(labels, ["customer_name"], "churned", test_fraction, seed)


def customer_split(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = churn_labels(spark, data_dir).select("customer_name", "churned")
    return customer_split_of(labels)


def class_weights_of(train: DataFrame, label: str = "churned") -> DataFrame:
    """Balanced weights n / (classes * n_c) of the training rows per class."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("customers"))
    return (with_globals(counts, F.sum("customers").alias("_n"), F.count(F.lit(1)).alias("_k"))
            .select(label, "customers",
                    (F.col("_n") / (F.col("_k") * F.col("customers"))).cast("double").alias("weight")))


def churn_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    train = customer_split(spark, data_dir).filter(F.col("role") == "train")
    return class_weights_of(train)


def standardize(df: DataFrame, cols, stats_from: DataFrame | None = None, prefix: str = "z_") -> DataFrame:
    """(x - mean) / population sd per column, with sd 0 taken as 1.

    Means and deviations come from ``stats_from`` (default: ``df`` itself), a
    one-row aggregate broadcast to every row.
    """
    src = df if stats_from is None else stats_from
    stats = []
    for c in cols:
        x = F.col(c).cast("double")
        stats += [F.avg(x).alias(f"_m_{c}"), F.stddev_pop(x).alias(f"_s_{c}")]
    g = F.broadcast(src.agg(*stats))
    out = df.crossJoin(g)
    for c in cols:
        sd = F.when(F.col(f"_s_{c}") > 0, F.col(f"_s_{c}")).otherwise(F.lit(1.0))
        out = out.withColumn(f"{prefix}{c}", (F.col(c).cast("double") - F.col(f"_m_{c}")) / sd)
    return out.drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def standardized_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = customer_features(spark, data_dir)
    z = standardize(feats, NUMERIC_FEATURES)
    return z.select("customer_name", *[f"z_{c}" for c in NUMERIC_FEATURES])


def one_hot_long(df: DataFrame, key, cols) -> DataFrame:
    """One row per entity and indicator: ``column_value`` for every distinct
    value of each column (code-point order), value 1 on the entity's own.

    The distinct values of each column are gathered into one small row
    (bounded by the columns' cardinality) and exploded against each entity.
    """
    key = [key] if isinstance(key, str) else list(key)
    vocab = df.agg(*[F.array_sort(F.collect_set(c)).alias(f"_v_{c}") for c in cols])
    out = df.select(*key, *cols).crossJoin(F.broadcast(vocab))
    def indicator(c):
        return lambda v: F.struct(F.concat(F.lit(f"{c}_"), v).alias("feature"),
                                  (F.col(c) == v).cast("int").alias("value"))

    entries = [F.transform(F.col(f"_v_{c}"), indicator(c)) for c in cols]
    return out.select(*key, F.explode(F.concat(*entries)).alias("e")).select(*key, "e.feature", "e.value")


def customer_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_hot_long(customer_features(spark, data_dir), "customer_name", NOMINAL_FEATURES)


RFM_ACCURACY = 10_000


def rfm_scores_of(features: DataFrame, accuracy: int = RFM_ACCURACY) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 per customer.

    Cut points are the 20th, 40th, 60th and 80th percentiles over all
    customers from one bounded quantile sketch (rank error at most
    n / accuracy), broadcast as one row. A score is 1 plus the number of cut
    points strictly below the value; recency is reversed, so the most recent
    customers score 5.
    """
    probs = [0.2, 0.4, 0.6, 0.8]
    cuts = features.agg(
        F.percentile_approx(F.col("days_since_order").cast("double"), probs, accuracy).alias("_rc"),
        F.percentile_approx(F.col("total_orders").cast("double"), probs, accuracy).alias("_fc"),
        F.percentile_approx(F.col("total_revenue").cast("double"), probs, accuracy).alias("_mc"))

    def score(value: str, cut: str):
        v = F.col(value).cast("double")
        return (F.lit(1) + F.size(F.filter(F.col(cut), lambda c: c < v))).cast("int")

    g = features.crossJoin(F.broadcast(cuts))
    r = (F.lit(6) - score("days_since_order", "_rc")).cast("int")
    f = score("total_orders", "_fc")
    m = score("total_revenue", "_mc")
    return g.select("customer_name", F.col("days_since_order").alias("recency_days"),
                    F.col("total_orders").alias("frequency"), F.col("total_revenue").alias("monetary"),
                    r.alias("r_score"), f.alias("f_score"), m.alias("m_score"),
                    F.concat(r.cast("string"), f.cast("string"), m.cast("string")).alias("rfm_code"))


def customer_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores of every customer."""
    return rfm_scores_of(customer_features(spark, data_dir))


def cohort_retention_of(sales: DataFrame) -> DataFrame:
    """Customers of each first-order month still ordering in later months.

    cohort_month = month of a customer's first order; for each month with
    orders from the cohort: months_since (0 for the cohort month), active
    customers, the cohort's size and the active share. Customers are
    customer_name groups, as in the customer features. Each step aggregates
    distinct (customer, month) pairs, so no customer's orders meet in one task.
    """
    months = sales.select("customer_name", F.trunc("order_date", "month").alias("_m")).distinct()
    first = months.groupBy("customer_name").agg(F.min("_m").alias("_cohort"))
    sizes = first.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (months.join(first, "customer_name").groupBy("_cohort", "_m")
              .agg(F.count(F.lit(1)).alias("active_customers")))
    return (active.join(sizes, "_cohort")
            .select(F.date_format("_cohort", "yyyy-MM").alias("cohort_month"),
                    F.date_format("_m", "yyyy-MM").alias("month"),
                    F.months_between("_m", "_cohort").cast("int").alias("months_since"),
                    "active_customers", "cohort_size",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention of customer cohorts by first-order month."""
    return cohort_retention_of(facts_of(spark, data_dir))


CUSTOMER_COHORT_RETENTION_SQL = f"""{FACTS_CTE},
m AS (SELECT DISTINCT customer_name, date_trunc('month', order_date) AS m FROM f),
c AS (SELECT customer_name, min(m) AS cohort FROM m GROUP BY customer_name),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort),
a AS (SELECT c.cohort, m.m, count(*) AS active_customers FROM m JOIN c USING (customer_name) GROUP BY ALL)
SELECT strftime(a.cohort, '%Y-%m') AS cohort_month, strftime(a.m, '%Y-%m') AS month,
       CAST(date_diff('month', a.cohort, a.m) AS INTEGER) AS months_since, a.active_customers, s.cohort_size,
       CAST(a.active_customers AS DOUBLE) / s.cohort_size AS retention
FROM a JOIN s USING (cohort)
"""
