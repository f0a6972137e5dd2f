"""Inputs of the revenue model: the per-line model frame, expanding time
folds, the typical order line and the thirty future days to score.

The model predicts one order line's revenue from its quantity, discount,
price, calendar fields, store, category, customer state and status. Revenue
is a function of the first three, so a good score shows no forecasting skill;
the "forecast" scores one typical line per future day, not a daily total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import calendar_columns, mode_or
from ..operators.ranking import chronological_positions
from .reports import FACTS_CTE
from .sales import facts_of

NUMERIC = ("quantity", "discount", "list_price", "month", "quarter", "day_of_week", "year")
NOMINAL = ("store_name", "category_name", "state")
STATUS_LEVELS = (1, 2, 3, 4)
N_SPLITS = 5
HORIZON = 30


def status_code(status="order_status") -> F.Column:
    """Ordinal code of an order status: 1..4 give 0..3, anything else fails."""
    s = F.col(status)
    levels = F.array(*[F.lit(v) for v in STATUS_LEVELS])
    pos = F.array_position(levels, s.cast("int"))
    return F.when(pos > 0, (pos - 1).cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("order_status outside 1..4: "), s.cast("string"))).cast("int"))


def model_frame_of(sales: DataFrame) -> DataFrame:
    """Per fact row: model inputs, label and 0-based chronological position.

    ``_n`` (all fact rows) is kept for fold arithmetic.
    """
    cal = calendar_columns("order_date")
    rows = sales.select(
        "order_id", "item_id", "order_date", "quantity",
        F.col("discount").cast("double").alias("discount"),
        F.col("list_price").cast("double").alias("list_price"),
        *[cal[c].alias(c) for c in ("month", "quarter", "day_of_week", "year")],
        "store_name", "category_name", "state", "order_status",
        status_code().alias("status_code"),
        F.col("revenue").cast("double").alias("revenue"))
    return chronological_positions(rows, total="_n")


def revenue_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = model_frame_of(facts_of(spark, data_dir))
    return frame.select("order_id", "item_id", "order_date", "quantity", "discount", "list_price", "month",
                        "quarter", "day_of_week", "year", "store_name", "category_name", "state",
                        "status_code", "revenue", "position")


REVENUE_MODEL_FRAME_SQL = f"""{FACTS_CTE}
SELECT order_id, item_id, order_date, quantity, CAST(discount AS DOUBLE) AS discount,
       CAST(list_price AS DOUBLE) AS list_price, CAST(month(order_date) AS INTEGER) AS month,
       CAST(quarter(order_date) AS INTEGER) AS quarter, CAST(isodow(order_date) - 1 AS INTEGER) AS day_of_week,
       CAST(year(order_date) AS INTEGER) AS year, store_name, category_name, state,
       CAST(order_status - 1 AS INTEGER) AS status_code, CAST(revenue AS DOUBLE) AS revenue,
       row_number() OVER (ORDER BY order_date, order_id, item_id) - 1 AS position
FROM f
"""


def with_folds(frame: DataFrame, n_splits: int = N_SPLITS) -> DataFrame:
    """Expanding-window folds from positions: with t = n // (n_splits + 1),
    fold k tests [n - (n_splits - k) t, n - (n_splits - 1 - k) t) and trains
    on every earlier position. Adds ``test_fold`` and ``first_train_fold``."""
    n = F.col("_n")
    t = F.floor(n / (n_splits + 1))
    start = n - t * n_splits
    p = F.col("position")
    k = F.floor((p - start) / t)
    test_fold = F.when((t > 0) & (p >= start), k.cast("int"))
    first_train = (F.when((t == 0) | (p < start), F.lit(0))
                   .when(k + 1 <= n_splits - 1, (k + 1).cast("int")))
    return frame.withColumn("test_fold", test_fold).withColumn("first_train_fold", first_train.cast("int"))


def time_folds_of(sales: DataFrame, n_splits: int = N_SPLITS) -> DataFrame:
    return with_folds(model_frame_of(sales), n_splits)


def time_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each fact row, the time fold that tests it and the first fold training on it."""
    folds = time_folds_of(facts_of(spark, data_dir))
    return folds.select("order_id", "item_id", "position", "test_fold", "first_train_fold")


TIME_FOLDS_SQL = f"""{FACTS_CTE},
p AS (SELECT order_id, item_id, row_number() OVER (ORDER BY order_date, order_id, item_id) - 1 AS position,
             count(*) OVER () AS n FROM f),
q AS (SELECT *, n // 6 AS t, n - 5 * (n // 6) AS s FROM p)
SELECT order_id, item_id, position,
       CASE WHEN t > 0 AND position >= s THEN CAST((position - s) // t AS INTEGER) END AS test_fold,
       CASE WHEN t = 0 OR position < s THEN 0
            WHEN (position - s) // t + 1 <= 4 THEN CAST((position - s) // t + 1 AS INTEGER) END AS first_train_fold
FROM q
"""


def typical_line_of(sales: DataFrame, *more: F.Column) -> DataFrame:
    """Medians of quantity, discount and price; modes of store, category,
    state ('Unknown' when none) and status (1 when there are no rows).
    ``more`` aggregates are taken in the same pass.

    ``median`` keeps a count per distinct value, so its buffer is bounded by
    the few distinct quantities, discounts and prices, not by the rows.
    """
    return sales.agg(
        F.median(F.col("quantity").cast("double")).alias("quantity"),
        F.median(F.col("discount").cast("double")).alias("discount"),
        F.median(F.col("list_price").cast("double")).alias("list_price"),
        mode_or("store_name", "Unknown").alias("store_name"),
        mode_or("category_name", "Unknown").alias("category_name"),
        mode_or("state", "Unknown").alias("state"),
        F.coalesce(F.mode("order_status", True), F.lit(1)).cast("smallint").alias("order_status"), *more)


def typical_order_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return typical_line_of(facts_of(spark, data_dir))


def _mode_sql(c: str, default: str) -> str:
    return (f"coalesce((SELECT {c} FROM f WHERE {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY count(*) DESC, {c} LIMIT 1), {default})")


TYPICAL_ORDER_LINE_SQL = f"""{FACTS_CTE}
SELECT median(CAST(quantity AS DOUBLE)) AS quantity, median(CAST(discount AS DOUBLE)) AS discount,
       median(CAST(list_price AS DOUBLE)) AS list_price,
       {_mode_sql("store_name", "'Unknown'")} AS store_name,
       {_mode_sql("category_name", "'Unknown'")} AS category_name,
       {_mode_sql("state", "'Unknown'")} AS state,
       CAST({_mode_sql("order_status", "1")} AS SMALLINT) AS order_status
FROM f
"""


def approx_typical_order_line(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """The typical line with sketch-based medians (rank error at most n / accuracy)
    and exact modes, for fact tables with very many distinct values."""
    sales = facts_of(spark, data_dir)
    return sales.agg(
        F.percentile_approx(F.col("quantity").cast("double"), 0.5, accuracy).alias("quantity"),
        F.percentile_approx(F.col("discount").cast("double"), 0.5, accuracy).alias("discount"),
        F.percentile_approx(F.col("list_price").cast("double"), 0.5, accuracy).alias("list_price"),
        mode_or("store_name", "Unknown").alias("store_name"),
        mode_or("category_name", "Unknown").alias("category_name"),
        mode_or("state", "Unknown").alias("state"),
        F.coalesce(F.mode("order_status", True), F.lit(1)).cast("smallint").alias("order_status"))


def forecast_inputs_of(sales: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """One row per day after the last order date, with its calendar fields and
    the typical order line (the same on every row)."""
    line = typical_line_of(sales, F.max("order_date").alias("_last"))
    days = F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon)))
    cal = calendar_columns("order_date")
    return line.withColumn("order_date", days).select(
        "order_date", *[cal[c].alias(c) for c in ("month", "quarter", "day_of_week", "year")],
        *[c for c in line.columns if c != "_last"])


def forecast_input_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_inputs_of(facts_of(spark, data_dir))


FORECAST_INPUT_ROWS_SQL = f"""WITH t AS ({TYPICAL_ORDER_LINE_SQL}),
{FACTS_CTE[5:]},
d AS (SELECT CAST(unnest(generate_series((SELECT max(order_date) FROM f) + 1, (SELECT max(order_date) FROM f) + 30,
                                         INTERVAL 1 DAY)) AS DATE) AS order_date)
SELECT d.order_date, CAST(month(d.order_date) AS INTEGER) AS month, CAST(quarter(d.order_date) AS INTEGER) AS quarter,
       CAST(isodow(d.order_date) - 1 AS INTEGER) AS day_of_week, CAST(year(d.order_date) AS INTEGER) AS year,
       t.quantity, t.discount, t.list_price, t.store_name, t.category_name, t.state, t.order_status
FROM d, t
"""
