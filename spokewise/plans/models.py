"""The three forest models: line revenue, customer churn and product value.

Each model is a random forest fitted to features assembled in Spark (see
`spokewise.operators.ml` and `spokewise.operators.forest`). Fitted models are kept per session, data folder
and settings, so the reports that share a model (backtest, forecast,
importances; predictions, high-risk list, drivers) fit it once per session,
and again once the folder's data has changed.

What the models measure: each label is a function of its own inputs
(revenue of quantity, price and discount; churn of days since the last
order; high value of total revenue), so high scores show no predictive skill.
The feature lists are parameters of the fitting functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import risk_band
from ..operators.ml import (ForestParams, assemble, classification_report, fit_forest, importance_table,
                            predict_probability, predict_regression, regression_metrics, training_stats)
from ..operators.ranking import materialize
from ..operators.splits import holdout_split, stratified_split
from ..sources.tables import data_version
from . import customers, portfolio
from .revenue import NOMINAL, NUMERIC, N_SPLITS, forecast_inputs_of, model_frame_of, status_code, with_folds
from .sales import facts_of

DEFAULT_FOREST = ForestParams()
_FITTED: dict = {}


def _memo(spark: SparkSession, data_dir: str, key, build):
    """``build()``, kept until a file of the store tables changes."""
    k = (id(spark), data_dir.rstrip("/"), key)
    version = data_version(spark, data_dir)
    if k not in _FITTED or _FITTED[k][0] != version:
        _FITTED[k] = version, build()
    return _FITTED[k][1]


def _checkpointed(spark: SparkSession, data_dir: str, key, build) -> DataFrame:
    """A model input table, written once per session to the checkpoint folder.

    Model inputs are read many times (statistics, fit, scoring, reports);
    writing them once cuts their lineage back to the tables, so they are
    computed once and survive the loss of an executor.
    """
    return _memo(spark, data_dir, ("table", key), lambda: materialize(build()))


# --- revenue model ----------------------------------------------------------------

def fold_bounds(k: int, n_splits: int = N_SPLITS):
    """(start, end) of fold k's test positions as column expressions of ``_n``."""
    t = F.floor(F.col("_n") / (n_splits + 1))
    start = F.col("_n") - t * (n_splits - k)
    return start, start + t


def fold_split(frame: DataFrame, k: int, n_splits: int = N_SPLITS) -> tuple[DataFrame, DataFrame]:
    start, end = fold_bounds(k, n_splits)
    p = F.col("position")
    return frame.filter(p < start), frame.filter((p >= start) & (p < end))


def revenue_features(train: DataFrame, rows: DataFrame) -> DataFrame:
    stats = training_stats(train, NUMERIC, NOMINAL)
    return assemble(rows, stats, NUMERIC, NOMINAL, ["status_code"])


def fit_revenue_model(train: DataFrame, params: ForestParams = DEFAULT_FOREST):
    """Regression forest of line revenue on the assembled revenue features."""
    return fit_forest(revenue_features(train, train), "revenue", "regression", params)


def revenue_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checkpointed(spark, data_dir, "revenue_frame",
                         lambda: with_folds(model_frame_of(facts_of(spark, data_dir))))


def last_fold_model(spark: SparkSession, data_dir: str, params: ForestParams = DEFAULT_FOREST):
    def build():
        train, _ = fold_split(revenue_frame(spark, data_dir), N_SPLITS - 1)
        return fit_revenue_model(train, params)
    return _memo(spark, data_dir, ("revenue_last_fold", params), build)


def revenue_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assembled features of every fact row, scaled and encoded with the last
    fold's training statistics."""
    frame = revenue_frame(spark, data_dir)
    train, _ = fold_split(frame, N_SPLITS - 1)
    return revenue_features(train, frame).select("order_id", "item_id", "features", "feature_names")


BACKTEST_COLUMNS = ("order_id", "item_id", "quantity", "discount", "list_price", "month", "quarter", "day_of_week",
                    "year", "store_name", "category_name", "state", "order_status", "order_date")


def revenue_backtest(spark: SparkSession, data_dir: str, params: ForestParams = DEFAULT_FOREST) -> DataFrame:
    """Last fold's test rows with actual revenue and the model's prediction."""
    frame = revenue_frame(spark, data_dir)
    train, test = fold_split(frame, N_SPLITS - 1)
    model = last_fold_model(spark, data_dir, params)
    scored = predict_regression(model, revenue_features(train, test), "predicted_revenue")
    return scored.select(*BACKTEST_COLUMNS, F.col("revenue").alias("actual_revenue"), "predicted_revenue")


def revenue_backtest_metrics(spark: SparkSession, data_dir: str, params: ForestParams = DEFAULT_FOREST) -> DataFrame:
    """MAE and R^2 of a fresh model per time fold, and their unweighted mean."""
    frame = revenue_frame(spark, data_dir)
    parts = []
    for k in range(N_SPLITS):
        train, test = fold_split(frame, k)
        model = (last_fold_model(spark, data_dir, params) if k == N_SPLITS - 1
                 else fit_revenue_model(train, params))
        scored = predict_regression(model, revenue_features(train, test), "predicted")
        m = regression_metrics(scored, "revenue", "predicted")
        sizes = train.agg(F.count(F.lit(1)).alias("train_rows"))
        row = m.crossJoin(sizes).select(F.lit(k).alias("fold"), "train_rows",
                                        F.col("rows").alias("test_rows"), "mae", "r2").first()
        parts.append(tuple(row))
    maes = [r[3] for r in parts if r[3] is not None]
    r2s = [r[4] for r in parts if r[4] is not None]
    mean = (None, None, None, sum(maes) / len(maes) if maes else None, sum(r2s) / len(r2s) if r2s else None)
    return spark.createDataFrame(parts + [mean], "fold int, train_rows bigint, test_rows bigint, mae double, r2 double")


def revenue_forecast_30d(spark: SparkSession, data_dir: str, params: ForestParams = DEFAULT_FOREST) -> DataFrame:
    """The last fold's model scored on one typical line per day for 30 days."""
    frame = revenue_frame(spark, data_dir)
    train, _ = fold_split(frame, N_SPLITS - 1)
    inputs = forecast_inputs_of(facts_of(spark, data_dir)).withColumn("status_code", status_code())
    model = last_fold_model(spark, data_dir, params)
    scored = predict_regression(model, revenue_features(train, inputs), "predicted_revenue")
    return scored.select("order_date", "predicted_revenue")


def revenue_forecast_timeline(spark: SparkSession, data_dir: str, params: ForestParams = DEFAULT_FOREST) -> DataFrame:
    """Backtest rows (type 'actual') followed by the 30 forecast rows."""
    back = revenue_backtest(spark, data_dir, params).select(
        "order_date", "actual_revenue", "predicted_revenue", F.lit("actual").alias("type"))
    fut = revenue_forecast_30d(spark, data_dir, params).select(
        "order_date", F.lit(None).cast("double").alias("actual_revenue"), "predicted_revenue",
        F.lit("forecast").alias("type"))
    return back.unionByName(fut)


def revenue_feature_importance(spark: SparkSession, data_dir: str, k: int = 15,
                               params: ForestParams = DEFAULT_FOREST) -> DataFrame:
    """The k most important inputs of the last fold's revenue model."""
    frame = revenue_frame(spark, data_dir)
    train, _ = fold_split(frame, N_SPLITS - 1)
    names = revenue_features(train, train.limit(1)).select("feature_names").first()[0]
    model = last_fold_model(spark, data_dir, params)
    return importance_table(spark, model, names, k, {"status_code": "order_status"})


def revenue_holdout_metrics(spark: SparkSession, data_dir: str, test_fraction: float = 0.2, seed: int = 42,
                            params: ForestParams = DEFAULT_FOREST) -> DataFrame:
    """Revenue model quality on a seeded shuffled split of the fact rows."""
    split = _checkpointed(spark, data_dir, ("revenue_holdout", test_fraction, seed), lambda: holdout_split(
        model_frame_of(facts_of(spark, data_dir)), ["order_id", "item_id"], test_fraction, seed))
    train = split.filter(F.col("role") == "train")
    test = split.filter(F.col("role") == "test")
    model = fit_revenue_model(train, params)
    scored = predict_regression(model, revenue_features(train, test), "predicted")
    m = regression_metrics(scored, "revenue", "predicted")
    sizes = train.agg(F.count(F.lit(1)).alias("train_rows"))
    row = m.crossJoin(sizes).select("train_rows", F.col("rows").alias("test_rows"), "mae", "r2").first()
    return spark.createDataFrame([tuple(row)], "train_rows bigint, test_rows bigint, mae double, r2 double")


# --- churn model ----------------------------------------------------------------

def churn_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features with churn label and train/test role."""
    def build():
        labelled = customers.churn_labels_of(customers.customer_features(spark, data_dir))
        return stratified_split(labelled, ["customer_name"], "churned")
    return _checkpointed(spark, data_dir, "churn_data", build)


def _churn_features(data: DataFrame) -> DataFrame:
    train = data.filter(F.col("role") == "train")
    stats = training_stats(train, customers.NUMERIC_FEATURES, customers.NOMINAL_FEATURES)
    return assemble(data, stats, customers.NUMERIC_FEATURES, customers.NOMINAL_FEATURES)


def churn_model(spark: SparkSession, data_dir: str, params: ForestParams = DEFAULT_FOREST):
    """Class-balanced classification forest on the training customers."""
    def build():
        feats = _churn_features(churn_data(spark, data_dir))
        train = feats.filter(F.col("role") == "train")
        weights = F.broadcast(customers.class_weights_of(train).select("churned", "weight"))
        return fit_forest(train.join(weights, "churned"), "churned", "classification", params, weight="weight")
    return _memo(spark, data_dir, ("churn", params), build)


def scored_customers(spark: SparkSession, data_dir: str, params: ForestParams = DEFAULT_FOREST) -> DataFrame:
    model = churn_model(spark, data_dir, params)
    return predict_probability(model, _churn_features(churn_data(spark, data_dir)), "churn_probability")


def churn_predictions(spark: SparkSession, data_dir: str, params: ForestParams = DEFAULT_FOREST) -> DataFrame:
    """Every customer's features, churn label, predicted probability and risk band."""
    scored = scored_customers(spark, data_dir, params)
    return scored.select("customer_name", *customers.NUMERIC_FEATURES[:-1], "days_since_order",
                         *customers.NOMINAL_FEATURES, "churned", "churn_probability",
                         risk_band("churn_probability").alias("churn_risk"))


def high_risk_of(predictions: DataFrame) -> DataFrame:
    """Customers in the High band, with the first reason that applies."""
    reason = (F.when(F.col("days_since_order") > 365, "No recent orders")
              .when(F.col("total_orders") < 3, "Low engagement")
              .otherwise("Multiple factors"))
    return (predictions.filter(F.col("churn_risk") == "High")
            .select("customer_name", "total_orders", "total_revenue", "avg_discount", "days_since_order",
                    "churn_probability", "favourite_category", "favourite_state", reason.alias("risk_reason")))


def high_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_risk_of(churn_predictions(spark, data_dir))


def churn_drivers(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """The k most important inputs of the churn model."""
    feats = _churn_features(churn_data(spark, data_dir))
    names = feats.select("feature_names").first()[0]
    return importance_table(spark, churn_model(spark, data_dir), names, k)


def churn_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support on the test customers (class 1 when p > 0.5)."""
    test = scored_customers(spark, data_dir).filter(F.col("role") == "test")
    test = test.withColumn("_pred", (F.col("churn_probability") > 0.5).cast("int"))
    return classification_report(test, "churned", "_pred")


# The retention playbook: trigger, action and priority of each rule.
RETENTION_RULES = (
    ("days_since_order > 180", "Win-back email", "High"),
    ("churn_probability > 0.75", "Personal outreach", "Critical"),
    ("avg_discount > 0.2", "Bundle offer", "Medium"),
)


def retention_playbook(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(RETENTION_RULES), "trigger_condition string, recommended_action string, "
                                                        "priority string")


def retention_actions_of(scored: DataFrame) -> DataFrame:
    """One row per customer and retention rule met (strict inequalities)."""
    tests = [F.col("days_since_order") > 180, F.col("churn_probability") > 0.75, F.col("avg_discount") > 0.2]
    hits = [F.when(t, F.struct(F.lit(a).alias("trigger_condition"), F.lit(b).alias("recommended_action"),
                               F.lit(c).alias("priority")))
            for t, (a, b, c) in zip(tests, RETENTION_RULES)]
    return (scored.select("customer_name", F.explode(F.array_compact(F.array(*hits))).alias("r"))
            .select("customer_name", "r.*"))


def retention_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention_actions_of(churn_predictions(spark, data_dir))


# --- product value model ------------------------------------------------------------

def product_value_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checkpointed(spark, data_dir, "product_value_data",
                         lambda: holdout_split(portfolio.portfolio_master(spark, data_dir), list(portfolio.GROUP)))


def _value_features(data: DataFrame) -> DataFrame:
    train = data.filter(F.col("role") == "train")
    stats = training_stats(train, portfolio.NUMERIC_FEATURES, portfolio.NOMINAL_FEATURES)
    return assemble(data, stats, portfolio.NUMERIC_FEATURES, portfolio.NOMINAL_FEATURES)


def value_model(spark: SparkSession, data_dir: str, params: ForestParams = DEFAULT_FOREST):
    def build():
        feats = _value_features(product_value_data(spark, data_dir))
        return fit_forest(feats.filter(F.col("role") == "train"), "high_value", "classification", params)
    return _memo(spark, data_dir, ("value", params), build)


def product_value_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of the value model on the test groups."""
    feats = _value_features(product_value_data(spark, data_dir))
    scored = predict_probability(value_model(spark, data_dir), feats.filter(F.col("role") == "test"), "_p")
    scored = scored.withColumn("_pred", (F.col("_p") > 0.5).cast("int"))
    return classification_report(scored, "high_value", "_pred")


def product_value_drivers(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """The k most important inputs of the product value model."""
    feats = _value_features(product_value_data(spark, data_dir))
    names = feats.select("feature_names").first()[0]
    return importance_table(spark, value_model(spark, data_dir), names, k)
