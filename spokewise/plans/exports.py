"""Dashboard exports: the forecast, churn and portfolio analyses written as
CSV tables, one folder per table, each as a new version.

All tables of one run read a single persisted copy of the fact rows, and
each model is fitted once per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.files import CSV_READ_OPTIONS, write_csv
from . import models, portfolio, timeseries
from .sales import pinned_facts


def _revenue_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "q2_revenue_forecast": models.revenue_backtest(spark, data_dir).drop("order_id", "item_id"),
        "q2_adf_test": timeseries.revenue_stationarity_test(spark, data_dir),
        "q2_acf_pacf": timeseries.revenue_acf_pacf(spark, data_dir).orderBy("lag"),
        "q2_forecast_viz": models.revenue_forecast_timeline(spark, data_dir),
        "q2_feature_importance": models.revenue_feature_importance(spark, data_dir),
    }


def _churn_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "q3_churn_predictions": models.churn_predictions(spark, data_dir),
        "q3_high_risk_customers": models.high_risk_customers(spark, data_dir),
        "q3_churn_drivers": models.churn_drivers(spark, data_dir),
        "q3_retention_playbook": models.retention_playbook(spark),
    }


def _portfolio_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "q4_portfolio_master": portfolio.portfolio_master(spark, data_dir),
        "q4_reorder_priority": portfolio.reorder_priority(spark, data_dir),
        "q4_drop_candidates": portfolio.drop_candidates(spark, data_dir),
        "q4_decision_matrix": portfolio.decision_matrix(spark, data_dir),
    }


GROUPS = {"revenue": _revenue_tables, "churn": _churn_tables, "portfolio": _portfolio_tables}

# Tables of bounded size (lags, test metrics, importances, rules, one row per
# product group) are written as one file; the others keep their partitions.
SINGLE_FILE = {"q2_adf_test", "q2_acf_pacf", "q2_feature_importance", "q3_churn_drivers", "q3_retention_playbook",
               "q4_portfolio_master", "q4_reorder_priority", "q4_drop_candidates", "q4_decision_matrix"}


def export_analyses(spark: SparkSession, data_dir: str, out_dir: str, groups=("revenue", "churn", "portfolio")
                    ) -> DataFrame:
    """Write the tables of the named analyses as CSV under ``out_dir/<table>``.

    Returns one row per table: table_name, path (the version written), rows.
    """
    written = []
    with pinned_facts(spark, data_dir):
        for g in groups:
            for name, df in GROUPS[g](spark, data_dir).items():
                path = write_csv(df.coalesce(1) if name in SINGLE_FILE else df, f"{out_dir.rstrip('/')}/{name}")
                written.append((name, path))
    parts = [spark.read.options(**CSV_READ_OPTIONS).csv(p).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("table_name"), F.lit(p).alias("path"), "rows") for n, p in written]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_revenue_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest, stationarity test, autocorrelations, forecast timeline, importances."""
    return export_analyses(spark, data_dir, new_work_dir(spark, "exports"), ("revenue",))


def export_churn_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn predictions, high-risk customers, churn drivers, retention playbook."""
    return export_analyses(spark, data_dir, new_work_dir(spark, "exports"), ("churn",))


def export_portfolio_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio master, reorder priority, drop candidates, decision matrix."""
    return export_analyses(spark, data_dir, new_work_dir(spark, "exports"), ("portfolio",))


def export_all_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """All thirteen tables of the three analyses."""
    return export_analyses(spark, data_dir, new_work_dir(spark, "exports"))
