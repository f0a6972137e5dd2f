import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from spokewise.plans import models, revenue
from spokewise.operators.ml import ForestParams, assemble, classification_report, training_stats
from spokewise.operators.ranking import chronological_positions

from .conftest import compare_with_sql, copied_tables

CASES = [
    ("revenue_model_frame", revenue.revenue_model_frame, revenue.REVENUE_MODEL_FRAME_SQL),
    ("time_folds", revenue.time_folds, revenue.TIME_FOLDS_SQL),
    ("typical_order_line", revenue.typical_order_line, revenue.TYPICAL_ORDER_LINE_SQL),
    ("forecast_input_rows", revenue.forecast_input_rows, revenue.FORECAST_INPUT_ROWS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, name, fn, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    compare_with_sql(fn(spark, d), sql, d, tol=1e-9)


def test_folds_of_twenty_rows(spark):
    rows = [(i, 1, dt.date(2024, 1, 1) + dt.timedelta(days=i)) for i in range(20)]
    df = spark.createDataFrame(rows, "order_id long, item_id int, order_date date")
    folds = revenue.with_folds(chronological_positions(df, total="_n")).collect()
    train_sizes = [sum(1 for r in folds if r.first_train_fold is not None and r.first_train_fold <= k)
                   for k in range(5)]
    test_sizes = [sum(1 for r in folds if r.test_fold == k) for k in range(5)]
    assert train_sizes == [5, 8, 11, 14, 17] and test_sizes == [3] * 5


def test_positions_ignore_partitioning(spark, sf_dir):
    from spokewise.plans.sales import facts_of
    facts = facts_of(spark, sf_dir)
    a = {(r.order_id, r.item_id): r.position for r in revenue.model_frame_of(facts.repartition(1)).collect()}
    b = {(r.order_id, r.item_id): r.position for r in revenue.model_frame_of(facts.repartition(5)).collect()}
    assert a == b and sorted(a.values()) == list(range(len(a)))


def test_unseen_and_null_categories(spark):
    train = spark.createDataFrame([(1.0, "a"), (2.0, "b"), (3.0, "c"), (4.0, None)], "x double, c string")
    rows = spark.createDataFrame([(1.0, "z"), (2.0, None)], "x double, c string")
    out = assemble(rows, training_stats(train, ["x"], ["c"]), ["x"], ["c"]).collect()
    assert out[0].feature_names == ["x", "c_a", "c_b", "c_c", "c_null"]
    assert out[0].features[1:] == [0.0, 0.0, 0.0, 0.0] and out[1].features[1:] == [0.0, 0.0, 0.0, 1.0]


def test_classification_report_zero_denominators(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (0, 1)], "y int, p int")
    rep = {r.label: r for r in classification_report(df, "y", "p").collect()}
    assert rep["0"].precision == 0.0 and rep["0"].recall == 0.0 and rep["0"].support == 1
    assert abs(rep["1"].precision - 2 / 3) < 1e-12 and rep["1"].recall == 1.0
    assert abs(rep["accuracy"].f1 - 2 / 3) < 1e-12 and rep["accuracy"].precision is None


SMALL = ForestParams(num_trees=10, max_depth=6)


def test_revenue_models_laws(spark, sf_dir):
    back = models.revenue_backtest(spark, sf_dir, SMALL)
    n = revenue.revenue_model_frame(spark, sf_dir).count()
    rows = back.collect()
    assert len(rows) == n // 6
    train, _ = models.fold_split(models.revenue_frame(spark, sf_dir), 4)
    lo, hi, mean = train.agg(F.min("revenue"), F.max("revenue"), F.avg("revenue")).first()
    assert all(lo - 1e-9 <= r.predicted_revenue <= hi + 1e-9 for r in rows)
    mae = sum(abs(r.actual_revenue - r.predicted_revenue) for r in rows) / len(rows)
    base = sum(abs(r.actual_revenue - mean) for r in rows) / len(rows)
    assert mae < base
    fc = models.revenue_forecast_30d(spark, sf_dir, SMALL).orderBy("order_date").collect()
    assert len(fc) == 30
    assert all((b.order_date - a.order_date).days == 1 for a, b in zip(fc, fc[1:]))
    tl = models.revenue_forecast_timeline(spark, sf_dir, SMALL).count()
    assert tl == n // 6 + 30
    imp = models.revenue_feature_importance(spark, sf_dir, params=SMALL).collect()
    assert len(imp) <= 15 and all(0 <= r.importance_score <= 1 for r in imp)
    assert all(a.importance_score >= b.importance_score for a, b in zip(imp, imp[1:]))


def test_backtest_metrics_rows(spark, sf_dir):
    m = models.revenue_backtest_metrics(spark, sf_dir, SMALL).collect()
    assert [r.fold for r in m] == [0, 1, 2, 3, 4, None]
    n = revenue.revenue_model_frame(spark, sf_dir).count()
    t = n // 6
    assert [r.test_rows for r in m[:5]] == [t] * 5
    assert [r.train_rows for r in m[:5]] == [n - (5 - k) * t for k in range(5)]
    assert all(r.mae >= 0 and r.r2 <= 1 for r in m)


def test_positions_count_rows_without_a_date_or_order(spark):
    days = [None, dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    rows = [(d, o, i) for d in days for o in (None, 1, 2, 70_000, 200_000) for i in (1, 2)]
    df = spark.createDataFrame(rows[::-1], "order_date date, order_id int, item_id int")
    found = chronological_positions(df, total="n").orderBy("position").collect()
    assert [tuple(r)[:3] for r in found] == rows
    assert [r.position for r in found] == list(range(len(rows))) and {r.n for r in found} == {len(rows)}


def test_model_inputs_follow_the_tables(spark, sf_dir, tmp_path):
    folder = copied_tables(sf_dir, tmp_path / "tables")
    before = models.revenue_frame(spark, str(folder)).count()
    assert models.revenue_frame(spark, str(folder)).count() == before
    lines = spark.read.parquet(f"{sf_dir}/order_items.parquet").where("order_id % 2 = 0")
    lines.coalesce(1).write.parquet(str(tmp_path / "fewer"))
    (part,) = (tmp_path / "fewer").glob("*.parquet")
    shutil.copyfile(part, folder / "order_items.parquet")
    assert 0 < models.revenue_frame(spark, str(folder)).count() < before
