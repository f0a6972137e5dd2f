"""Cross-selling, discounts, alerts and reorder cover against SQL and plain versions."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spokewise.operators.ml import ForestParams, fit_forest, predict_probability
from spokewise.plans import alerts, backlog, baskets, discounts, purchasing, stock

from .conftest import compare_with_sql

CASES = [
    ("products_bought_together", baskets.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ("discount_effect_by_category", discounts.discount_effect_by_category, discounts.DISCOUNT_EFFECT_BY_CATEGORY_SQL),
    ("store_revenue_alerts", alerts.store_revenue_alerts, alerts.STORE_REVENUE_ALERTS_SQL),
    ("store_order_backlog", backlog.store_order_backlog, backlog.STORE_ORDER_BACKLOG_SQL),
    ("store_purchase_plan", purchasing.store_purchase_plan, purchasing.STORE_PURCHASE_PLAN_SQL),
    ("reorder_with_cover", stock.reorder_with_cover, stock.REORDER_WITH_COVER_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_job_equals_sql(spark, sf_dir, odd_dir, name, fn, sql, which):
    folder = sf_dir if which == "sf" else odd_dir
    assert compare_with_sql(fn(spark, folder), sql, folder, tol=1e-6)


def test_large_orders_give_every_pair(spark):
    lines = [(1, p, 1) for p in range(300)] + [(1, 7, 2), (2, 7, 1), (2, 3, 1), (3, 7, 0), (3, 5, 1), (4, 7, 1)]
    table = spark.createDataFrame(lines, "order_id long, product_id long, quantity int")
    got = {r[:2]: r for r in map(tuple, baskets.association(baskets.baskets_of(table)).collect())}
    assert len(got) == 300 * 299 // 2
    # Orders 1, 2 and 4 have product 7, orders 1 and 2 product 3, of four orders in all.
    assert got[3, 7] == (3, 7, 2, 3, 2, 0.5, 1.0, 2 / 3, 2 * 4 / 6)


def sales(spark, rows):
    return spark.createDataFrame([("p" + r[0], "c", "b", r[1], Decimal(r[2]), Decimal("10.00"), Decimal(r[3])) for r in rows],
                                 "product_name string, category_name string, brand_name string, quantity int, "
                                 "discount decimal(4,2), list_price decimal(10,2), revenue decimal(26,2)")


def test_a_product_with_one_discount_changes_no_slope(spark):
    moving = [("1", 1, "0.05", "9.50"), ("1", 3, "0.10", "27.00"), ("1", 2, "0.10", "18.00")]
    still = [("2", q, "0.07", "9.30") for q in (1, 50, 7)]
    alone = discounts.discount_effect_of(sales(spark, moving)).first()
    both = discounts.discount_effect_of(sales(spark, moving + still)).first()
    assert (alone.units_per_point, alone.revenue_per_point) == (both.units_per_point, both.revenue_per_point)
    assert alone.units_per_point == pytest.approx(1.5 / 5)
    assert discounts.discount_effect_of(sales(spark, still)).first().units_per_point is None


def test_equal_days_are_on_their_limit_and_a_closed_store_is_watched(spark):
    day = F.expr("date_add(date'2023-01-01', cast(id as int))")
    daily = spark.range(40).select(F.lit("open").alias("store_name"), day.alias("order_date"),
                                   F.lit("33.33").cast("decimal(38,2)").alias("revenue"))
    closed = daily.where("order_date < '2023-01-30'").withColumn("store_name", F.lit("closed"))
    got = alerts.revenue_alerts_of(daily.unionByName(closed)).collect()
    assert {r.alert for r in got if r.store_name == "open"} == {None}
    shut = {r.order_date.day: r.alert for r in got if r.store_name == "closed" and r.order_date.month == 1}
    assert shut == {29: None, 30: "low", 31: "low"}
    assert sum(r.store_name == "closed" for r in got) == 12


def test_a_forest_that_met_one_class_gives_probability_0(spark):
    rows = spark.range(20).select(F.array(F.col("id").cast("double")).alias("features"), F.lit(0).alias("churned"))
    model = fit_forest(rows, "churned", "classification", ForestParams(num_trees=2))
    assert {r.probability_1 for r in predict_probability(model, rows).collect()} == {0.0}
