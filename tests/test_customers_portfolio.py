import pytest
from pyspark.sql import functions as F

from spokewise.plans import customers, portfolio

from .conftest import compare_with_sql

CASES = [
    ("customer_features", customers.customer_features, customers.CUSTOMER_FEATURES_SQL, False),
    ("customer_features_by_id", customers.customer_features_by_id, customers.CUSTOMER_FEATURES_BY_ID_SQL, False),
    ("churn_labels", customers.churn_labels, customers.CHURN_LABELS_SQL, False),
    ("churn_rate", customers.churn_rate, customers.CHURN_RATE_SQL, False),
    ("product_features", portfolio.product_features, portfolio.PRODUCT_FEATURES_SQL, False),
    ("product_revenue_median", portfolio.product_revenue_median, portfolio.PRODUCT_REVENUE_MEDIAN_SQL, False),
    ("portfolio_master", portfolio.portfolio_master, portfolio.PORTFOLIO_MASTER_SQL, False),
    ("reorder_priority", portfolio.reorder_priority, portfolio.REORDER_PRIORITY_SQL, True),
    ("drop_candidates", portfolio.drop_candidates, portfolio.DROP_CANDIDATES_SQL, False),
    ("decision_matrix", portfolio.decision_matrix, portfolio.DECISION_MATRIX_SQL, False),
    ("product_portfolio", portfolio.product_portfolio, portfolio.PRODUCT_PORTFOLIO_SQL, False),
    ("stock_action_counts", portfolio.stock_action_counts, portfolio.STOCK_ACTION_COUNTS_SQL, False),
    ("portfolio_extremes", portfolio.portfolio_extremes, portfolio.PORTFOLIO_EXTREMES_SQL, True),
]


@pytest.mark.parametrize("name,fn,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, name, fn, sql, ordered, which):
    d = sf_dir if which == "sf" else odd_dir
    compare_with_sql(fn(spark, d), sql, d, ordered=ordered, tol=1e-9)


def test_customer_split_seats_and_repeatability(spark, sf_dir):
    split = customers.customer_split(spark, sf_dir)
    rows = split.collect()
    n = len(rows)
    test = [r for r in rows if r.role == "test"]
    assert len(test) == -(-n // 5)
    by_class = {c: sum(1 for r in rows if r.churned == c) for c in (0, 1)}
    seats = {c: sum(1 for r in test if r.churned == c) for c in (0, 1)}
    T = len(test)
    base = {c: T * by_class[c] // n for c in (0, 1)}
    assert all(seats[c] - base[c] in (0, 1) for c in (0, 1))
    again = {r.customer_name: r.role for r in customers.customer_split(spark, sf_dir).collect()}
    assert again == {r.customer_name: r.role for r in rows}


def test_split_does_not_depend_on_partitioning(spark, sf_dir):
    labels = customers.churn_labels(spark, sf_dir).select("customer_name", "churned")
    a = {r.customer_name: r.role for r in customers.customer_split_of(labels.repartition(1)).collect()}
    b = {r.customer_name: r.role for r in customers.customer_split_of(labels.repartition(7)).collect()}
    assert a == b


def test_class_weights_law(spark, sf_dir):
    w = customers.churn_class_weights(spark, sf_dir).collect()
    train = customers.customer_split(spark, sf_dir).filter("role = 'train'").count()
    assert abs(sum(r.customers * r.weight for r in w) - train) < 1e-6


def test_standardized_features_laws(spark, sf_dir):
    z = customers.standardized_customer_features(spark, sf_dir)
    stats = z.agg(*[F.avg(c).alias(f"m_{c}") for c in z.columns[1:]],
                  *[F.stddev_pop(c).alias(f"s_{c}") for c in z.columns[1:]]).first()
    for c in z.columns[1:]:
        assert abs(stats[f"m_{c}"]) < 1e-9
        assert abs(stats[f"s_{c}"] - 1) < 1e-9 or stats[f"s_{c}"] == 0


def test_standardize_constant_column_gives_zero(spark):
    df = spark.createDataFrame([(1,), (1,), (1,)], "x int")
    assert [r.z_x for r in customers.standardize(df, ["x"]).collect()] == [0.0, 0.0, 0.0]


def test_one_hot_has_one_indicator_per_group(spark, sf_dir):
    oh = customers.customer_one_hot(spark, sf_dir)
    per = (oh.withColumn("grp", F.when(F.col("feature").startswith("favourite_category_"), 1).otherwise(2))
           .groupBy("customer_name", "grp").agg(F.sum("value").alias("s")))
    assert per.filter("s != 1").count() == 0


def test_percentile_rank_ties(spark):
    from spokewise.operators.ranking import percentile_rank
    df = spark.createDataFrame([(1,), (2,), (2,), (5,)], "v int")
    got = sorted(r.r for r in percentile_rank(df, "v", "r").collect())
    assert got == [0.25, 0.625, 0.625, 1.0]


def test_median_boundary_and_discount_boundary(spark):
    # Revenues 10, 20, 30: the middle group is not above the median; a mean
    # discount of exactly 0.15 is not above 0.15, so the low group stays MONITOR.
    feats = spark.createDataFrame(
        [("a", "c", "b", "10.00", 2, 0.15, 1.0, 2, 30, 2),
         ("b", "c", "b", "20.00", 2, 0.05, 1.0, 2, 10, 2),
         ("c", "c", "b", "30.00", 2, 0.05, 1.0, 2, 10, 2)],
        "product_name string, category_name string, brand_name string, total_revenue string, units_sold long, "
        "avg_discount double, avg_list_price double, order_count long, _disc_units long, _lines long",
    ).withColumn("total_revenue", F.col("total_revenue").cast("decimal(38,2)"))
    m = {r.product_name: (r.stock_action, r.high_value) for r in portfolio.portfolio_master_of(feats).collect()}
    assert m == {"a": ("MONITOR", 0), "b": ("MONITOR", 0), "c": ("REORDER NOW", 1)}


def test_revenue_per_unit_with_zero_units(spark):
    feats = spark.createDataFrame(
        [("a", "c", "b", "5.00", 0, 0.0, 1.0, 1, 0, 1)],
        "product_name string, category_name string, brand_name string, total_revenue string, units_sold long, "
        "avg_discount double, avg_list_price double, order_count long, _disc_units long, _lines long",
    ).withColumn("total_revenue", F.col("total_revenue").cast("decimal(38,2)"))
    assert portfolio.portfolio_master_of(feats).first().revenue_per_unit == 5.0


def test_product_split_size(spark, sf_dir):
    split = portfolio.product_split(spark, sf_dir).collect()
    assert sum(1 for r in split if r.role == "test") == -(-len(split) // 5)
