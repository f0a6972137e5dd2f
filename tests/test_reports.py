import pytest
from pyspark.sql import functions as F

from spokewise import schemas
from spokewise.plans import reports, sales

from .conftest import compare_with_sql

ORDERED = [
    ("sales_by_store", reports.sales_by_store, reports.SALES_BY_STORE_SQL),
    ("best_sellers", reports.best_sellers, reports.BEST_SELLERS_SQL),
    ("revenue_by_store", reports.revenue_by_store, reports.REVENUE_BY_STORE_SQL),
    ("revenue_by_category", reports.revenue_by_category, reports.REVENUE_BY_CATEGORY_SQL),
    ("revenue_by_brand", reports.revenue_by_brand, reports.REVENUE_BY_BRAND_SQL),
    ("revenue_by_state", reports.revenue_by_state, reports.REVENUE_BY_STATE_SQL),
    ("revenue_by_staff", reports.revenue_by_staff, reports.REVENUE_BY_STAFF_SQL),
    ("monthly_revenue", reports.monthly_revenue, reports.MONTHLY_REVENUE_SQL),
    ("top_products", reports.top_products_by_revenue, reports.TOP_PRODUCTS_BY_REVENUE_SQL),
    ("top_cities", reports.top_cities_by_revenue, reports.TOP_CITIES_BY_REVENUE_SQL),
    ("latest_sales", reports.latest_sales, reports.LATEST_SALES_SQL),
]

UNORDERED = [
    ("total_revenue", reports.total_revenue, reports.TOTAL_REVENUE_SQL),
    ("unshipped_orders", reports.unshipped_orders, reports.UNSHIPPED_ORDERS_SQL),
    ("table_row_counts", reports.table_row_counts, reports.TABLE_ROW_COUNTS_SQL),
    ("store_category_monthly", reports.store_category_monthly_revenue,
     reports.STORE_CATEGORY_MONTHLY_REVENUE_SQL),
    ("snapshot_date", reports.snapshot_date, reports.SNAPSHOT_DATE_SQL),
    ("daily_revenue", reports.daily_revenue, reports.DAILY_REVENUE_SQL),
    ("correlations", reports.sales_correlation_matrix, reports.SALES_CORRELATION_MATRIX_SQL),
    ("sales_summary", sales.build_sales_summary, sales.SALES_SUMMARY_SQL),
    ("validation", sales.sales_validation_gate, sales.SALES_VALIDATION_SQL),
]


@pytest.mark.parametrize("name,fn,sql", ORDERED, ids=[c[0] for c in ORDERED])
def test_ordered_reports_match_sql(spark, sf_dir, name, fn, sql):
    compare_with_sql(fn(spark, sf_dir), sql, sf_dir, ordered=True)


@pytest.mark.parametrize("name,fn,sql", UNORDERED, ids=[c[0] for c in UNORDERED])
def test_reports_match_sql(spark, sf_dir, name, fn, sql):
    compare_with_sql(fn(spark, sf_dir), sql, sf_dir, tol=1e-9)


@pytest.mark.parametrize("name,fn,sql", ORDERED + UNORDERED, ids=[c[0] for c in ORDERED + UNORDERED])
def test_reports_match_sql_on_odd_rows(spark, odd_dir, name, fn, sql):
    compare_with_sql(fn(spark, odd_dir), sql, odd_dir, ordered=(name, fn, sql) in ORDERED)


def test_fact_schema_and_view(spark, sf_dir):
    df = sales.build_sales_summary(spark, sf_dir)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == list(schemas.FACT_COLUMNS)
    assert spark.table("sales_summary").count() == df.count()
    assert df.groupBy("order_id", "item_id").count().filter("count > 1").count() == 0


def test_two_roundings_differ_by_design(spark):
    # Two lines of 1 x 0.05 at discount 0.10: each rounds to 0.05, the exact sum rounds to 0.09.
    items = spark.createDataFrame(
        [(1, 1, 7, 1, "0.05", "0.10"), (1, 2, 7, 1, "0.05", "0.10")],
        "order_id long, item_id int, product_id long, quantity int, list_price string, discount string",
    ).select("order_id", "item_id", "product_id", "quantity",
             F.col("list_price").cast("decimal(10,2)").alias("list_price"),
             F.col("discount").cast("decimal(4,2)").alias("discount"))
    from spokewise.functions.columns import line_amount, line_revenue, round_cents
    per_line = items.agg(F.sum(line_revenue()).alias("s")).first()["s"]
    once = items.agg(round_cents(F.sum(line_amount())).alias("s")).first()["s"]
    assert str(per_line) == "0.10" and str(once) == "0.09"


def test_results_do_not_depend_on_partition_count(spark, odd_dir):
    from spokewise.plans import customers, portfolio
    jobs = [reports.sales_by_store, customers.customer_features, portfolio.portfolio_master, reports.daily_revenue]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append([sorted(tuple(r) for r in job(spark, odd_dir).collect()) for job in jobs])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_fact_plan_never_gathers_rows_in_one_partition(spark, sf_dir):
    plan = sales.build_sales_summary(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_fact_plan_broadcasts_products_and_spreads_lines(spark, sf_dir):
    import re
    plan = sales.build_sales_summary(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    # The product dimension is broadcast, so a hot product never forms a shuffle partition.
    assert re.search(r"BroadcastHashJoin \[product_id#\d+L\]", plan)
    # Lines are deduplicated by a shuffle on their whole key, which spreads a huge order.
    assert re.search(r"hashpartitioning\(order_id#\d+L, item_id#\d+, \d+\)", plan)
