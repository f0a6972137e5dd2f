"""Orders stored for joining: the same facts, without moving order lines."""

from spokewise.plans import sales
from spokewise.sources.stored import store_for_joining
from spokewise.sources.tables import RetailTables

from .conftest import compare_with_sql


def test_facts_from_stored_orders_equal_sql(spark, odd_dir):
    compare_with_sql(sales.sales_from_stored_orders(spark, odd_dir), sales.SALES_SUMMARY_SQL, odd_dir)


def test_joining_stored_lines_needs_no_shuffle_of_lines(spark, odd_dir, tmp_path):
    tables = RetailTables(spark, odd_dir)
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As with tables too large to broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for _ in range(2):
            stored = store_for_joining(tables, str(tmp_path), "joined_twice")
        facts = sales.sales_facts(stored)
        plan = facts._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    at = next(i for i, line in enumerate(plan) if "FileScan" in line and "item_id" in line)
    above, level = [], depth(plan[at])
    for line in reversed(plan[:at]):
        if depth(line) < level:
            above.append(line)
            level = depth(line)
    assert any("SortMergeJoin" in line for line in above) and not any("Exchange hashpartitioning" in line for line in above)
    assert stored.raw("order_items").count() == tables.table("order_items").count()
