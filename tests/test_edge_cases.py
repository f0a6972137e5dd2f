"""Edge cases on small tables the test writes itself (all rows are made up for the test)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spokewise import schemas
from spokewise.functions.columns import risk_band
from spokewise.plans import customers, models, reports, revenue, sales

D = dt.date


def _tables(spark, root, orders, items, custs):
    rows = {
        "brands": [(1, "B")],
        "categories": [(1, "a"), (2, "b"), (3, "c")],
        "stores": [(1, "S1", None, None, None, None, None, None)],
        "staffs": [(1, "Ann", "Lee", "a@x", None, 1, 1, 0)],
        "products": [(10, "P a", 1, 1, 2020, Decimal("10.00")), (11, "P b", 1, 2, 2020, Decimal("10.00")),
                     (12, "P c", 1, 3, 2020, Decimal("10.00"))],
        "stocks": [(1, 10, 0)],
        "customers": custs,
        "store_orders": orders,
        "order_items": items,
    }
    for t in schemas.TABLE_NAMES:
        spark.createDataFrame(rows[t], schemas.table_ddl(t)).write.parquet(f"{root}/{t}.parquet")
    return str(root)


def _cust(i, first="Al", last="Bo", state="NY"):
    return (i, first, last, None, None, None, "Town", state, None)


def _order(i, cust, day, status=4):
    return (i, cust, status, day, day, day if status == 4 else None, 1, 1)


def _line(order, item, product=10, qty=1, price="1.00", disc="0.00"):
    return (order, item, product, qty, Decimal(price), Decimal(disc))


@pytest.fixture()
def small(spark, tmp_path):
    custs = [_cust(1), _cust(2, "Cy", "Do", "CA"), _cust(2, "Cy", "Do", "CA")]
    orders = [_order(1, 1, D(2024, 1, 1)), _order(2, None, D(2024, 1, 2)), _order(3, 2, D(2024, 1, 31), status=3),
              _order(3, 2, D(2024, 1, 31), status=3)]
    items = [_line(1, 1, 10), _line(1, 2, 11), _line(1, 3, 12), _line(2, 1, 10, 2),
             _line(3, 1, 10, 1, "0.05", "0.10"), _line(3, 2, 10, 1, "0.05", "0.10"),
             _line(3, 2, 10, 1, "0.05", "0.10")]
    return _tables(spark, tmp_path / "t", orders, items, custs)


def test_missing_customer_and_rejected_order(spark, small):
    facts = sales.facts_of(spark, small)
    assert sorted((r.order_id, r.item_id) for r in facts.collect()) == [(1, 1), (1, 2), (1, 3), (3, 1), (3, 2)]
    by_store = reports.sales_by_store(spark, small).first()
    assert by_store.total_orders == 3
    # Order 3 is rejected and still counts; its two lines round to 0.05 each but 0.09 together.
    assert by_store.revenue == Decimal("5.09")
    assert reports.total_revenue(spark, small).first().total_revenue == Decimal("5.09")
    # The fact table leaves out order 2 (no customer) and sums rounded lines.
    assert reports.revenue_by_store(spark, small).first().revenue == Decimal("3.10")


def test_mode_ties_take_the_smallest_and_unknown_when_empty(spark, small):
    feats = {r.customer_name: r for r in customers.customer_features(spark, small).collect()}
    assert feats["Al Bo"].favourite_category == "a"
    assert feats["Cy Do"].favourite_state == "CA"
    df = spark.createDataFrame([("x", None), ("x", None)], "k string, v string")
    from spokewise.functions.columns import mode_or
    assert df.groupBy("k").agg(mode_or("v", "Unknown").alias("m")).first().m == "Unknown"


def test_churn_boundary_and_bands(spark):
    df = spark.createDataFrame([("a", 365), ("b", 366)], "customer_name string, days_since_order int")
    got = {r.customer_name: r.churned for r in customers.churn_labels_of(df).collect()}
    assert got == {"a": 0, "b": 1}
    probs = spark.createDataFrame([(0.0,), (0.33,), (0.66,), (1.0,)], "p double")
    assert [r.b for r in probs.select(risk_band("p").alias("b")).collect()] == [None, "Low", "Medium", "High"]


def test_risk_reasons(spark):
    df = spark.createDataFrame([("a", 366, 1), ("b", 365, 2), ("c", 365, 3)],
                               "customer_name string, days_since_order int, total_orders long")
    df = (df.withColumn("total_revenue", F.lit(1).cast("decimal(38,2)")).withColumn("avg_discount", F.lit(0.0))
          .withColumn("churn_probability", F.lit(0.9)).withColumn("favourite_category", F.lit("a"))
          .withColumn("favourite_state", F.lit("NY")).withColumn("churn_risk", F.lit("High")))
    got = {r.customer_name: r.risk_reason for r in models.high_risk_of(df).collect()}
    assert got == {"a": "No recent orders", "b": "Low engagement", "c": "Multiple factors"}


def test_forecast_days_follow_the_last_order(spark, small):
    rows = revenue.forecast_input_rows(spark, small).orderBy("order_date").collect()
    assert rows[0].order_date == D(2024, 2, 1) and rows[-1].order_date == D(2024, 3, 1) and len(rows) == 30
    assert len({(r.quantity, r.discount, r.list_price, r.store_name, r.order_status) for r in rows}) == 1


@pytest.mark.parametrize("line,ok", [
    (_line(1, 1, qty=-1), False), (_line(1, 1, price="0.00"), False), (_line(1, 1, disc="1.01"), False),
    (_line(1, 1, qty=0), True), (_line(1, 1, disc="0.00"), True), (_line(1, 1, disc="1.00"), True),
])
def test_validation_gate_bounds(spark, tmp_path, line, ok):
    d = _tables(spark, tmp_path / "g", [_order(1, 1, D(2024, 1, 1))], [line], [_cust(1)])
    assert sales.sales_validation_gate(spark, d).first().passed is ok


def test_validation_gate_fails_on_no_rows_and_null_discount(spark, tmp_path):
    d = _tables(spark, tmp_path / "e", [_order(1, 1, D(2024, 1, 1))], [], [_cust(1)])
    assert sales.sales_validation_gate(spark, d).first().passed is False
    df = spark.createDataFrame([(1, 1, Decimal("1.00"), None)], "order_id long, quantity int, "
                               "list_price decimal(10,2), discount decimal(4,2)")
    row = sales.validation_summary(df).first()
    assert row.null_discounts == 1 and row.passed is False


def test_hot_customer_is_aggregated_in_two_levels_and_right(spark, tmp_path):
    import re
    # Made-up data: customer 1 places a third of all orders.
    custs = [_cust(i, f"F{i}", f"L{i}") for i in range(1, 31)]
    orders, items = [], []
    for o in range(1, 301):
        cust = 1 if o % 3 == 0 else 2 + o % 29
        orders.append(_order(o, cust, D(2024, 1, 1) + dt.timedelta(days=o % 50)))
        items += [_line(o, 1, 10 + o % 3, 1 + o % 2, "3.00", "0.05"), _line(o, 2, 10, 1, "2.00", "0.10")]
    d = _tables(spark, tmp_path / "hot", orders, items, custs)
    feats = customers.customer_features(spark, d)
    got = {r.customer_name: r for r in feats.collect()}
    hot = got["F1 L1"]
    mine = [o for o in orders if o[1] == 1]
    lines = [i for i in items if i[0] in {o[0] for o in mine}]
    assert hot.total_orders == len(mine) == 100
    assert hot.total_revenue == sum(Decimal(round(q * p * (1 - disc), 2)) for _, _, _, q, p, disc in lines)
    assert hot.avg_quantity == sum(i[3] for i in lines) / len(lines)
    plan = customers.customer_aggregates(sales.facts_of(spark, d))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"keys=\[customer_name#\d+, order_id#\d+L?\]", plan)


def test_customer_aggregates_shuffle_by_customer_once(spark, tmp_path):
    import re
    # Made-up data; joins are planned as for tables too large to broadcast.
    d = _tables(spark, tmp_path / "once", [_order(1, 1, D(2024, 1, 1))], [_line(1, 1, 10, 1, "3.00", "0.05")],
                [_cust(1, "Ann", "Lee")])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = customers.customer_aggregates(sales.facts_of(spark, d))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(re.findall(r"Exchange hashpartitioning\(customer_name#", plan)) == 1


def test_orders_sent_twice_count_once_and_are_shuffled_by_order_once(spark, tmp_path):
    import re
    # Made-up data; joins are planned as for tables too large to broadcast.
    orders = [_order(1, 1, D(2024, 1, 1)), _order(2, 1, D(2024, 1, 2))]
    d = _tables(spark, tmp_path / "copies", orders + orders[:1], [_line(1, 1, 10, 1, "3.00", "0.05"), _line(2, 1)],
                [_cust(1, "Ann", "Lee")])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = sales.facts_of(spark, d)
        plan = facts._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.order_id for r in facts.collect()) == [1, 2]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # One shuffle of orders, one of lines.
    assert len(re.findall(r"Exchange hashpartitioning\(order_id#\d+L, \d+\)", plan)) == 2
