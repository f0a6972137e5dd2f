"""Forecasts: their quality on known days, and that they use earlier sales only."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spokewise.plans import outlook
from spokewise.plans.reports import FACTS_CTE

from .conftest import duck


def ranked_right(rows):
    """Share of pairs of a lapsed and a returning customer in which the lapsed one has the higher chance."""
    lapsed = [r.lapse_probability for r in rows if r.lapsed == 1]
    stayed = [r.lapse_probability for r in rows if r.lapsed == 0]
    return sum((a > b) + (a == b) / 2 for a in lapsed for b in stayed) / (len(lapsed) * len(stayed))


def test_lapse_forecast_ranks_customers_and_covers_the_active_ones(spark, odd_dir):
    rows = outlook.customer_lapse_forecast(spark, odd_dir).collect()
    want = duck(odd_dir).execute(f"""{FACTS_CTE}, v AS (SELECT DISTINCT customer_id, f.order_date FROM f JOIN store_orders USING (order_id)),
        a AS (SELECT unnest([max(order_date) - 365, max(order_date)]) AS as_of FROM v)
        SELECT as_of, customer_id, date_diff('day', last, as_of) FROM (
            SELECT as_of, customer_id, max(order_date) AS last FROM v JOIN a ON order_date <= as_of GROUP BY ALL)
        WHERE date_diff('day', last, as_of) <= 365""").fetchall()
    assert sorted((r.as_of, r.customer_id, r.days_since_order) for r in rows) == sorted(want)
    assert all(0 <= r.lapse_probability <= 1 for r in rows)
    assert ranked_right([r for r in rows if r.lapsed is not None]) > 0.7


def test_later_visits_never_change_an_earlier_chance(spark):
    start = dt.date(2021, 1, 1)
    visits = spark.createDataFrame([(c, start + dt.timedelta(days=(c * 37 + k * (c % 90 + 10)) % 1000)) for c in range(80)
                                    for k in range(c % 7 + 1)], "customer_id long, order_date date").distinct()
    day = dt.date(2022, 9, 1)
    full = {r.customer_id: r.lapse_probability for r in outlook.lapse_probabilities(visits, day).collect()}
    cut = {r.customer_id: r.lapse_probability for r in
           outlook.lapse_probabilities(visits.where(F.col("order_date") <= day), day).collect()}
    assert full == pytest.approx(cut, abs=1e-9) and full
    early = outlook.lapse_probabilities(visits, dt.date(2021, 6, 1)).collect()
    assert early and {r.lapse_probability for r in early} == {None}
    assert outlook.customer_lapse_of(visits.limit(0)).count() == 0


def test_revenue_outlook_beats_the_mean_and_has_every_day(spark, odd_dir):
    rows = outlook.revenue_outlook_by_store_category(spark, odd_dir).collect()
    means = dict((r[:2], r[2:]) for r in duck(odd_dir).execute(f"""{FACTS_CTE}, e AS (SELECT min(order_date) AS a, max(order_date) AS z FROM f)
        SELECT store_name, category_name, coalesce(CAST(sum(revenue) FILTER (WHERE order_date <= z - 30) AS DOUBLE), 0)
               / (date_diff('day', any_value(a), any_value(z)) - 29), any_value(z) FROM f, e GROUP BY ALL""").fetchall())
    end = next(iter(means.values()))[1]
    days = [end + dt.timedelta(days=i) for i in range(-29, 31)]
    assert sorted((r.store_name, r.category_name, r.order_date) for r in rows) == sorted((*p, d) for p in means for d in days)
    known = [r for r in rows if r.type == "actual"]
    assert all((r.type == "actual") == (r.order_date <= end) == (r.actual_revenue is not None) for r in rows)
    assert all(r.predicted_revenue is not None and r.predicted_revenue >= 0 for r in rows)
    off = sum((float(r.actual_revenue) - r.predicted_revenue) ** 2 for r in known)
    assert off < sum((float(r.actual_revenue) - means[r.store_name, r.category_name][0]) ** 2 for r in known)


def test_revenue_outlook_uses_earlier_sales_only(spark):
    rows = [("s", "c", dt.date(2023, 1, 1) + dt.timedelta(days=i), 100 + i % 7) for i in range(0, 90, 2)]
    rows.append(("new", "c", dt.date(2023, 3, 30), 7))
    kind = "store_name string, category_name string, order_date date, revenue int"
    daily = spark.createDataFrame(rows, kind)
    other = daily.withColumn("revenue", F.when(F.col("order_date") > "2023-02-28", 9999).otherwise(F.col("revenue")))
    predicted = [{(r.store_name, r.order_date): r.predicted_revenue for r in outlook.revenue_outlook_of(d).collect()
                  if r.type == "actual"} for d in (daily, other)]
    assert predicted[0] == predicted[1] and len(predicted[0]) == 60
    assert {v for (store, _), v in predicted[0].items() if store == "new"} == {0.0}
    assert outlook.revenue_outlook_of(daily.limit(0)).count() == 0
    assert outlook.revenue_outlook_of(daily.limit(1)).where("predicted_revenue is null").count() == 0


def test_value_forecast_finds_the_best_customers(spark, odd_dir):
    rows = outlook.customer_value_forecast(spark, odd_dir).collect()
    known = [r for r in rows if r.actual_revenue is not None]
    assert all(r.expected_revenue is not None and r.expected_revenue >= 0 for r in rows) and len(known) < len(rows)
    total, actual = sum(r.expected_revenue for r in known), float(sum(r.actual_revenue for r in known))
    assert actual / 2 < total < actual * 2
    before = dict(duck(odd_dir).execute(f"""{FACTS_CTE}, s AS (SELECT max(order_date) - 365 AS day FROM f)
        SELECT customer_id, CAST(sum(revenue) AS DOUBLE) FROM f JOIN (SELECT DISTINCT order_id, customer_id FROM store_orders)
        USING (order_id), s WHERE order_date <= day AND order_date > day - 365 GROUP BY ALL""").fetchall())
    best = lambda value: float(sum(r.actual_revenue for r in sorted(known, key=value, reverse=True)[:-(-len(known) // 5)]))
    assert best(lambda r: r.expected_revenue) >= best(lambda r: before.get(r.customer_id, 0))


def test_value_of_a_young_shop_is_unknown(spark):
    spent = spark.createDataFrame([(1, dt.date(2023, 1, 1), 5), (2, dt.date(2023, 3, 1), 7)], "customer_id long, order_date date, revenue int")
    rows = outlook.customer_value_of(spent.withColumn("revenue", F.col("revenue").cast("decimal(38,2)"))).collect()
    assert {(r.customer_id, r.expected_revenue, r.actual_revenue) for r in rows} == {(1, None, None), (2, None, None)}
    assert outlook.customer_value_of(spent.limit(0)).count() == 0
