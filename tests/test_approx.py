from spokewise.plans import portfolio, reports, revenue
from spokewise.plans.sales import facts_of


def _rank_ok(values, picked):
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == picked]
    return bool(ranks) and any(abs(r - n / 2) <= 0.01 * n + 1 for r in ranks)


def test_approx_orders_by_store_within_five_percent(spark, odd_dir):
    exact = {r.store_name: r for r in reports.sales_by_store(spark, odd_dir).collect()}
    approx = {r.store_name: r for r in reports.approx_orders_by_store(spark, odd_dir).collect()}
    assert set(exact) == set(approx)
    for k, e in exact.items():
        assert approx[k].revenue == e.revenue
        assert abs(approx[k].total_orders - e.total_orders) <= 0.05 * e.total_orders


def test_approx_median_rank_bound(spark, odd_dir):
    values = [float(r.total_revenue) for r in portfolio.product_features(spark, odd_dir).collect()]
    got = portfolio.approx_product_revenue_median(spark, odd_dir).first().median_revenue
    assert _rank_ok(values, got)


def test_approx_typical_line(spark, odd_dir):
    facts = facts_of(spark, odd_dir).collect()
    approx = revenue.approx_typical_order_line(spark, odd_dir).first()
    exact = revenue.typical_order_line(spark, odd_dir).first()
    for c in ("quantity", "discount", "list_price"):
        assert _rank_ok([float(getattr(r, c)) for r in facts], getattr(approx, c))
    for c in ("store_name", "category_name", "state", "order_status"):
        assert getattr(approx, c) == getattr(exact, c)
