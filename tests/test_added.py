import pytest

from spokewise.plans import reports, stock

from .conftest import compare_with_sql

CASES = [
    ("store_monthly_growth", reports.store_monthly_growth, reports.STORE_MONTHLY_GROWTH_SQL),
    ("stock_cover_days", stock.stock_cover_days, stock.STOCK_COVER_DAYS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, name, fn, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    compare_with_sql(fn(spark, d), sql, d, tol=1e-9)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_cohort_retention_matches_sql(spark, sf_dir, odd_dir, which):
    from spokewise.plans import customers
    d = sf_dir if which == "sf" else odd_dir
    rows = compare_with_sql(customers.customer_cohort_retention(spark, d), customers.CUSTOMER_COHORT_RETENTION_SQL, d)
    assert all(r.retention == 1.0 for r in rows if r.months_since == 0)
