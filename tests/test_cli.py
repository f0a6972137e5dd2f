from spokewise.__main__ import resolve
from spokewise.plans import reports


def test_resolve_names_a_plan_function():
    assert resolve("reports.sales_by_store") is reports.sales_by_store
