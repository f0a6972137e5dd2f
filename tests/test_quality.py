import pytest
from pyspark.sql import functions as F

from spokewise import schemas
from spokewise.plans import quality, staff, stock

from .conftest import compare_with_sql

CASES = [
    ("key_violations", quality.key_violations, quality.KEY_VIOLATIONS_SQL),
    ("column_violations", quality.column_violations, quality.COLUMN_VIOLATIONS_SQL),
    ("orphan_keys", quality.orphan_keys, quality.ORPHAN_KEYS_SQL),
    ("staff_reporting_levels", staff.staff_reporting_levels, staff.STAFF_REPORTING_LEVELS_SQL),
    ("stock_on_hand", stock.stock_on_hand, stock.STOCK_ON_HAND_SQL),
    ("reorder_candidates_stock", stock.reorder_candidates_stock, stock.REORDER_CANDIDATES_STOCK_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, name, fn, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    compare_with_sql(fn(spark, d), sql, d)


def test_manager_zero_is_an_orphan(spark, sf_dir):
    rows = quality.orphan_keys(spark, sf_dir).filter("child_column = 'manager_id'").collect()
    assert [(r.missing_key, r.child_rows) for r in rows] == [(0, 1)]


def test_key_violations_on_planted_rows(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d"), (3, "e")],
                               "brand_id long, brand_name string")
    got = {(r.key_value, r.occurrences, r.distinct_rows) for r in quality.key_violations_of(df, "brands", ["brand_id"]).collect()}
    assert got == {("1", 2, 1), ("2", 2, 2), ("null", 1, 1)}


def test_column_violations_count_code_points(spark):
    # An accented name of 50 code points (more bytes) passes the 50 limit; 51 fails.
    rows = [(1, "é" * 50, "x", "e@x", None, 1, 1, None), (2, "é" * 51, None, "e@x", None, 1, 1, None)]
    df = spark.createDataFrame(rows, schemas.table_ddl("staffs"))
    got = {(r.column_name, r.rule): r.violations for r in quality.column_violations_of(df, "staffs").collect()}
    assert got[("first_name", "max_length")] == 1
    assert got[("last_name", "not_null")] == 1
    assert got[("phone", "max_length")] == 0


def test_table_profile_types_and_counts(spark, odd_dir):
    rows = quality.table_profile(spark, odd_dir).collect()
    assert len(rows) == sum(len(schemas.TABLES[t]) for t in schemas.TABLE_NAMES)
    by = {(r.table_name, r.column_name): r for r in rows}
    for t in schemas.TABLE_NAMES:
        for i, c in enumerate(schemas.TABLES[t]):
            r = by[(t, c.name)]
            assert r.position == i + 1 and r.data_type == c.type
    items = spark.read.parquet(f"{odd_dir}/order_items.parquet")
    assert by[("order_items", "order_id")].row_count == items.count()
    cust = spark.read.parquet(f"{odd_dir}/customers.parquet")
    assert by[("customers", "phone")].non_null == cust.filter(F.col("phone").isNotNull()).count()


def test_staff_levels_laws_and_cycle(spark):
    df = spark.createDataFrame([(1, 0), (2, 1), (3, 2), (4, 2), (5, None), (6, 99)], "staff_id long, manager_id long")
    got = {r.staff_id: (r.level, r.top_manager_id, r.reports) for r in staff.reporting_levels_of(df).collect()}
    assert got == {1: (0, 1, 3), 2: (1, 1, 2), 3: (2, 1, 0), 4: (2, 1, 0), 5: (0, 5, 0), 6: (0, 6, 0)}
    cyc = spark.createDataFrame([(1, 2), (2, 1), (3, 1)], "staff_id long, manager_id long")
    with pytest.raises(Exception):
        staff.reporting_levels_of(cyc).collect()
    chain = spark.createDataFrame([(i, i - 1) for i in range(1, 151)], "staff_id long, manager_id long")
    assert {r.staff_id: r.level for r in staff.reporting_levels_of(chain).collect()} == {i: i - 1 for i in range(1, 151)}


def test_stores_without_record_ignores_unknown_stores(spark, tmp_path):
    # Made-up tables: one product stocked in store 1 and in a store 9 that is not in the stores table.
    from decimal import Decimal
    from spokewise import schemas
    from spokewise.sources.tables import RetailTables
    rows = {"brands": [(1, "B")], "categories": [(1, "C")], "stores": [(1, "S1", None, None, None, None, None, None),
                                                                     (2, "S2", None, None, None, None, None, None)],
            "products": [(10, "P", 1, 1, 2020, Decimal("5.00"))], "stocks": [(1, 10, 0), (9, 10, 3)]}
    for t, r in rows.items():
        spark.createDataFrame(r, schemas.table_ddl(t)).write.parquet(f"{tmp_path}/{t}.parquet")
    got = stock.group_stock(RetailTables(spark, str(tmp_path))).first()
    assert (got.units_on_hand, got.stores_out_of_stock, got.stores_without_record) == (3, 1, 1)
