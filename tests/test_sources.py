import datetime as dt
import shutil
from pathlib import Path

from pyspark.sql import functions as F
from spokewise.sources.jdbc import range_predicates
from spokewise.sources.tables import data_version

from .conftest import copied_tables


def test_range_predicates_cover_each_key_once():
    import duckdb
    con = duckdb.connect()
    keys = [None, -5, 0, 1, 2, 7, 100, 101, 250, 999, 1000, 5000]
    con.execute("CREATE TABLE t (k BIGINT)")
    con.executemany("INSERT INTO t VALUES (?)", [(k,) for k in keys])
    for parts in (1, 2, 3, 7, 50):
        preds = range_predicates(0, 1000, parts, "k")
        seen = []
        for p in preds:
            seen += [r[0] for r in con.execute(f"SELECT k FROM t WHERE {p}").fetchall()]
        assert sorted(seen, key=lambda v: (v is None, v or 0)) == sorted(keys, key=lambda v: (v is None, v or 0))


def test_load_fails_on_a_planted_violation_and_keeps_tables(spark, odd_dir, tmp_path):
    import shutil

    import pytest

    from spokewise import schemas
    from spokewise.plans.loading import LoadError, load_store_tables_into
    src = tmp_path / "src"
    src.mkdir()
    for t in schemas.TABLE_NAMES:
        source = Path(odd_dir) / f"{t}.parquet"
        if source.is_dir():
            shutil.copytree(source, src / source.name)
        else:
            shutil.copy(source, src)
    target = str(tmp_path / "tables")
    ok = {r.table_name: (r.rows_read, r.rows_written) for r in
          load_store_tables_into(spark, str(src), target, database="load_test").collect()}
    assert ok["order_items"][0] > ok["order_items"][1]
    before = spark.table("load_test.brands").inputFiles()
    # A made-up brand row reusing an existing key with another name breaks the key rule.
    brands = spark.read.parquet(str(src / "brands.parquet"))
    bad = brands.unionByName(brands.limit(1).withColumn("brand_name", F.lit("Other name")))
    bad.write.parquet(str(tmp_path / "bad_brands"))
    bad_dir = tmp_path / "bad"
    shutil.copytree(src, bad_dir, ignore=shutil.ignore_patterns("brands.parquet"))
    shutil.copytree(tmp_path / "bad_brands", bad_dir / "brands.parquet")
    with pytest.raises(LoadError):
        load_store_tables_into(spark, str(bad_dir), target, database="load_test")
    assert spark.table("load_test.brands").inputFiles() == before


def test_absent_columns_get_defaults_and_nulls_stay(spark):
    from spokewise.sources.tables import cast_to_declared
    items = spark.createDataFrame([(1, 1, 5, 2, "3.00")], "order_id long, item_id int, product_id long, "
                                                         "quantity int, list_price string")
    row = cast_to_declared(items, "order_items").first()
    assert str(row.discount) == "0.00" and str(row.list_price) == "3.00"
    staff = spark.createDataFrame([(1, "a", "b", "e", None, None)], "staff_id long, first_name string, "
                                  "last_name string, email string, phone string, active smallint")
    row = cast_to_declared(staff, "staffs").first()
    assert row.active is None and row.store_id is None
    stocks = spark.createDataFrame([(1, 2)], "store_id long, product_id long")
    assert cast_to_declared(stocks, "stocks").first().quantity == 0


def test_csv_load_decodes_quotes_and_reads_zero_as_null_only_where_asked(spark, tmp_path):
    from spokewise.plans.loading import load_store_tables_into
    # Made-up CSV extracts of the nine tables.
    files = {
        "brands": "brand_id,brand_name\n1,Trek\n",
        "categories": "category_id,category_name\n1,Kids\n",
        "stores": "store_id,store_name,phone,email,street,city,state,zip_code\n1,Main,,,,,NY,01234\n",
        "staffs": "staff_id,first_name,last_name,email,phone,active,store_id,manager_id\n"
                  "1,Ann,Lee,a@x,,1,1,0\n2,Bob,Ray,b@x,,1,1,1\n",
        "products": "product_id,product_name,brand_id,category_id,model_year,list_price\n"
                    '1,"Kid 16"" - X",1,1,2020,10.00\n',
        "stocks": "store_id,product_id,quantity\n1,1,0\n",
        "customers": "customer_id,first_name,last_name,phone,email,street,city,state,zip_code\n"
                     "1,Al,Bo,,,,Town,NY,00501\n",
        "store_orders": "order_id,customer_id,order_status,order_date,required_date,shipped_date,store_id,staff_id\n"
                        "1,1,1,2024-01-01,2024-01-03,0,1,2\n",
        "order_items": "order_id,item_id,product_id,quantity,list_price,discount\n1,1,1,1,10.00,0.10\n",
    }
    src = tmp_path / "csv"
    src.mkdir()
    for t, text in files.items():
        (src / f"{t}.csv").write_text(text)
    out = load_store_tables_into(spark, str(src), str(tmp_path / "tables"), database="csv_load", fmt="csv",
                                 null_tokens={"store_orders": "0"})
    assert {r.table_name: r.rows_written for r in out.collect()}["products"] == 1
    assert spark.table("csv_load.products").first().product_name == 'Kid 16" - X'
    assert spark.table("csv_load.store_orders").first().shipped_date is None
    assert spark.table("csv_load.stocks").first().quantity == 0
    assert spark.table("csv_load.staffs").filter("staff_id = 1").first().manager_id == 0
    assert spark.table("csv_load.stores").first().zip_code == "01234"


def test_data_version_follows_the_files(spark, sf_dir, tmp_path):
    folder = copied_tables(sf_dir, tmp_path / "tables")
    first = data_version(spark, str(folder))
    assert data_version(spark, str(folder)) == first
    spark.read.parquet(f"{sf_dir}/stocks.parquet").limit(5).toPandas().to_parquet(folder / "stocks.parquet")
    assert data_version(spark, str(folder)) != first
