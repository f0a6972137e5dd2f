"""Streaming jobs over small made-up arrivals: late lines, re-sent copies, restarts."""

import datetime as dt
from decimal import Decimal

from spokewise import schemas
from spokewise.sources.tables import RetailTables
from spokewise.streaming import sales_streams as ss


def _append(spark, rows, table, folder):
    spark.createDataFrame(rows, schemas.table_ddl(table)).write.mode("append").parquet(folder)


def _line(order, item, qty=1, price="2.00", disc="0.10"):
    return (order, item, 10, qty, Decimal(price), Decimal(disc))


def _order(order, day):
    return (order, 1, 4, day, day, day, 1, 1)


def _dims(spark, root):
    rows = {"brands": [(1, "B")], "categories": [(1, "C")],
            "stores": [(1, "S1", None, None, None, None, None, None)],
            "staffs": [(1, "Ann", "Lee", "a@x", None, 1, 1, 0)],
            "products": [(10, "P", 1, 1, 2020, Decimal("2.00"))], "stocks": [(1, 10, 1)],
            "customers": [(1, "Al", "Bo", None, None, None, "Town", "NY", None)],
            "store_orders": [_order(1, dt.date(2024, 1, 1)), _order(2, dt.date(2024, 1, 2))]}
    for t, r in rows.items():
        spark.createDataFrame(r, schemas.table_ddl(t)).write.parquet(f"{root}/{t}.parquet")
    return RetailTables(spark, str(root))


def _state_is_on_disk(query):
    """Whether a finished query kept all its state in RocksDB rather than in memory."""
    states = [s for p in query.recentProgress for s in p["stateOperators"]]
    return bool(states) and all(any(k.startswith("rocksdb") for k in s["customMetrics"]) for s in states)


def test_line_ingest_survives_restarts_and_copies(spark, tmp_path):
    src, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _append(spark, [_line(1, 1), _line(1, 2)], "order_items", src)
    ss.start_line_ingest(ss.table_stream(spark, src, "order_items"), sink, ckpt).awaitTermination()
    # A re-sent copy and a late line of an old order arrive after a restart.
    _append(spark, [_line(1, 1), _line(1, 3, qty=3)], "order_items", src)
    ss.start_line_ingest(ss.table_stream(spark, src, "order_items"), sink, ckpt).awaitTermination()
    ss.start_line_ingest(ss.table_stream(spark, src, "order_items"), sink, ckpt).awaitTermination()
    got = sorted((r.order_id, r.item_id, str(r.line_revenue)) for r in spark.read.parquet(sink).collect())
    assert got == [(1, 1, "1.80"), (1, 2, "1.80"), (1, 3, "5.40")]


def test_fact_stream_matches_lines_with_orders_that_come_later(spark, tmp_path):
    tables = _dims(spark, tmp_path / "dims")
    o_in, l_in = str(tmp_path / "orders"), str(tmp_path / "lines")
    sink, ckpt = str(tmp_path / "facts"), str(tmp_path / "ckpt")
    _append(spark, [_line(2, 1)], "order_items", l_in)
    _append(spark, [_order(1, dt.date(2024, 1, 1))], "store_orders", o_in)
    run = lambda: ss.start_sales_facts_stream(ss.table_stream(spark, o_in, "store_orders"),
                                              ss.table_stream(spark, l_in, "order_items"),
                                              tables, sink, ckpt).awaitTermination()
    run()
    assert spark.read.parquet(sink).count() == 0
    # Order 2 arrives after its line; order 1 is re-sent with a line of its own.
    _append(spark, [_order(2, dt.date(2024, 1, 2)), _order(1, dt.date(2024, 1, 1))], "store_orders", o_in)
    _append(spark, [_line(1, 1)], "order_items", l_in)
    run()
    rows = spark.read.parquet(sink).collect()
    assert sorted((r.order_id, r.item_id) for r in rows) == [(1, 1), (2, 1)]
    assert {r.customer_name for r in rows} == {"Al Bo"} and {str(r.revenue) for r in rows} == {"1.80"}


def test_daily_store_revenue_keeps_its_state_on_disk(spark, tmp_path):
    tables = _dims(spark, tmp_path / "dims")
    l_in, out, ckpt = str(tmp_path / "lines"), str(tmp_path / "daily"), str(tmp_path / "ckpt")
    _append(spark, [_line(1, 1)], "order_items", l_in)
    settings = dict(spark.conf.getAll)
    q = ss.start_daily_store_revenue(ss.table_stream(spark, l_in, "order_items"), tables, out, ckpt)
    q.awaitTermination()
    assert _state_is_on_disk(q) and dict(spark.conf.getAll) == settings


def test_fact_stream_keeps_its_state_on_disk(spark, tmp_path):
    tables = _dims(spark, tmp_path / "dims")
    o_in, l_in = str(tmp_path / "orders"), str(tmp_path / "lines")
    _append(spark, [_line(1, 1)], "order_items", l_in)
    _append(spark, [_order(1, dt.date(2024, 1, 1))], "store_orders", o_in)
    q = ss.start_sales_facts_stream(ss.table_stream(spark, o_in, "store_orders"), ss.table_stream(spark, l_in, "order_items"),
                                    tables, str(tmp_path / "facts"), str(tmp_path / "ckpt"))
    q.awaitTermination()
    assert _state_is_on_disk(q)


def test_line_ingest_keeps_its_state_on_disk(spark, tmp_path):
    l_in = str(tmp_path / "lines")
    _append(spark, [_line(1, 1)], "order_items", l_in)
    q = ss.start_line_ingest(ss.table_stream(spark, l_in, "order_items"), str(tmp_path / "sink"), str(tmp_path / "ckpt"))
    q.awaitTermination()
    assert _state_is_on_disk(q)
