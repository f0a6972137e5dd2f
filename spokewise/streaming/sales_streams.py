"""Structured Streaming jobs over arriving orders and order lines.

Rows may arrive in any order, be re-sent, or arrive late (a line before its
order, or weeks after its order). None of these jobs drops a row for being
late, so none uses a watermark: deduplication and stream-stream join state is
kept for every key seen. That state grows with the number of distinct keys, so
`state_on_disk` has it live on local disk and in checkpoints rather than in
executor memory.

Sinks are exactly-once: the file sink commits each micro-batch in its own
metadata log and the checkpoint records progress, so a restart resumes
without loss or repeats. The checkpoint folder must be on storage every
executor reaches.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..functions.columns import full_name, line_revenue
from ..sources.files import write_version
from ..sources.tables import RetailTables


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = {
    STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # One memory limit for all the stores of an executor, however many partitions it has.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started inside the block keep their state in RocksDB.

    A state store that the session names itself stays, and so does that of an
    existing checkpoint. The session's settings are as before after the block.
    """
    before = spark.conf.getAll
    if STATE_PROVIDER in before:
        yield
        return
    for key, value in STATE_ON_DISK.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in STATE_ON_DISK:
            if key in before:
                spark.conf.set(key, before[key])
            else:
                spark.conf.unset(key)


def table_stream(spark: SparkSession, path: str, table: str, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of one store table's rows from files arriving under ``path``."""
    reader = spark.readStream.format(fmt).schema(schemas.struct_type(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each (order_id, item_id) once, whenever its copies arrive."""
    return lines.dropDuplicates(["order_id", "item_id"])


def line_table_stream(lines: DataFrame) -> DataFrame:
    """Distinct lines with their revenue rounded to cents."""
    cols = [c.name for c in schemas.TABLES["order_items"]]
    return distinct_lines(lines).select(*cols, line_revenue().alias("line_revenue"))


def start_line_ingest(lines: DataFrame, sink_path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Append each distinct order line once to a Parquet line table."""
    w = (line_table_stream(lines).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", sink_path))
    with state_on_disk(lines.sparkSession):
        return w.trigger(**(trigger or {"availableNow": True})).start()


def sales_facts_stream(orders: DataFrame, lines: DataFrame, tables: RetailTables) -> DataFrame:
    """Fact rows from streams of orders and lines joined with reference tables.

    Orders and lines are deduplicated on their keys, then joined on order_id
    by a stream-stream inner join without a time limit: a line whose order
    comes later is held in state and emitted when the order arrives.
    Customers, products, brands, categories, stores and staff are static
    tables in their current state.
    """
    o = orders.dropDuplicates(["order_id"]).select(
        "order_id", "customer_id", "order_status", "order_date", "shipped_date", "store_id", "staff_id")
    li = distinct_lines(lines).withColumnRenamed("order_id", "line_order_id")
    joined = li.join(o, F.col("line_order_id") == F.col("order_id"), "inner").drop("line_order_id")
    customers = tables.distinct_rows("customers", "customer_id", "first_name", "last_name", "city", "state").select(
        "customer_id", full_name("first_name", "last_name").alias("customer_name"), "city", "state")
    stores = tables.dimension("stores", tables.table("stores").select("store_id", "store_name"))
    staffs = tables.dimension("staffs", tables.table("staffs").select(
        "staff_id", full_name("first_name", "last_name").alias("staff_name")))
    from ..plans.sales import product_names
    facts = (joined.join(customers, "customer_id").join(stores, "store_id").join(staffs, "staff_id")
             .join(product_names(tables), "product_id").withColumn("revenue", line_revenue()))
    return facts.select(*schemas.FACT_NAMES)


def start_sales_facts_stream(orders: DataFrame, lines: DataFrame, tables: RetailTables, sink_path: str,
                             checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append fact rows to a Parquet fact table as orders and lines arrive."""
    w = (sales_facts_stream(orders, lines, tables).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", sink_path))
    with state_on_disk(lines.sparkSession):
        return w.trigger(**(trigger or {"availableNow": True})).start()


def daily_store_revenue_stream(lines: DataFrame, tables: RetailTables) -> DataFrame:
    """Revenue and line count per store and order date from arriving lines.

    Lines are deduplicated, joined with the current orders and stores (lines
    of a missing order are left out) and aggregated; a late line updates its
    own day whenever it arrives.
    """
    orders = tables.table("store_orders").select("order_id", "order_date", "store_id")
    stores = tables.dimension("stores", tables.table("stores").select("store_id", "store_name"))
    rows = distinct_lines(lines).join(orders, "order_id").join(stores, "store_id")
    return (rows.groupBy("store_name", "order_date")
            .agg(F.sum(line_revenue()).cast("decimal(38,2)").alias("revenue"),
                 F.count(F.lit(1)).alias("line_count")))


def start_daily_store_revenue(lines: DataFrame, tables: RetailTables, table_path: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Keep the daily store revenue table current.

    Each micro-batch writes the complete (stores x days, so calendar-bounded)
    table as a new version under ``table_path``; readers take the latest.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.coalesce(1), table_path)

    w = (daily_store_revenue_stream(lines, tables).writeStream.outputMode("complete")
         .option("checkpointLocation", checkpoint).foreachBatch(publish))
    with state_on_disk(lines.sparkSession):
        return w.trigger(**(trigger or {"availableNow": True})).start()
