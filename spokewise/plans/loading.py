"""Loading and maintaining the store tables: full refresh with validation,
the validated fact export, purging old orders and merging order batches.

Every job writes new versions (see `spokewise.sources.files`) and never
deletes a folder it was given; "replacing" a table means pointing readers at
the newer version.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators.ranking import materialize
from ..session import new_work_dir
from ..sources.files import latest_version, read_csv_table, read_sales_csv, write_csv, write_version
from ..sources.tables import RetailTables, cast_to_declared
from .quality import column_violations_of, key_violations_of, orphans_of
from .sales import require_valid, sales_facts

log = logging.getLogger(__name__)


class LoadError(RuntimeError):
    """A load check failed; no catalog table was replaced."""


def read_raw_tables(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                    null_tokens: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """The nine tables as stored, with declared types; CSV binds by position.

    ``null_tokens`` maps a table to a text read as NULL in all its columns.
    """
    out = {}
    for t in schemas.TABLE_NAMES:
        path = f"{source_dir.rstrip('/')}/{t}.{fmt}"
        if fmt == "csv":
            df = read_csv_table(spark, path, schemas.table_ddl(t), (null_tokens or {}).get(t), fail_fast=True)
        else:
            df = spark.read.format(fmt).load(path)
        out[t] = cast_to_declared(df, t)
    return out


def load_problems(distinct: dict[str, DataFrame], allowed_orphans=(("staffs", "manager_id", 0),)) -> DataFrame:
    """All load-blocking problems of the distinct rows, as (check, table_name, detail, rows).

    Keys must be present and unique, NOT NULL columns filled, strings within
    their length, and every non-null foreign key must find its parent; orphans
    listed in ``allowed_orphans`` are reported, not blocking.
    """
    parts = []
    for t, df in distinct.items():
        kv = key_violations_of(df, t, schemas.PRIMARY_KEYS[t])
        parts.append(kv.select(F.lit("key").alias("check"), "table_name", F.col("key_value").alias("detail"),
                               F.col("occurrences").alias("rows")))
        cv = column_violations_of(df, t).filter(F.col("violations") > 0)
        parts.append(cv.select(F.lit("column").alias("check"), "table_name",
                               F.concat_ws(" ", "column_name", "rule").alias("detail"),
                               F.col("violations").alias("rows")))
    for ref in schemas.REFERENCES:
        parents = distinct[ref.parent_table].select(ref.parent_column).distinct()
        o = orphans_of(distinct[ref.child_table], ref.child_column, parents, ref.parent_column, ref.child_table)
        allowed = [v for (tab, col, v) in allowed_orphans if tab == ref.child_table and col == ref.child_column]
        blocking = ~F.col("missing_key").isin(allowed) if allowed else F.lit(True)
        parts.append(o.select(F.when(blocking, "orphan").otherwise("reported orphan").alias("check"),
                              F.col("child_table").alias("table_name"),
                              F.concat_ws("=", F.lit(ref.child_column), F.col("missing_key").cast("string"))
                              .alias("detail"), F.col("child_rows").alias("rows")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def load_store_tables_into(spark: SparkSession, source_dir: str, target_dir: str, database: str = "store",
                           fmt: str = "parquet", null_tokens: dict[str, str] | None = None,
                           max_reported: int = 50) -> DataFrame:
    """Rerunnable full refresh of the nine tables.

    Reads the raw tables with declared types and writes each table's distinct
    rows once, as a new version under ``target_dir/<table>``. Every check then
    runs on the written copies; only if none blocks is each catalog table
    ``database.<table>`` pointed at its new version, so a failed load leaves
    the current tables as they were. Returns table_name, rows_read,
    rows_written.
    """
    raw = read_raw_tables(spark, source_dir, fmt, null_tokens)
    staged = {t: write_version(df.distinct(), f"{target_dir.rstrip('/')}/{t}", "parquet") for t, df in raw.items()}
    written = {t: spark.read.parquet(path) for t, path in staged.items()}
    problems = materialize(load_problems(written))
    harmless = F.col("check") == "reported orphan"
    # The limit shortens the messages only: blocking problems are told apart before it.
    blocking = problems.where(~harmless).limit(max_reported).collect()
    for p in problems.where(harmless).limit(max_reported).collect():
        log.warning("orphan reference kept: %s %s (%s rows)", p["table_name"], p["detail"], p["rows"])
    if blocking:
        raise LoadError("load checks failed; no table replaced: " +
                        "; ".join(f"{p['check']} {p['table_name']} {p['detail']} x{p['rows']}" for p in blocking))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{target_dir.rstrip('/')}/_catalog'")
    for t in schemas.TABLE_NAMES:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{t}`")
        spark.catalog.createTable(f"{database}.{t}", path=staged[t], source="parquet")
    counts = [raw[t].agg(F.count(F.lit(1)).alias("rows_read"))
              .crossJoin(spark.table(f"`{database}`.`{t}`").agg(F.count(F.lit(1)).alias("rows_written")))
              .select(F.lit(t).alias("table_name"), "rows_read", "rows_written")
              for t in schemas.TABLE_NAMES]
    return reduce(lambda a, b: a.unionByName(b), counts)


def load_store_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of the nine tables into a fresh folder of the shared work area."""
    return load_store_tables_into(spark, data_dir, new_work_dir(spark, "store_tables"))


# --- fact export ------------------------------------------------------------------

def export_sales(sales: DataFrame, path: str) -> str:
    """Validate the fact rows, then write them as CSV; returns the version written.

    A failed check raises before anything is written. The rows are persisted
    between the check and the write, so they are computed once.
    """
    sales = sales.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        require_valid(sales)
        return write_csv(sales, path)
    finally:
        sales.unpersist()


def extract_sales_export_to(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Export the fact rows under ``path``; returns the rows as written."""
    version = export_sales(sales_facts(RetailTables(spark, data_dir)), path)
    return read_sales_csv(spark, version)


def extract_sales_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_sales_export_to(spark, data_dir, new_work_dir(spark, "sales_export"))


def read_latest_sales_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the newest complete export under ``path``."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete export under {path}")
    return read_sales_csv(spark, version)


# --- purge ------------------------------------------------------------------------

def purge_orders_before_into(tables: RetailTables, target_dir: str, cutoff: str = "2022-01-01") -> DataFrame:
    """Delete orders placed before ``cutoff`` with all their lines.

    Writes the kept orders and kept lines (distinct rows) as new versions under
    ``target_dir``; lines whose order_id matches no order are kept. Returns the
    kept lines as written.
    """
    spark = tables.spark
    orders = tables.table("store_orders")
    old = F.col("order_date") < F.lit(cutoff).cast("date")
    kept_orders = orders.filter(~old | F.col("order_date").isNull())
    deleted = orders.filter(old).select("order_id")
    kept_lines = tables.table("order_items").join(deleted, "order_id", "left_anti")
    write_version(kept_orders, f"{target_dir.rstrip('/')}/store_orders")
    lines_version = write_version(kept_lines, f"{target_dir.rstrip('/')}/order_items")
    return spark.read.parquet(lines_version).select(*[c.name for c in schemas.TABLES["order_items"]])


def purge_orders_before(spark: SparkSession, data_dir: str, cutoff: str = "2022-01-01") -> DataFrame:
    return purge_orders_before_into(RetailTables(spark, data_dir), new_work_dir(spark, "purge"), cutoff)


PURGE_ORDERS_BEFORE_SQL = """
SELECT i.* FROM (SELECT DISTINCT * FROM order_items) i
WHERE i.order_id NOT IN (SELECT order_id FROM store_orders WHERE order_date < DATE '2022-01-01')
"""


# --- merging order batches ----------------------------------------------------------

MERGE_TABLES = {"store_orders": ("order_id",), "order_items": ("order_id", "item_id")}


def current_table(spark: SparkSession, state_dir: str, table: str) -> DataFrame | None:
    version = latest_version(spark, f"{state_dir.rstrip('/')}/{table}")
    return None if version is None else spark.read.parquet(version)


def merge_batch(spark: SparkSession, state_dir: str, table: str, batch: DataFrame) -> str:
    """Upsert a batch into a table kept under ``state_dir`` by its key.

    New keys are inserted and existing keys take the batch's values (copies
    within a batch collapse to one row). The merged table is written as a new
    version and becomes current only once complete, so a merge stopped midway
    leaves the previous version current, and merging the same batch again
    gives the same table. Each merge rewrites the table; a table format with
    MERGE support would rewrite only the touched files.
    """
    key = list(MERGE_TABLES[table])
    incoming = cast_to_declared(batch, table).dropDuplicates(key)
    current = current_table(spark, state_dir, table)
    merged = incoming if current is None else \
        incoming.unionByName(current.join(incoming.select(*key), key, "left_anti"))
    return write_version(merged.repartition(*key), f"{state_dir.rstrip('/')}/{table}")


def merged_row_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Rows of each merged table's current version."""
    parts = []
    for t in MERGE_TABLES:
        df = current_table(spark, state_dir, t)
        if df is not None:
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"),
                                                                            "row_count"))
    return reduce(lambda a, b: a.unionByName(b), parts)


INCREMENTAL_ORDER_MERGE_SQL = """
SELECT 'store_orders' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT * FROM store_orders)
UNION ALL
SELECT 'order_items' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT * FROM order_items)
"""

LOAD_STORE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_written" for t in schemas.TABLE_NAMES)
