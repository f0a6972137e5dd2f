"""Orders and order lines stored so that joining them moves no lines.

Every report reads order lines with their order. From raw tables that takes
two shuffles of the largest table: one drops re-sent copies, one brings lines
to their order. `store_for_joining` does both once. What it writes is distinct
and bucketed by order_id, and joins on order_id read the buckets side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .files import new_version_path
from .tables import RetailTables

STORED = ("store_orders", "order_items")


class StoredTables(RetailTables):
    """The store tables of a folder, orders and lines being read from catalog tables of ``database``.

    It goes wherever a `RetailTables` does, as into `sales_facts`.
    """

    def __init__(self, spark: SparkSession, data_dir: str, database: str, **options):
        super().__init__(spark, data_dir, **options)
        self.database = database

    def raw(self, table: str) -> DataFrame:
        return self.spark.table(f"`{self.database}`.`{table}`") if table in STORED else super().raw(table)

    def table(self, table: str) -> DataFrame:
        return self.raw(table) if table in STORED else super().table(table)

    def without_copies(self, table: str, df: DataFrame) -> DataFrame:
        return df if table in STORED else super().without_copies(table, df)


def store_for_joining(tables: RetailTables, folder: str, database: str = "joined", buckets: int | None = None) -> StoredTables:
    """Write distinct orders and lines, bucketed by order_id, and point ``database`` at them.

    ``buckets`` should be no fewer than ``spark.sql.shuffle.partitions``, its
    default, as Spark shuffles anew rather than join with fewer tasks. A bucket
    should fit a task: about a gigabyte of lines at most. Both tables are
    written before either name changes; earlier files stay.
    """
    spark = tables.spark
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{folder.rstrip('/')}/_catalog'")
    paths = {}
    for t in STORED:
        # A bucketed table needs a name to be written; the final one follows once all is there.
        paths[t] = new_version_path(f"{folder.rstrip('/')}/{t}")
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{t}_new`")
        (tables.table(t).repartition(buckets, "order_id").write.bucketBy(buckets, "order_id").sortBy("order_id")
         .option("path", paths[t]).saveAsTable(f"`{database}`.`{t}_new`"))
    for t in STORED:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{t}`")
        spark.sql(f"ALTER TABLE `{database}`.`{t}_new` RENAME TO `{database}`.`{t}`")
    return StoredTables(spark, tables.data_dir, database, fmt=tables.fmt, max_broadcast_rows=tables.max_broadcast_rows,
                        once_tables=tables.once_tables)
