"""Reading the nine store tables.

`RetailTables` binds a SparkSession to a folder holding one Parquet data set
per table (``<dir>/<table>.parquet``). It hands out each table two ways:

* ``raw(name)``: every row as stored, with the declared column types; the
  data-quality jobs count copies, so they read this.
* ``table(name)``: distinct rows. Re-sent copies of a row are identical in
  every column, so deduplicating on the primary key gives the distinct rows
  with one shuffle on the key instead of a shuffle on all columns. The
  shuffle is hashed on the whole key, so even an order with a huge number of
  lines is spread over tasks; the joins that follow plan their own shuffles,
  which adaptive execution may split when one key is hot.

Dimension tables are broadcast only after their row count has been checked
against ``MAX_BROADCAST_ROWS`` (a count read from the file footers, once per
table); beyond the bound joins fall back to shuffle joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas


def cast_to_declared(df: DataFrame, table: str) -> DataFrame:
    """Project a table onto its declared columns and types, in file order.

    Columns absent from the input get their declared default (``active`` 1,
    stock ``quantity`` 0, ``discount`` 0.00) or NULL; explicit NULLs stay.
    """
    present = set(df.columns)
    cols = []
    defaults = schemas.DEFAULTS.get(table, {})
    for c in schemas.TABLES[table]:
        if c.name in present:
            cols.append(F.col(c.name).cast(c.type).alias(c.name))
        elif c.name in defaults:
            cols.append(F.expr(defaults[c.name]).alias(c.name))
        else:
            cols.append(F.lit(None).cast(c.type).alias(c.name))
    return df.select(*cols)


class RetailTables:
    """The nine store tables of one data set folder."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet",
                 max_broadcast_rows: int = schemas.MAX_BROADCAST_ROWS,
                 once_tables=schemas.ONCE_TABLES):
        self.spark = spark
        self.once_tables = tuple(once_tables)
        self.data_dir = data_dir.rstrip("/")
        self.fmt = fmt
        self.max_broadcast_rows = max_broadcast_rows
        self._dimension_rows: dict[str, int] = {}

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.{self.fmt}"

    def raw(self, table: str) -> DataFrame:
        df = self.spark.read.format(self.fmt).load(self.path(table))
        return cast_to_declared(df, table)

    def table(self, table: str) -> DataFrame:
        """Distinct rows of a table (re-sent copies once).

        Tables in ``once_tables`` are known to hold each row once and are read
        as they are.
        """
        df = self.raw(table)
        if table in self.once_tables:
            return df
        return df.dropDuplicates(list(schemas.PRIMARY_KEYS[table]))

    def without_copies(self, table: str, df: DataFrame) -> DataFrame:
        """``df``, which holds rows of a table with columns joined to them, less its re-sent copies.

        Rows are dealt out by the first column of the table's key, so that a
        join on it that follows needs no shuffle of its own.
        """
        if table in self.once_tables:
            return df
        key = list(schemas.PRIMARY_KEYS[table])
        return df.repartition(key[0]).dropDuplicates(key)

    def distinct_rows(self, table: str, *cols) -> DataFrame:
        """Distinct rows of the named columns of a table.

        For a join that needs a few columns of a wide table: only those
        columns are shuffled, and the dedup stays a hash aggregation even for
        text columns.
        """
        df = self.raw(table).select(*cols)
        return df if table in self.once_tables else df.distinct()

    # -- bounded broadcast of dimension tables ---------------------------
    def dimension_rows(self, table: str) -> int:
        """Row count of a dimension table, counted once on first use."""
        if table not in self._dimension_rows:
            self._dimension_rows[table] = self.raw(table).count()
        return self._dimension_rows[table]

    def dimension(self, table: str, df: DataFrame | None = None) -> DataFrame:
        """A dimension table (distinct rows), broadcast when its size allows."""
        df = self.table(table) if df is None else df
        if table in schemas.DIMENSION_TABLES and self.dimension_rows(table) <= self.max_broadcast_rows:
            return F.broadcast(df)
        return df

    def small(self, table: str, df: DataFrame) -> DataFrame:
        """Broadcast ``df``, derived from a dimension table, when that table is small."""
        return self.dimension(table, df)


def data_version(spark: SparkSession, data_dir: str) -> int:
    """A number that changes with the name, size or time of any file of the store tables.

    Only the file listing is read, not what the files hold.
    """
    paths = [f"{data_dir.rstrip('/')}/{t}.parquet" for t in schemas.TABLE_NAMES]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return files.agg(F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()[0]


_CACHE: dict[tuple[int, str], RetailTables] = {}


def retail_tables(spark: SparkSession, data_dir: str) -> RetailTables:
    """Shared `RetailTables` per session and folder, so size checks run once."""
    key = (id(spark), data_dir.rstrip("/"))
    if key not in _CACHE:
        _CACHE[key] = RetailTables(spark, data_dir)
    return _CACHE[key]
