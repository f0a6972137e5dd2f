"""Helpers shared by the text operators."""

from __future__ import annotations

import sys
from collections.abc import Callable
from contextvars import ContextVar

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir

#: A table is broadcast only when it was counted and has at most this many
#: rows. The tables so joined hold a few numbers or one hash a row, so the
#: bound is some tens of megabytes.
BROADCAST_ROWS = 400_000

#: White space that separates words, as the body of a character class.
SPACE = r"\x20\x09-\x0D"

#: Folders that `written` made since the innermost `settled` began.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ships_with_tasks(module_name: str) -> None:
    """Send a module's functions with the tasks that call them.

    Executors then need no copy of this package on their Python path.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


ships_with_tasks(__name__)


def written(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later steps start from files that all executors share, so a lost executor
    costs no recomputation of what came before. The shuffle files behind the
    write are of no further use and are removed when it ends.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "text")
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        writer = df.write
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    if _made.get() is not None:
        _made.get().append(path)
    return spark.read.schema(df.schema).parquet(path)


def settled(spark: SparkSession, make: Callable[[], DataFrame]) -> DataFrame:
    """Write what ``make`` returns, then remove the tables that it wrote on the way.

    Only folders that `written` made during this call are removed, and only
    once the result no longer needs them. After a failure they all stay.
    """
    outer = _made.set([])
    try:
        result = written(make())
        *steps, kept = _made.get()
    finally:
        _made.reset(outer)
    if _made.get() is not None:
        _made.get().append(kept)
    for step in steps:
        path = spark._jvm.org.apache.hadoop.fs.Path(step)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return result


def sized(table: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a written table for broadcast if its row count allows it.

    A larger one is returned as it is: the join then shuffles, and adaptive
    execution splits the partitions of hot keys.
    """
    return F.broadcast(table) if table.count() <= max_rows else table


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def row_key(id_col: str = "doc_id", text_col: str = "text") -> list[Column]:
    """Two columns ``_id``, ``_hash`` that name a row by id and content.

    Neither is ever null, so rows without an id or text join too; rows that
    agree in both columns are copies of one row. A null text counts as empty.
    """
    return [F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("_id"),
            F.xxhash64(F.col(id_col), text_or_empty(text_col)).alias("_hash")]


def rows_by_key(docs: DataFrame, keys: DataFrame, how: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` whose `row_key` is in the written table ``keys``, or is not.

    ``how`` is ``left_semi`` or ``left_anti``. All columns stay as they are.
    """
    key_id, key_hash = row_key(id_col, text_col)
    keys = keys.select(F.col("_id").alias("_key_of_row_id"), F.col("_hash").alias("_key_of_row_hash"))
    return docs.join(sized(keys), (key_id == F.col("_key_of_row_id")) & (key_hash == F.col("_key_of_row_hash")), how)
