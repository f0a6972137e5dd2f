"""Ranks and positions that scale past one task.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one
partition. The operators here instead cut the ordering into ordered buckets
(a coarsening of the sort key that equal keys always share), number rows
inside each bucket in parallel, and add each bucket's offset taken from the
running total of the small bucket-count table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_globals(df: DataFrame, *aggs: Column) -> DataFrame:
    """Attach table-wide scalars (a one-row aggregate of ``df``) to every row."""
    return df.crossJoin(F.broadcast(df.agg(*aggs)))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder now and read it from there.

    For an intermediate table that later steps read more than once (a
    table-wide aggregate, then the rows again): its inputs are computed
    once, and the written copy, a Parquet table in the shared checkpoint
    folder, survives the loss of an executor.
    """
    from ..session import new_work_dir
    path = new_work_dir(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def chronological_positions(df: DataFrame, date: str = "order_date", order_id: str = "order_id",
                            item_id: str = "item_id", ids_per_bucket_bits: int = 16,
                            name: str = "position", total: str | None = None) -> DataFrame:
    """0-based rank by (date, order_id, item_id) over the whole table.

    Rows are numbered inside blocks of a day, (date, order_id >> bits), which
    hold the lines of at most 2**bits orders however hot the day is. To that
    come the rows of the day's earlier blocks, summed up for each day by
    itself, and those of earlier days, the only total over the whole table: it
    has one row per calendar day. With ``total``, the table's row count is
    added under that name.
    """
    # Structs, so that rows without a date or an order id join too.
    b = df.withColumn("_day", F.struct(date)).withColumn(
        "_block", F.struct(F.shiftright(F.col(order_id), ids_per_bucket_bits).alias("s")))
    counts = b.groupBy("_day", "_block").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    days = counts.groupBy("_day").agg(F.sum("_rows").alias("_rows")).select(
        "_day", F.coalesce(F.sum("_rows").over(before.orderBy("_day")), F.lit(0)).alias("_earlier_days"),
        *([F.sum("_rows").over(Window.partitionBy()).alias(total)] if total else []))
    blocks = counts.select("_day", "_block", F.coalesce(
        F.sum("_rows").over(before.partitionBy("_day").orderBy("_block")), F.lit(0)).alias("_earlier_blocks"))
    inside = F.row_number().over(Window.partitionBy("_day", "_block").orderBy(order_id, item_id))
    return (b.join(blocks.join(F.broadcast(days), "_day"), ["_day", "_block"])
            .withColumn(name, (F.col("_earlier_days") + F.col("_earlier_blocks") + inside - 1).cast("bigint"))
            .drop("_day", "_block", "_earlier_days", "_earlier_blocks"))


def seeded_hash(seed: int, *cols) -> Column:
    """A 64-bit pseudo-random key from a seed and key columns (partition independent)."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def percentile_rank(df: DataFrame, value: str, name: str, partition_by=()) -> DataFrame:
    """Average-tie percentile rank: (rows below + (rows equal + 1) / 2) / rows.

    1, 2, 2, 5 give 0.25, 0.625, 0.625, 1. NULL values get a NULL rank and do
    not count. Window functions over ``partition_by``: meant for bounded
    tables (one row per product group, say), as each partition is ranked in
    one task.
    """
    parts = list(partition_by)
    v = F.col(value)
    present = v.isNotNull()
    ordered = Window.partitionBy(*parts, present).orderBy(v)
    ties = Window.partitionBy(*parts, v)
    total = Window.partitionBy(*parts)
    n = F.count(v).over(total)
    r = (F.rank().over(ordered) - 1 + (F.count(F.lit(1)).over(ties) + 1) / 2.0) / n
    return df.withColumn(name, F.when(present, r))
