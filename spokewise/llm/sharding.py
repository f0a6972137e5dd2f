"""Shards that all hold the same mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source. A row's
fractional rank, (rank + 1/2) / rows of the source, spreads every source
evenly over 0 to 1; sorting all rows by it interleaves the sources in
proportion, and cutting the sorted sequence into equal stretches gives shards
that each match the mixture, with row counts at most one apart.

No task sees a whole source or the whole sequence: ranks and positions are
counted inside buckets whose size is bounded, and shifted by the running total
of the bucket counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import sized, text_or_empty, written

ROWS_PER_BUCKET = 20_000
#: Bytes a document takes in a shard besides its text.
ROW_OVERHEAD_BYTES = 16


def _positions(rows: DataFrame, parts: list[str], bucket: Column, order: list[str], name: str) -> DataFrame:
    """0-based position in (``bucket``, ``order``) order within ``parts``.

    One row per bucket goes through the running total, so its window is
    smaller than the data by the number of rows in a bucket.
    """
    rows = rows.withColumn("_bucket", bucket)
    counts = rows.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = written(counts.select(*parts, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    inside = Window.partitionBy(*parts, "_bucket").orderBy(*order)
    return (rows.withColumn("_inside", F.row_number().over(inside) - 1)
            .join(sized(offsets), [*parts, "_bucket"])
            .withColumn(name, F.col("_offset") + F.col("_inside")).drop("_bucket", "_offset", "_inside"))


def interleaved_shards(rows: DataFrame, shards: int, stratum: str = "source", key: tuple[str, ...] = ("doc_id",),
                       seed: int = 17, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0) to every row.

    ``key`` names the columns that the seeded order is drawn from; rows equal
    in them are ordered by chance, so they should tell apart rows that
    differ. Rows with a null stratum form a stratum of their own, null keys
    are keys like others, and an empty table gives an empty result. Existing
    columns stay unless they are called ``shard`` or ``slot``.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    rows = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"),
        F.concat(F.when(F.col(stratum).isNull(), "-").otherwise("+"), F.coalesce(F.col(stratum).cast("string"),
                                                                               F.lit(""))).alias("_stratum"),
        F.xxhash64(F.lit(seed), *key).alias("_hash"), F.hash(*key).alias("_tie"))
    rows = written(rows)
    sizes = written(rows.groupBy("_stratum").agg(F.count(F.lit(1)).alias("_rows")))
    total = sizes.agg(F.coalesce(F.sum("_rows"), F.lit(0))).first()[0]
    buckets = max(1, -(-total // rows_per_bucket))

    # A seeded order within each stratum, in equal ranges of the hash.
    rows = rows.join(sized(sizes), "_stratum")
    part = F.floor((F.shiftright("_hash", 24) + F.lit(1 << 39)) * F.ceil(F.col("_rows") / rows_per_bucket)
                   / F.lit(float(1 << 40)))
    ranked = _positions(rows, ["_stratum"], part, ["_hash", "_tie"], "_rank")

    # All rows by fractional rank; its bucket is exact in whole numbers.
    fraction = (F.col("_rank") + 0.5) / F.col("_rows")
    ranked = written(ranked.withColumn("_fraction", fraction))
    stretch = F.least(F.floor(F.col("_fraction") * buckets), F.lit(buckets - 1))
    placed = _positions(ranked, [], stretch, ["_fraction", "_stratum", "_rank"], "_position")

    # The first (total % shards) shards hold one row more.
    small, more = divmod(total, shards)
    edge = more * (small + 1)
    position = F.col("_position")
    shard = F.when(position < edge, F.floor(position / (small + 1))).otherwise(
        F.lit(more) + F.floor((position - edge) / max(1, small)))
    start = shard * small + F.least(shard, F.lit(more))
    return placed.select("_row.*", shard.cast("int").alias("shard"), (position - start).cast("long").alias("slot"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt into 40 shards of equal row counts and equal mixture of sources."""
    text = text_or_empty()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "source", (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = interleaved_shards(docs, 40, key=("doc_id", "text_crc32", "size"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")
