"""Customers as they were: a history kept from successive extracts of the customer table.

`take_in_extract` brings the history under a folder up to date with one
extract. Extracts may come in any order and more than once. A row of the
history is a run of extracts in which nothing about the customer changed; it
holds from the first of them to the day before the extract that ends it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..sources.files import latest_version, write_version
from ..sources.tables import cast_to_declared

COLUMNS = [c.name for c in schemas.TABLES["customers"]]
SCHEMA = schemas.table_ddl("customers") + ", valid_from date, valid_to date"


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, and for every extract that was taken in a row without a customer."""
    newest = latest_version(spark, folder)
    return spark.read.schema(SCHEMA).parquet(newest) if newest else spark.createDataFrame([], SCHEMA)


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """All columns of each customer with ``valid_from`` and ``valid_to``, which is null for what still holds."""
    return _stored(spark, folder).where("customer_id is not null")


def joined_runs(runs: DataFrame) -> DataFrame:
    """Runs that meet and say the same, as one. A window holds one customer, at most a row per extract."""
    ordered = Window.partitionBy("customer_id").orderBy("valid_from")
    told = F.struct(*COLUMNS)
    goes_on = F.lag("valid_to").over(ordered).eqNullSafe(F.col("valid_from")) & F.lag(told).over(ordered).eqNullSafe(told)
    marked = runs.withColumn("_run", F.when(goes_on, 0).otherwise(1)).withColumn("_run", F.sum("_run").over(ordered))
    ends = F.max_by("valid_to", "valid_from").alias("_to")
    return marked.groupBy("customer_id", "_run").agg(
        F.min_by(told, "valid_from").alias("_told"), F.min("valid_from").alias("_from"), ends).select(
        "_told.*", F.col("_from").alias("valid_from"), F.col("_to").alias("valid_to"))


def take_in_extract(spark: SparkSession, folder: str, customers: DataFrame, day: dt.date) -> None:
    """Add the customer table as it was on ``day`` to the history under ``folder``.

    The extract says what held from its day to that of the next one known.
    Runs that reach into this time are cut there; those that then say the same
    on both sides of a cut become one again, so an extract that comes twice
    changes nothing. The new history counts once it is written completely.
    """
    stored = _stored(spark, folder)
    taken = stored.where("customer_id is null")
    # One date: the extract that follows this one.
    following = taken.where(F.col("valid_from") > F.lit(day)).agg(F.min("valid_from")).first()[0]
    start, end = F.lit(day).cast("date"), F.lit(following).cast("date")
    runs = stored.where("customer_id is not null")
    before = runs.where(F.col("valid_from") < start).withColumn("valid_to", F.least("valid_to", start))
    after = runs.where(F.coalesce(F.col("valid_to") > end, end.isNotNull())).withColumn(
        "valid_from", F.greatest("valid_from", end))
    now = cast_to_declared(customers, "customers").dropDuplicates(["customer_id"]).withColumns({"valid_from": start, "valid_to": end})
    mark = spark.createDataFrame([(day,)], "valid_from date").select(
        *[F.lit(None).cast(c.type).alias(c.name) for c in schemas.TABLES["customers"]], "valid_from",
        F.lit(None).cast("date").alias("valid_to"))
    write_version(joined_runs(before.unionByName(now).unionByName(after)).unionByName(
        taken.where(F.col("valid_from") != start)).unionByName(mark), folder)
