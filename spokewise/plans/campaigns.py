"""Which message wins customers back, against a group that got none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROL = "control"
#: Standard errors on each side of a difference: 95 of 100 such ranges hold the true one.
ERRORS = 1.96


def campaign_effect(campaign: DataFrame, variants=(CONTROL, "A", "B")) -> DataFrame:
    """Return rate per variant, and its lift over the control group with the range it lies in.

    ``campaign`` has one row per customer with the ``variant`` they got and
    whether they ``returned``. Every variant has a row, also without customers;
    its rate is then null, as is any lift that lacks one of its two rates. A
    lift is significant if 0 lies outside its range.
    """
    spark = campaign.sparkSession
    found = campaign.groupBy("variant").agg(F.count(F.lit(1)).alias("customers"), F.count_if("returned").alias("returned"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    rates = spark.createDataFrame([(v,) for v in variants], "variant string").join(found, "variant", "left").select(
        "variant", count("customers"), count("returned")).withColumn(
        "return_rate", F.try_divide(F.col("returned").cast("double"), F.col("customers")))
    # One row.
    control = F.broadcast(rates.where(F.col("variant") == CONTROL).select(
        F.col("return_rate").alias("_c"), F.col("customers").alias("_m")))
    r, n, c, m = (F.col(x) for x in ("return_rate", "customers", "_c", "_m"))
    lift = F.when(F.col("variant") != CONTROL, r - c)
    error = ERRORS * F.sqrt(F.try_divide(r * (1 - r), n) + F.try_divide(c * (1 - c), m))
    return rates.crossJoin(control).select(
        "variant", "customers", "returned", "return_rate", lift.alias("lift"), (lift - error).alias("lift_low"),
        (lift + error).alias("lift_high")).withColumn("significant", (F.col("lift_low") > 0) | (F.col("lift_high") < 0))
