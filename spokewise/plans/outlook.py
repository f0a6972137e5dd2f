"""What is to come: next month's revenue per store and category, customers about to stop buying, and what others will spend.

All jobs predict a known period too, by the same method and from earlier
sales alone, so their quality can be read off the result.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import money_sum
from ..operators.ranking import materialize
from ..sources.tables import retail_tables
from .sales import facts_of, sales_facts

OUTLOOK_DAYS = 30
#: Days whose revenue tells the present level of the whole chain.
LEVEL_DAYS = 56

LAPSE_DAYS = 365
#: A customer's expected spending halves with so many days since the last order.
HALF_VALUE_DAYS = 60

PAIR = ["store_name", "category_name"]


# --- revenue ------------------------------------------------------------------------

def expected_revenue(daily: DataFrame, until: Column, days: int = OUTLOOK_DAYS, level_days: int = LEVEL_DAYS) -> DataFrame:
    """Expected revenue per store, category and day for the ``days`` days after ``until``.

    Most pairs sell too rarely to show a trend or a week of their own. So a
    pair's mean revenue per day is raised or lowered as the revenue of all
    pairs was: by its level in the last ``level_days`` days, and by weekday.
    ``daily`` has one row per pair and day with sales, and is small: the
    calendar bounds it. Only rows up to ``until``, an expression over one-row
    ``_last`` (the last day of ``daily``), are used. Pairs without sales by
    then are left out.
    """
    ends = daily.agg(F.min("order_date").alias("_first"), F.max("order_date").alias("_last")).select(
        "_first", until.alias("_until"))
    known = daily.crossJoin(F.broadcast(ends)).where(F.col("order_date") <= F.col("_until"))
    # An empty table has no days, and so has one whose sales all come later.
    calendar = ends.where("_first <= _until").select(
        "_until", F.explode(F.sequence("_first", "_until")).alias("order_date"))
    totals = known.groupBy("order_date").agg(F.sum(F.col("revenue").cast("double")).alias("_total"))
    days_known = calendar.join(totals, "order_date", "left").select(
        F.coalesce("_total", F.lit(0.0)).alias("_total"), F.weekday("order_date").alias("_weekday"),
        (F.col("order_date") > F.date_sub("_until", level_days)).alias("_recent"))
    chain = days_known.agg(F.count(F.lit(1)).alias("_days"), F.avg("_total").alias("_mean"),
                           F.avg(F.when(F.col("_recent"), F.col("_total"))).alias("_level"))
    weekdays = days_known.groupBy("_weekday").agg(F.avg("_total").alias("_on_weekday"))
    ahead = ends.select(F.explode(F.transform(F.sequence(F.lit(1), F.lit(days)), lambda d: F.date_add("_until", d)))
                        .alias("order_date")).withColumn("_weekday", F.weekday("order_date"))
    factor = F.try_divide(F.coalesce("_on_weekday", "_mean") * F.col("_level"), F.col("_mean") * F.col("_mean"))
    factors = ahead.join(weekdays, "_weekday", "left").crossJoin(chain).select(
        "order_date", "_days", F.coalesce(factor, F.lit(0.0)).alias("_factor"))
    pairs = known.groupBy(*PAIR).agg(F.sum(F.col("revenue").cast("double")).alias("_sum"))
    return pairs.crossJoin(F.broadcast(factors)).select(
        *PAIR, "order_date", (F.col("_sum") / F.col("_days") * F.col("_factor")).alias("predicted_revenue"))


def revenue_outlook_of(daily: DataFrame, days: int = OUTLOOK_DAYS) -> DataFrame:
    """The last ``days`` known days as predicted before them, and the ``days`` days to come.

    Returns store_name, category_name, order_date, type (``actual`` or
    ``forecast``), actual_revenue and predicted_revenue for every pair with
    sales. A pair that had none when a prediction was made is expected to sell nothing.
    """
    last = F.col("_last")
    found = expected_revenue(daily, F.date_sub(last, days), days).unionByName(expected_revenue(daily, last, days))
    end = daily.agg(F.max("order_date").alias("_last"))
    wanted = daily.select(*PAIR).distinct().crossJoin(F.broadcast(end)).select(
        *PAIR, "_last", F.explode(F.sequence(F.date_sub("_last", days - 1), F.date_add("_last", days))).alias("order_date"))
    is_known = F.col("order_date") <= last
    return (wanted.join(found, [*PAIR, "order_date"], "left").join(daily, [*PAIR, "order_date"], "left")
            .select(*PAIR, "order_date", F.when(is_known, "actual").otherwise("forecast").alias("type"),
                    F.when(is_known, F.coalesce("revenue", F.lit(0))).cast("decimal(38,2)").alias("actual_revenue"),
                    F.coalesce("predicted_revenue", F.lit(0.0)).alias("predicted_revenue")))


def revenue_outlook_by_store_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per store and category: thirty days ahead, and how the last thirty would have been foreseen."""
    daily = facts_of(spark, data_dir).groupBy(*PAIR, "order_date").agg(money_sum("revenue").alias("revenue"))
    return revenue_outlook_of(materialize(daily))


# --- customers ----------------------------------------------------------------------

def buying_habits(visits: DataFrame, as_of: Column) -> DataFrame:
    """What each customer's purchases up to ``as_of`` show, as the array ``features``, with ``days_since_order``.

    ``visits`` has one row per customer and day with an order. The sums are
    combined before the shuffle, so a fleet account with a fortieth of all
    orders is no more work than others.
    """
    past = visits.where(F.col("order_date") <= as_of)
    ago = F.datediff(as_of, "order_date")
    per = past.groupBy("customer_id").agg(
        F.min(ago).alias("days_since_order"), F.count_if(ago < 90).alias("_quarter"), F.count_if(ago < 365).alias("_year"))
    # Nothing that grows with the age of the shop: the model learns from a younger one than it is used on.
    since = F.col("days_since_order").cast("double")
    habits = F.array(since, F.log1p(since), F.log1p("_quarter"), F.log1p("_year"))
    return per.select("customer_id", "days_since_order", habits.alias("features"))


def lapse_probabilities(visits: DataFrame, as_of, days: int = LAPSE_DAYS) -> DataFrame:
    """The chance that a customer active at the date ``as_of`` buys nothing in the ``days`` days after it.

    The model learns from the customers of ``days`` days earlier, whose outcome
    was known at ``as_of``. Nothing later is looked at. With no sales that far
    back there is nothing to learn from, and the chance is null. Active are
    those who bought in the last ``days`` days.
    """
    day = F.lit(as_of)
    known = visits.where(F.col("order_date") <= day)
    then = F.date_sub(day, days)
    back = known.where(F.col("order_date") > then).select("customer_id").distinct().withColumn("_back", F.lit(True))
    past = buying_habits(known, then).join(back, "customer_id", "left").select(
        array_to_vector("features").alias("features"), F.when(F.col("_back"), 0.0).otherwise(1.0).alias("label"))
    now = buying_habits(known, day).where(F.col("days_since_order") <= days)
    past = materialize(past)
    if past.isEmpty():
        return now.select("customer_id", "days_since_order", F.lit(None).cast("double").alias("lapse_probability"))
    model = LogisticRegression(regParam=0.05, maxIter=50).fit(past)
    chance = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    return model.transform(now.withColumn("features", array_to_vector("features"))).select(
        "customer_id", "days_since_order", chance.alias("lapse_probability"))


def customer_lapse_of(visits: DataFrame, days: int = LAPSE_DAYS) -> DataFrame:
    """`lapse_probabilities` on the last day of ``visits``, and ``days`` days before with what came of it as ``lapsed``."""
    last = visits.agg(F.max("order_date").alias("_last")).select("_last", F.date_sub("_last", days)).first()
    if last[0] is None:
        return visits.select(F.col("order_date").alias("as_of"), "customer_id", F.lit(0).alias("days_since_order"),
                             F.lit(0.0).alias("lapse_probability"), F.lit(0).alias("lapsed"))
    today, before = last
    later = visits.where(F.col("order_date") > F.lit(before)).select("customer_id").distinct().withColumn("_back", F.lit(0))
    checked = lapse_probabilities(visits, before, days).join(later, "customer_id", "left").withColumn(
        "lapsed", F.coalesce("_back", F.lit(1)))
    ahead = lapse_probabilities(visits, today, days).withColumn("lapsed", F.lit(None).cast("int"))
    columns = ["as_of", "customer_id", "days_since_order", "lapse_probability", "lapsed"]
    return (checked.withColumn("as_of", F.lit(before)).select(*columns)
            .unionByName(ahead.withColumn("as_of", F.lit(today)).select(*columns)))


def customer_lapse_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which active customers will place no order in the coming year, and how well that was foreseen a year ago."""
    sales = sales_facts(retail_tables(spark, data_dir), keep=("customer_id",))
    return customer_lapse_of(materialize(sales.select("customer_id", "order_date").distinct()))


def customer_values(spent: DataFrame, as_of, days: int = LAPSE_DAYS) -> DataFrame:
    """Revenue expected in the ``days`` days after the date ``as_of`` from each customer active by then.

    It is the revenue of the ``days`` days before, less the longer the customer
    has been away, times a factor for all: what was earned of such estimates
    over the last ``days`` days. ``spent`` has revenue per customer and day.
    Only days up to ``as_of`` are used; without any that lie ``days`` days
    further back the factor is unknown, and the expected revenue null.
    """
    known = spent.where(F.col("order_date") <= F.lit(as_of))

    def estimates(day: Column) -> DataFrame:
        ago, amount = F.datediff(day, "order_date"), F.col("revenue").cast("double")
        per = known.where(F.col("order_date") <= day).groupBy("customer_id").agg(
            money_sum("revenue").alias("past_revenue"), F.min(ago).alias("_since"),
            F.sum(F.when(ago < days, amount).otherwise(0.0)).alias("_recent"))
        return per.withColumn("_estimate", F.col("_recent") * F.pow(F.lit(0.5), F.col("_since") / HALF_VALUE_DAYS))

    then = F.date_sub(F.lit(as_of), days)
    earned = known.agg(F.sum(F.when(F.col("order_date") > then, F.col("revenue").cast("double")).otherwise(0.0)).alias("_all"))
    new = known.groupBy("customer_id").agg(F.min("order_date").alias("_first"), F.sum(F.col("revenue").cast("double")).alias("_sum")
                                           ).where(F.col("_first") > then).agg(F.coalesce(F.sum("_sum"), F.lit(0.0)).alias("_new"))
    # What customers of that day spent since: all revenue since, less that of customers who came later.
    guessed = estimates(then).agg(F.sum("_estimate").alias("_guessed"))
    factor = F.broadcast(guessed.crossJoin(earned).crossJoin(new).select(F.when(F.col("_guessed").isNotNull(), F.coalesce(
        F.try_divide(F.col("_all") - F.col("_new"), F.col("_guessed")), F.lit(1.0))).alias("_factor")))
    return estimates(F.lit(as_of)).where(F.col("_since") <= days).crossJoin(factor).select(
        "customer_id", "past_revenue", F.greatest(F.col("_estimate") * F.col("_factor"), F.lit(0.0) * F.col("_factor"))
        .alias("expected_revenue"))


def customer_value_of(spent: DataFrame, days: int = LAPSE_DAYS) -> DataFrame:
    """`customer_values` on the last day of ``spent``, and ``days`` days before with the revenue that came as ``actual_revenue``."""
    last = spent.agg(F.max("order_date").alias("_last")).select("_last", F.date_sub("_last", days)).first()
    columns = ["as_of", "customer_id", "past_revenue", "expected_revenue", "actual_revenue"]
    if last[0] is None:
        return spent.select(F.col("order_date").alias("as_of"), "customer_id", F.col("revenue").alias("past_revenue"),
                            F.lit(0.0).alias("expected_revenue"), F.col("revenue").alias("actual_revenue"))
    today, before = last
    came = spent.where(F.col("order_date") > F.lit(before)).groupBy("customer_id").agg(money_sum("revenue").alias("_came"))
    checked = customer_values(spent, before, days).join(came, "customer_id", "left").withColumn(
        "actual_revenue", F.coalesce("_came", F.lit(0)).cast("decimal(38,2)"))
    ahead = customer_values(spent, today, days).withColumn("actual_revenue", F.lit(None).cast("decimal(38,2)"))
    return (checked.withColumn("as_of", F.lit(before)).select(*columns)
            .unionByName(ahead.withColumn("as_of", F.lit(today)).select(*columns)))


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue expected from each active customer in the coming year, and how well that was foreseen a year ago."""
    sales = sales_facts(retail_tables(spark, data_dir), keep=("customer_id",))
    return customer_value_of(materialize(sales.groupBy("customer_id", "order_date").agg(money_sum("revenue").alias("revenue"))))
