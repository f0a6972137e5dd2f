"""Customer records that belong to one person."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.graph import connected
from ..operators.ranking import materialize
from ..sources.tables import retail_tables

# Executors then need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Two records are one person's if they agree in all columns of one of these.
EVIDENCE = (("email",), ("first_name", "last_name", "phone"), ("first_name", "last_name", "zip_code"))


@F.pandas_udf(T.StringType())
def comparable(texts: pd.Series) -> pd.Series:
    """Text without case, outer white space and differences in how accents are stored; null if nothing is left."""
    def plain(text):
        return unicodedata.normalize("NFC", unicodedata.normalize("NFC", text).strip().lower()) or None if text else None

    return texts.map(plain)


def identities_of(customers: DataFrame, evidence=EVIDENCE) -> DataFrame:
    """Per customer_id the smallest id of the same person, as ``person_id``, and how many ids the person has.

    Links carry on from record to record. Null and empty values match nothing.
    Records that share an e-mail address are all linked to the first of them,
    so one used by very many costs no more than others.
    """
    columns = sorted({c for columns in evidence for c in columns})
    people = materialize(customers.select("customer_id", *[comparable(c).alias(c) for c in columns]).distinct())
    keys = F.array(*[F.when(F.concat(*columns).isNotNull(), F.to_json(F.struct(F.lit(i).alias("kind"), *columns)))
                     for i, columns in enumerate(evidence)])
    held = people.select("customer_id", F.explode(F.array_compact(keys)).alias("_key")).distinct()
    first = held.groupBy("_key").agg(F.min("customer_id").alias("b"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    links = held.join(first, "_key").select(F.col("customer_id").alias("a"), "b").where("a != b").distinct()
    persons = connected(links)
    named = materialize(people.select("customer_id").distinct().join(persons, F.col("customer_id") == F.col("node"), "left")
                        .select("customer_id", F.coalesce("group", "customer_id").alias("person_id")))
    return named.join(named.groupBy("person_id").agg(F.count(F.lit(1)).alias("records")), "person_id").select(
        "customer_id", "person_id", "records")


def customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which customer records are one person, so that reports can count people."""
    return identities_of(retail_tables(spark, data_dir).raw("customers"))
