"""From raw documents to training sequences.

Five stages, each over everything that the one before kept: junk goes, then
exact copies, then near copies; personal data is masked; and what is left is
packed into sequences of tokens. All stages but the last return the columns of
the documents, so any of them can be run, looked at or left out by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm import exact_dedup, ngram_join, packing, pii, quality_rules
from spokewise.llm.common import settled


def drop_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the rules learned from the labelled ones accept."""
    return quality_rules.good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return ngram_join.without_near_copies(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with personal data masked and their length brought up to date."""
    masked = pii.masked(docs)
    if "n_chars" not in masked.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's pieces with their place in a sequence of 2048 tokens."""
    return packing.pack(packing.token_pieces(docs))


STAGES = [
    ("quality rules", drop_junk),
    ("exact dedup", drop_copies),
    ("near-duplicate join", drop_near_copies),
    ("personal data", mask_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``, each written before the next one reads it.

    Of what a stage writes, only its output stays.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = settled(spark, lambda: stage(spark, docs, data_dir))
    return docs
