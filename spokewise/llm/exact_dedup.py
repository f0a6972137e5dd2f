"""Exact duplicates by progressive refinement.

Rows are compared in three steps, each over what the one before left open:
texts of one length, then of one length and one hash of their first
characters, then of one SHA-256 of the whole text. Most texts are settled by
the first two, so whole contents are hashed only for texts that may have a
copy. Only lengths and hashes are shuffled, never texts, and the counts are
combined before the shuffle, so a text that makes up a third of all rows
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import row_key, rows_by_key, sized, text_or_empty, written

PREFIX_CHARS = 256


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                prefix_chars: int = PREFIX_CHARS, hash_all: bool = False) -> DataFrame:
    """One row per input row: its group of equal texts and whether it stays.

    Columns: the id, ``keep_id`` (largest id of the group), ``group_size``,
    ``kept``, ``text_sha256`` and the `row_key` of the row. A null text counts
    as empty. Null ids lose against any other id; a group of null ids alone
    keeps its rows, as do rows that repeat the id of the kept one (`without_copies`
    reduces those to one row). ``text_sha256`` is null for texts that cannot
    have a copy, unless ``hash_all`` asks for every digest.
    """
    key_id, key_hash = row_key(id_col, text_col)
    text = text_or_empty(text_col)
    rows = docs.select(F.col(id_col).alias("_doc"), key_id, key_hash, F.octet_length(text).alias("_bytes"),
                       text.alias("_text"))

    lengths = written(rows.groupBy("_bytes").count().where("count > 1").select("_bytes"))
    same_length = rows.join(sized(lengths), "_bytes", "left_semi")
    prefix = F.xxhash64(F.substring("_text", 1, prefix_chars)).alias("_prefix")
    prefixes = written(same_length.groupBy("_bytes", prefix).count().where("count > 1")
                       .select("_bytes", "_prefix", F.lit(True).alias("_open")))

    full = F.sha2("_text", 256)
    hashed = written(
        rows.select("*", prefix).join(sized(prefixes), ["_bytes", "_prefix"], "left")
        .select("_doc", "_id", "_hash", "_bytes", "_open",
                (full if hash_all else F.when(F.col("_open"), full)).alias("text_sha256")))
    groups = written(hashed.where("_open").groupBy("text_sha256")
                     .agg(F.max("_doc").alias("_keep"), F.count(F.lit(1)).alias("_size")).where("_size > 1"))
    found = hashed.join(sized(groups), "text_sha256", "left")
    keep = F.when(F.col("_size").isNull(), F.col("_doc")).otherwise(F.col("_keep"))
    return found.select(F.col("_doc").alias(id_col), keep.alias("keep_id"),
                        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
                        keep.eqNullSafe(F.col("_doc")).alias("kept"), "text_sha256", "_id", "_hash")


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    groups = written(copy_groups(docs, id_col, text_col).select("kept", "group_size", "_id", "_hash"))
    dropped = written(groups.where("not kept").select("_id", "_hash").distinct())
    once = rows_by_key(docs, dropped, "left_anti", id_col, text_col)
    # Rows equal in id and text share one decision; of those that stay, all but one still have to go.
    again = written(groups.where("kept and group_size > 1").groupBy("_id", "_hash").count().where("count > 1")
                    .select("_id", "_hash"))
    if again.isEmpty():
        return once
    repeated = rows_by_key(once, again, "left_semi", id_col, text_col).select(
        F.struct("*").alias("_row"), *row_key(id_col, text_col)).dropDuplicates(["_id", "_hash"]).select("_row.*")
    return rows_by_key(once, again, "left_anti", id_col, text_col).unionByName(repeated)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which of each group stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return copy_groups(docs, hash_all=True).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
