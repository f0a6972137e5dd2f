"""Data-quality checks of the nine store tables, as whole-table Spark jobs.

These count every row as stored, copies included: they answer what a loader
would have to reject, not what the analyses see.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..sources.tables import RetailTables, retail_tables


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def key_value_text(cols) -> F.Column:
    """Key parts as decimal text joined by '|', a NULL part written 'null'."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols])


def key_violations_of(df: DataFrame, table: str, key) -> DataFrame:
    """Key values that have a NULL part or occur in more than one row.

    occurrences counts rows, distinct_rows counts distinct rows with the key
    (1 means the extra rows are exact copies). Rows are first reduced to
    distinct rows with their multiplicity, so the second aggregation runs over
    distinct rows only.
    """
    key = list(key)
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(*key).agg(F.sum("_copies").alias("occurrences"),
                                        F.count(F.lit(1)).alias("distinct_rows"))
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    return (per_key.filter(any_null | (F.col("occurrences") > 1))
            .select(F.lit(table).alias("table_name"), key_value_text(key).alias("key_value"),
                    F.col("occurrences").cast("bigint"), F.col("distinct_rows").cast("bigint")))


def key_violations_all(tables: RetailTables) -> DataFrame:
    return _union([key_violations_of(tables.raw(t), t, schemas.PRIMARY_KEYS[t]) for t in schemas.TABLE_NAMES])


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-key values that are NULL or repeated, in any of the nine tables."""
    return key_violations_all(retail_tables(spark, data_dir))


def _key_sql(table: str) -> str:
    key = schemas.PRIMARY_KEYS[table]
    text = " || '|' || ".join(f"coalesce(CAST({c} AS VARCHAR), 'null')" for c in key)
    nulls = " OR ".join(f"{c} IS NULL" for c in key)
    cols = ", ".join(c.name for c in schemas.TABLES[table])
    return (f"SELECT '{table}' AS table_name, {text} AS key_value, sum(n) AS occurrences, count(*) AS distinct_rows "
            f"FROM (SELECT {cols}, count(*) AS n FROM {table} GROUP BY ALL) "
            f"GROUP BY {', '.join(key)} HAVING sum(n) > 1 OR bool_or({nulls})")


KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(_key_sql(t) for t in schemas.TABLE_NAMES)


def column_rules(table: str) -> list[tuple[str, str, int | None]]:
    """(column, rule, max_chars) for every declared NOT NULL and length rule."""
    rules = []
    for c in schemas.TABLES[table]:
        if c.not_null:
            rules.append((c.name, "not_null", None))
        if c.max_chars is not None:
            rules.append((c.name, "max_length", c.max_chars))
    return rules


def column_violations_of(df: DataFrame, table: str) -> DataFrame:
    """Rows breaking each NOT NULL and length rule of one table, in one pass."""
    rules = column_rules(table)
    aggs = []
    for i, (c, rule, limit) in enumerate(rules):
        bad = F.col(c).isNull() if rule == "not_null" else (F.char_length(F.col(c)) > limit)
        aggs.append(F.count_if(bad).alias(f"_v{i}"))
    counts = df.agg(*aggs)
    entries = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.lit(rule).alias("rule"),
                        F.lit(limit).cast("int").alias("max_chars"), F.col(f"_v{i}").cast("bigint").alias("violations"))
               for i, (c, rule, limit) in enumerate(rules)]
    return counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of rows breaking each NOT NULL and length rule of the nine tables."""
    tables = retail_tables(spark, data_dir)
    return _union([column_violations_of(tables.raw(t), t) for t in schemas.TABLE_NAMES])


def _column_sql(table: str) -> str:
    parts = []
    for c, rule, limit in column_rules(table):
        cond = f"{c} IS NULL" if rule == "not_null" else f"length({c}) > {limit}"
        lim = "CAST(NULL AS INTEGER)" if limit is None else str(limit)
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, '{rule}' AS rule, {lim} AS max_chars, "
                     f"count(*) FILTER (WHERE {cond}) AS violations FROM {table}")
    return "\nUNION ALL\n".join(parts)


COLUMN_VIOLATIONS_SQL = "\nUNION ALL\n".join(_column_sql(t) for t in schemas.TABLE_NAMES)


def orphans_of(child: DataFrame, column: str, parent_keys: DataFrame, parent_column: str,
               child_table: str) -> DataFrame:
    """Non-null foreign-key values of ``child`` with no parent row.

    The child is counted per key value first (map-side combined, so a hot
    value costs one row per partition), then anti-joined with the parent keys.
    """
    counts = (child.filter(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("missing_key")).agg(F.count(F.lit(1)).alias("child_rows")))
    parents = parent_keys.select(F.col(parent_column).alias("missing_key"))
    return (counts.join(parents, "missing_key", "left_anti")
            .select(F.lit(child_table).alias("child_table"), F.lit(column).alias("child_column"),
                    F.col("missing_key").cast("bigint"), F.col("child_rows").cast("bigint")))


def orphan_keys_all(tables: RetailTables) -> DataFrame:
    parts = []
    for ref in schemas.REFERENCES:
        keys = tables.raw(ref.parent_table).select(ref.parent_column).distinct()
        if ref.parent_table in schemas.DIMENSION_TABLES:
            keys = tables.dimension(ref.parent_table, keys)
        parts.append(orphans_of(tables.raw(ref.child_table), ref.child_column, keys,
                                ref.parent_column, ref.child_table))
    return _union(parts)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign-key values with no parent, for all eleven declared references."""
    return orphan_keys_all(retail_tables(spark, data_dir))


ORPHAN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{r.child_table}' AS child_table, '{r.child_column}' AS child_column, "
    f"CAST(c.{r.child_column} AS BIGINT) AS missing_key, count(*) AS child_rows "
    f"FROM {r.child_table} c WHERE c.{r.child_column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {r.parent_table} p WHERE p.{r.parent_column} = c.{r.child_column}) "
    f"GROUP BY c.{r.child_column}" for r in schemas.REFERENCES)


def profile_of(df: DataFrame, table: str) -> DataFrame:
    """Type, row count and non-null count of every column, in file order."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_nn{i}")
                                                       for i, c in enumerate(df.columns)])
    entries = [F.struct(F.lit(table).alias("table_name"), F.lit(f.name).alias("column_name"),
                        F.lit(i + 1).alias("position"), F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col("_rows").alias("row_count"), F.col(f"_nn{i}").alias("non_null"))
               for i, f in enumerate(df.schema.fields)]
    return counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every column of the nine tables, types as read from the files."""
    tables = retail_tables(spark, data_dir)
    return _union([profile_of(spark.read.format(tables.fmt).load(tables.path(t)), t) for t in schemas.TABLE_NAMES])
