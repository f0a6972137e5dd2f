"""Reading the fact view from a relational database in parallel.

The view is read in ranges of a numeric key, one query per range, all in
parallel. Spark's JDBC source turns (lowerBound, upperBound, numPartitions)
into ranges whose first one also takes keys below the lower bound and NULL
keys and whose last one takes keys above the upper bound, so no row is lost
or read twice whatever the gaps in the key; the bounds only shape the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int]:
    """Smallest and largest key, computed by the database."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties).first()
    lo, hi = row["lo"], row["hi"]
    return (0, 0) if lo is None else (int(lo), int(hi))


def range_predicates(lo: int, hi: int, parts: int, column: str) -> list[str]:
    """WHERE clauses that cover every key exactly once: [lo, hi] cut into
    ``parts`` ranges, the first open below (and taking NULL), the last open above."""
    parts = max(1, min(parts, hi - lo + 1))
    step = (hi - lo + 1) / parts
    cuts = [lo + int(round(i * step)) for i in range(1, parts)]
    preds = []
    for i in range(parts):
        lower = None if i == 0 else cuts[i - 1]
        upper = None if i == parts - 1 else cuts[i]
        conds = []
        if lower is not None:
            conds.append(f"{column} >= {lower}")
        if upper is not None:
            conds.append(f"{column} < {upper}")
        where = " AND ".join(conds) if conds else "1=1"
        preds.append(f"({where})" + (f" OR {column} IS NULL" if i == 0 else ""))
    return preds


def read_sales_database(spark: SparkSession, url: str, view: str = "sales_summary", partitions: int = 8,
                        properties: dict | None = None, key: str = "order_id") -> DataFrame:
    """Every row of the fact view, read as ``partitions`` parallel key ranges,
    cast to the fact schema."""
    props = dict(properties or {})
    lo, hi = key_bounds(spark, url, view, key, props)
    df = spark.read.jdbc(url, view, predicates=range_predicates(lo, hi, partitions, key), properties=props)
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in schemas.FACT_COLUMNS])
