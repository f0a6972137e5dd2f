"""Management chain of the staff table.

The chain is walked upward by doubling: pairs of members and ancestors up to
some distance, joined with each other, give those up to twice the distance, so
a chain of any depth takes few rounds. The result holds one row per (member,
ancestor) pair on the way, at most members x chain depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import materialize
from ..sources.tables import retail_tables


def reporting_levels_of(staffs: DataFrame) -> DataFrame:
    """Depth in the management chain, head reached and number of (direct and
    indirect) reports of each staff member.

    A member whose manager_id is NULL, 0 or not a staff_id is a head at level
    0. Manager links that form a cycle make the job fail.
    """
    members = materialize(staffs.select("staff_id", "manager_id").distinct())
    ids = members.select("staff_id").distinct()
    pairs = materialize(members.join(ids.withColumnRenamed("staff_id", "manager_id"), "manager_id", "left_semi")
                        .select("staff_id", F.col("manager_id").alias("ancestor_id"), F.lit(1).alias("depth")))
    count, reach = ids.count(), 1
    while not (farthest := pairs.where(F.col("depth") == reach)).isEmpty():
        if reach >= count:  # longer than any chain of different members
            raise ValueError("staff manager links form a cycle")
        above = pairs.select(F.col("staff_id").alias("_via"), F.col("ancestor_id").alias("_above"),
                             F.col("depth").alias("_more"))
        pairs = materialize(pairs.unionByName(
            farthest.join(above, F.col("ancestor_id") == F.col("_via"))
            .select("staff_id", F.col("_above").alias("ancestor_id"), (F.lit(reach) + F.col("_more")).alias("depth"))))
        reach *= 2
    top = pairs.groupBy("staff_id").agg(F.max("depth").alias("level"),
                                        F.max_by("ancestor_id", "depth").alias("top_manager_id"))
    reports = pairs.groupBy(F.col("ancestor_id").alias("staff_id")).agg(F.count(F.lit(1)).alias("reports"))
    return (ids.join(top, "staff_id", "left").join(reports, "staff_id", "left")
            .select("staff_id", F.coalesce("level", F.lit(0)).cast("int").alias("level"),
                    F.coalesce("top_manager_id", "staff_id").alias("top_manager_id"),
                    F.coalesce("reports", F.lit(0)).cast("long").alias("reports")))


def staff_reporting_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting_levels_of(retail_tables(spark, data_dir).table("staffs"))


STAFF_REPORTING_LEVELS_SQL = """
WITH RECURSIVE
links AS (SELECT s.staff_id, s.manager_id FROM staffs s WHERE s.manager_id IN (SELECT staff_id FROM staffs)),
up (staff_id, ancestor_id, depth) AS (
  SELECT staff_id, manager_id, 1 FROM links
  UNION ALL
  SELECT u.staff_id, l.manager_id, u.depth + 1 FROM up u JOIN links l ON u.ancestor_id = l.staff_id
),
deepest AS (SELECT staff_id, max(depth) AS level, arg_max(ancestor_id, depth) AS top FROM up GROUP BY staff_id),
rep AS (SELECT ancestor_id AS staff_id, count(*) AS reports FROM up GROUP BY ancestor_id)
SELECT m.staff_id, CAST(coalesce(d.level, 0) AS INTEGER) AS level, coalesce(d.top, m.staff_id) AS top_manager_id,
       coalesce(r.reports, 0) AS reports
FROM (SELECT DISTINCT staff_id FROM staffs) m LEFT JOIN deepest d ON m.staff_id = d.staff_id
LEFT JOIN rep r ON m.staff_id = r.staff_id
"""
