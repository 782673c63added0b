"""Counts for outside analysts in which no small group of travellers can be made out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.lookup import broadcast_if_small
from starmart.plans.arrivals import FACT_ARRIVALS_SQL, fact_from_sources
from starmart.session import ensure_checkpoint_dir

LEAST_TRAVELLERS = 10
GROUPING = ("year", "month", "res", "gender", "age_band", "us_address_state")
# Columns left out, one more at each level, when a group is too small.
COARSER = ("us_address_state", "age_band", "gender", "res")


def anonymous_counts(fact: DataFrame, least: int = LEAST_TRAVELLERS) -> DataFrame:
    """Arrivals and distinct travellers per group, with small groups merged into coarser ones.

    A group with fewer than ``least`` travellers is not released: its rows are counted again without the
    next column of ``COARSER``, together with those of other small groups, and withheld if they are too
    few even then.  Each row counts in one group at most.  Columns left out are NULL.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    bands = fact.withColumn("age_band", (F.floor(F.col("age") / 10) * 10).cast("int"))
    rest = bands.groupBy(*GROUPING, "admission_number").agg(F.count(F.lit(1)).alias("_rows"))
    released = []
    for level in range(len(COARSER) + 1):
        keys = [c for c in GROUPING if c not in COARSER[:level]]
        groups = rest.groupBy(*keys).agg(F.sum("_rows").alias("arrivals"), F.count("admission_number").alias("travellers")).checkpoint()
        shown = [F.col(c) if c in keys else F.lit(None).cast(fact.withColumn("age_band", F.lit(0)).schema[c].dataType).alias(c) for c in GROUPING]
        released.append(groups.where(F.col("travellers") >= least).select(F.lit(level).alias("level"), *shown, "arrivals", "travellers"))
        if level < len(COARSER):
            small = broadcast_if_small(groups.where(F.col("travellers") < least).select(*[F.col(c).alias(f"_{c}") for c in keys]))
            same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys])
            coarser = [c for c in keys if c != COARSER[level]]
            rest = rest.join(small, same, "left_semi").groupBy(*coarser, "admission_number").agg(F.sum("_rows").alias("_rows")).checkpoint()
    return reduce(DataFrame.unionByName, released)


def publish_anonymous_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival counts by month, residence, gender, age and destination, without groups under ten travellers."""
    return anonymous_counts(fact_from_sources(spark, source_dir))


# Reference SQL (DuckDB).
def _anonymous_sql() -> str:
    steps = [f"r0 AS (SELECT *, CAST(floor(age / 10) * 10 AS INTEGER) AS age_band FROM ({FACT_ARRIVALS_SQL}))"]
    for level in range(len(COARSER) + 1):
        keys = ", ".join(c for c in GROUPING if c not in COARSER[:level])
        shown = ", ".join(c if c not in COARSER[:level] else f"NULL AS {c}" for c in GROUPING)
        steps.append(f"g{level} AS (SELECT {keys}, count(*) AS arrivals, count(DISTINCT admission_number) AS travellers FROM r{level} GROUP BY {keys})")
        same = " AND ".join(f"r.{c} IS NOT DISTINCT FROM g.{c}" for c in GROUPING if c not in COARSER[:level])
        steps.append(f"r{level + 1} AS (SELECT r.* FROM r{level} r JOIN g{level} g ON {same} WHERE travellers < {LEAST_TRAVELLERS})")
        steps.append(f"o{level} AS (SELECT {level} AS level, {shown}, arrivals, travellers FROM g{level} WHERE travellers >= {LEAST_TRAVELLERS})")
    return f"WITH {', '.join(steps)} " + " UNION ALL ".join(f"SELECT * FROM o{level}" for level in range(len(COARSER) + 1))


PUBLISH_ANONYMOUS_ARRIVALS_SQL = _anonymous_sql()
