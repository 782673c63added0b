"""Visitors whose stay overlapped in time and place with given cases.

Stays and cases meet by state and week, so each stay is compared only with cases of the weeks it spans.
A pair that shares several weeks counts in the first of them.  A week in which a state holds very many
stays is dealt out to several tasks, each with a copy of that week's cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.lookup import broadcast_if_small
from starmart.plans.arrivals import MISSING_DATE

BUCKET_DAYS = 7
# Most stays of one state and week that a single task compares with the cases.
BUCKET_STAYS = 1_000_000
NO_STATE = "XX"


def closed_visits(fact: DataFrame) -> DataFrame:
    """``ID, us_address_state, first_day, last_day`` of every visit to a known state that has ended."""
    departed = F.to_date(F.when(F.col("departure_date") != MISSING_DATE, F.col("departure_date")))
    visits = fact.where(F.col("us_address_state") != NO_STATE).groupBy("ID", "us_address_state")
    return visits.agg(F.min("arrival_date").alias("first_day"), F.max(departed).alias("last_day")).where("last_day >= first_day")


def _bucketed(stays: DataFrame) -> DataFrame:
    number = lambda day: F.floor(F.datediff(day, F.lit("1970-01-01").cast("date")) / BUCKET_DAYS)
    return stays.withColumn("_first", number("first_day")).withColumn("_bucket", F.explode(F.sequence("_first", number("last_day"))))


def contacts_of_cases(visits: DataFrame, cases: DataFrame, bucket_stays: int = BUCKET_STAYS) -> DataFrame:
    """Every visit that shares a state and a day with a case of another ``ID``.

    Both tables have the columns of :func:`closed_visits`; first and last days count.  Returns ``ID,
    us_address_state, n_cases, first_contact`` (the earliest common day with any case) and ``max_days``
    (the most common days with one case).
    """
    place = ["us_address_state", "_bucket"]
    stays = _bucketed(visits)
    crowded = stays.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / bucket_stays).cast("int").alias("_parts")).where(F.col("_parts") > 1)
    crowded = broadcast_if_small(crowded)
    parts = F.coalesce("_parts", F.lit(1))
    stays = stays.join(crowded, place, "left").withColumn("_part", F.pmod(F.xxhash64("ID"), parts).cast("int")).drop("_parts")
    case = _bucketed(cases).join(crowded, place, "left").select(
        *place, F.explode(F.sequence(F.lit(0), parts - 1)).alias("_part"), *[F.col(c).alias(f"_case{c}") for c in ("ID", "first_day", "last_day", "_first")]
    )
    start, end = F.greatest("first_day", "_casefirst_day"), F.least("last_day", "_caselast_day")
    met = stays.join(case, [*place, "_part"]).where((F.col("ID") != F.col("_caseID")) & (start <= end) & (F.greatest("_first", "_case_first") == F.col("_bucket")))
    return met.groupBy("ID", "us_address_state").agg(
        F.count(F.lit(1)).alias("n_cases"), F.min(start).alias("first_contact"), F.max(F.datediff(end, start) + 1).alias("max_days")
    )
