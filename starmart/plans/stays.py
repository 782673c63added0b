"""Who is in the country, who has stayed too long, and who comes back.

Every query reduces the fact to one row per record, traveller or stay length first, so windows
run over groups bounded by the calendar and a busy port never meets in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.plans.arrivals import FACT_ARRIVALS_SQL, MISSING_DATE, fact_from_sources
from starmart.plans.reports import stay_days

FIRST_DAY = dt.date(2016, 1, 1)
LAST_DAY = dt.date(2017, 12, 31)


def _known_day(col: str) -> Column:
    return F.to_date(F.when(F.col(col) != MISSING_DATE, F.col(col)))


def overdue_arrivals(fact: DataFrame, list_day: dt.date) -> DataFrame:
    """Records without a departure whose admission ended before ``list_day``, longest overdue first.

    One row per record and each port and visa type it was filed with.  ``place`` counts within port and
    visa type: records of earlier days come from a running sum over days, the rest from their order
    within the day.
    """
    admitted = _known_day("date_admitted_to")
    valid = F.when(~F.coalesce(admitted < F.col("arrival_date"), F.lit(False)), admitted)
    per_record = Window.partitionBy("ID")
    records = (
        fact.where(F.col("ID").isNotNull())
        .groupBy("ID", "port", "visa_type")
        .agg(
            F.max("admission_number").alias("admission_number"),
            F.min("arrival_date").alias("arrival_date"),
            F.max(valid).alias("_admitted"),
            F.max(_known_day("departure_date").isNotNull()).alias("_departed"),
        )
        .withColumns({"admitted_to": F.max("_admitted").over(per_record), "_left": F.max("_departed").over(per_record)})
        .where(~F.col("_left") & (F.col("admitted_to") < F.lit(list_day)))
    )
    group = ["port", "visa_type"]
    days = records.groupBy(*group, "admitted_to").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("admitted_to").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*[F.col(c).alias(f"_d_{c}") for c in [*group, "admitted_to"]], F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    same_day = [F.col(c).eqNullSafe(F.col(f"_d_{c}")) for c in [*group, "admitted_to"]]
    within_day = F.row_number().over(Window.partitionBy(*group, "admitted_to").orderBy("ID"))
    return records.withColumn("_place", within_day).join(days, same_day).select(
        *group,
        (F.col("_before") + F.col("_place")).cast("int").alias("place"),
        "ID",
        "admission_number",
        "arrival_date",
        "admitted_to",
        F.datediff(F.lit(list_day), "admitted_to").alias("days_over"),
    )


def overstay_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Travellers to follow up: admitted until a day before the end of 2017 and no departure recorded."""
    return overdue_arrivals(fact_from_sources(spark, source_dir), LAST_DAY)


def median_stay_by_month(fact: DataFrame) -> DataFrame:
    """Median stay per visa type and arrival month, and its change from the month before.

    A traveller who has not left counts as staying longer than anyone who has, so the last months do
    not show a false drop; the median is NULL while fewer than half have left.
    """
    month = F.trunc("arrival_date", "month").alias("_month")
    lengths = fact.where(F.col("arrival_date").isNotNull()).groupBy("visa_type", month, stay_days().alias("_stay")).agg(F.count(F.lit(1)).alias("_n"))
    up_to = Window.partitionBy("visa_type", "_month").orderBy(F.col("_stay").asc_nulls_last())
    whole = Window.partitionBy("visa_type", "_month")
    reached = lengths.withColumns({"_up_to": F.sum("_n").over(up_to), "_all": F.sum("_n").over(whole)})
    medians = reached.groupBy("visa_type", "_month").agg(
        F.sum("_n").alias("arrivals"),
        F.coalesce(F.sum(F.when(F.col("_stay").isNotNull(), F.col("_n"))), F.lit(0)).alias("n_stays"),
        F.min(F.when(2 * F.col("_up_to") >= F.col("_all"), F.col("_stay"))).alias("median_stay"),
    )
    before = Window.partitionBy("visa_type").orderBy("_month")
    follows = F.lag("_month").over(before) == F.add_months("_month", -1)
    out = medians.withColumn("prev_median_stay", F.when(follows, F.lag("median_stay").over(before)))
    return out.select(
        "visa_type",
        F.year("_month").alias("year"),
        F.month("_month").alias("month"),
        "arrivals",
        "n_stays",
        "median_stay",
        "prev_median_stay",
        (F.col("median_stay") - F.col("prev_median_stay")).alias("change"),
    )


def visa_type_stay_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month change in median stay per visa type."""
    return median_stay_by_month(fact_from_sources(spark, source_dir))


def returning_travellers(fact: DataFrame) -> DataFrame:
    """Of the travellers first seen in a month, how many arrive again each later month."""
    months = (
        fact.where(F.col("admission_number").isNotNull() & F.col("arrival_date").isNotNull())
        .select("admission_number", F.trunc("arrival_date", "month").alias("_month"))
        .distinct()
        .withColumn("cohort_month", F.min("_month").over(Window.partitionBy("admission_number")))
    )
    counts = months.groupBy("cohort_month", F.months_between("_month", "cohort_month").cast("int").alias("months_after")).agg(
        F.count(F.lit(1)).alias("travellers")
    )
    size = F.max(F.when(F.col("months_after") == 0, F.col("travellers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("travellers") / F.col("cohort_size"))


def return_visit_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each month's new travellers that come back after one, two or more months."""
    return returning_travellers(fact_from_sources(spark, source_dir))


def visitors_by_day(fact: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Visitors present per destination state and day, and visits with no departure that began by then.

    Each visit adds one on its first day and takes one off after its last, so the work grows with
    the visits and not with the days they last.
    """
    visits = fact.groupBy("ID", "us_address_state").agg(
        F.min("arrival_date").alias("_start"), F.max(_known_day("departure_date")).alias("_end")
    ).where(F.col("_start").isNotNull())
    is_open = F.col("_end").isNull() | (F.col("_end") < F.col("_start"))
    no = F.lit(0)
    steps = F.array(
        F.struct(F.greatest("_start", F.lit(first)).alias("day"), F.when(is_open, 0).otherwise(1).alias("p"), F.when(is_open, 1).otherwise(0).alias("o")),
        F.struct(F.greatest(F.date_add("_end", 1), F.lit(first)).alias("day"), F.when(is_open, 0).otherwise(-1).alias("p"), no.alias("o")),
    )
    changes = visits.select("us_address_state", F.inline(steps)).groupBy("us_address_state", "day").agg(F.sum("p").alias("_p"), F.sum("o").alias("_o"))
    states = fact.select("us_address_state").distinct()
    calendar = states.select("us_address_state", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    so_far = Window.partitionBy("us_address_state").orderBy("day")
    return calendar.join(changes, ["us_address_state", "day"], "left").select(
        "day",
        "us_address_state",
        F.sum(F.coalesce("_p", no)).over(so_far).alias("present"),
        F.sum(F.coalesce("_o", no)).over(so_far).alias("open_visits"),
    )


def visitors_present_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visitors in each destination state on each day of 2016 and 2017."""
    return visitors_by_day(fact_from_sources(spark, source_dir), FIRST_DAY, LAST_DAY)


# Reference SQL (DuckDB).
_FACT = f"""fact AS (
  SELECT *, CAST(NULLIF(departure_date, '{MISSING_DATE}') AS DATE) AS departed,
         CAST(NULLIF(date_admitted_to, '{MISSING_DATE}') AS DATE) AS admitted
  FROM ({FACT_ARRIVALS_SQL}))"""

OVERSTAY_CANDIDATES_SQL = f"""
WITH {_FACT},
ids AS (SELECT ID, max(CASE WHEN admitted < arrival_date THEN NULL ELSE admitted END) AS admitted_to
        FROM fact GROUP BY ID HAVING count(departed) = 0),
c AS (SELECT port, visa_type, ID, max(admission_number) AS admission_number, min(arrival_date) AS arrival_date, admitted_to
      FROM fact JOIN ids USING (ID) WHERE admitted_to < DATE '{LAST_DAY}' GROUP BY port, visa_type, ID, admitted_to)
SELECT port, visa_type, CAST(row_number() OVER (PARTITION BY port, visa_type ORDER BY admitted_to, ID) AS INTEGER) AS place,
       ID, admission_number, arrival_date, admitted_to, CAST(DATE '{LAST_DAY}' - admitted_to AS INTEGER) AS days_over
FROM c
"""

VISA_TYPE_STAY_DRIFT_SQL = f"""
WITH {_FACT},
s AS (SELECT visa_type, date_trunc('month', arrival_date) AS m, CASE WHEN departed >= arrival_date THEN departed - arrival_date END AS stay
      FROM fact WHERE arrival_date IS NOT NULL),
p AS (SELECT *, row_number() OVER (PARTITION BY visa_type, m ORDER BY stay NULLS LAST) AS i, count(*) OVER (PARTITION BY visa_type, m) AS n FROM s),
g AS (SELECT visa_type, m, count(*) AS arrivals, count(stay) AS n_stays,
             CAST(max(CASE WHEN i = (n + 1) // 2 THEN stay END) AS INTEGER) AS median_stay FROM p GROUP BY 1, 2)
SELECT g.visa_type, CAST(year(g.m) AS INTEGER), CAST(month(g.m) AS INTEGER), g.arrivals, g.n_stays, g.median_stay, b.median_stay, g.median_stay - b.median_stay
FROM g LEFT JOIN g b ON g.visa_type = b.visa_type AND b.m = g.m - INTERVAL 1 MONTH
"""

RETURN_VISIT_COHORTS_SQL = f"""
WITH {_FACT},
v AS (SELECT DISTINCT admission_number AS a, CAST(date_trunc('month', arrival_date) AS DATE) AS m FROM fact
      WHERE admission_number IS NOT NULL AND arrival_date IS NOT NULL),
f AS (SELECT a, min(m) AS c FROM v GROUP BY a),
z AS (SELECT c, count(*) AS size FROM f GROUP BY c)
SELECT c, CAST(datediff('month', c, m) AS INTEGER), count(*), size, count(*) / size
FROM v JOIN f USING (a) JOIN z USING (c) GROUP BY c, m, size
"""

VISITORS_PRESENT_BY_DAY_SQL = f"""
WITH {_FACT},
v AS (SELECT ID, us_address_state AS s, min(arrival_date) AS a, max(departed) AS d FROM fact GROUP BY 1, 2),
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY) t(d)),
cells AS (SELECT day, s FROM days, (SELECT DISTINCT s FROM v))
SELECT day, cells.s, count(CASE WHEN d >= a AND d >= day THEN 1 END), count(CASE WHEN a <= day AND (d IS NULL OR d < a) THEN 1 END)
FROM cells LEFT JOIN v ON v.s = cells.s AND a <= day GROUP BY 1, 2
"""
