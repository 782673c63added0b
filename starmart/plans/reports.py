"""Analytical reports over the arrivals fact.

Each report aggregates the fact first and attaches labels afterwards, so dimension lookups touch a
few aggregated rows instead of every fact row.  Aggregations combine partially before the shuffle,
which keeps hot keys (one port holds a tenth of all arrivals) from landing whole on one task.
Windows run over aggregated rows only, whose number is bounded by keys times calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.operators.lookup import left_lookup
from starmart.plans.arrivals import MISSING_DATE, fact_from_sources
from starmart.plans.dimensions import dim_from_sources
from starmart.plans.star import (
    airport_per_code,
    demographics_per_city,
    label_port,
    label_residence,
    label_visa,
    summarize_arrivals,
)

def _rows() -> Column:
    return F.count(F.lit(1))


def stay_days() -> Column:
    """Days between arrival and a recorded departure on or after it; NULL otherwise."""
    departed = F.to_date(F.when(F.col("departure_date") != MISSING_DATE, F.col("departure_date")))
    days = F.datediff(departed, F.col("arrival_date"))
    return F.when(days >= 0, days)


def stay_by_visa(fact: DataFrame) -> DataFrame:
    """Per (year, visa type): rows, rows with a stay, and mean, shortest and longest stay."""
    stay = stay_days()
    return fact.groupBy("year", "visa_type").agg(
        _rows().alias("n_arrivals"),
        F.count(stay).alias("n_departed"),
        F.avg(stay).alias("avg_stay"),
        F.min(stay).cast("int").alias("min_stay"),
        F.max(stay).cast("int").alias("max_stay"),
    )


def stay_length_by_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average, minimum and maximum stay per visa type and year, for arrivals with a departure."""
    return stay_by_visa(fact_from_sources(spark, source_dir))


def exact_percentiles(df: DataFrame, group: str, value: str, fractions: dict[str, tuple[int, int]]) -> DataFrame:
    """Exact discrete percentiles: for each name, the smallest value with at least num/den of rows <= it.

    Values are counted per group first, so the running sum runs over distinct values only.
    Integer arithmetic decides the threshold exactly.
    """
    counts = df.groupBy(group, value).agg(_rows().alias("_n"))
    w = Window.partitionBy(group).orderBy(value)
    cum = counts.select(
        group,
        value,
        F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.sum("_n").over(Window.partitionBy(group)).alias("_total"),
    )
    aggs = [F.max("_total").alias("n")]
    for name, (num, den) in fractions.items():
        aggs.append(F.min(F.when(F.col("_cum") * den >= F.col("_total") * num, F.col(value))).alias(name))
    return cum.groupBy(group).agg(*aggs)


def stay_percentiles_by_residence(fact: DataFrame, dim_cit_res: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of stays per residence code, with its label."""
    stays = fact.select("res", stay_days().alias("stay")).where(F.col("stay").isNotNull())
    pct = exact_percentiles(stays, "res", "stay", {"p50": (1, 2), "p90": (9, 10)})
    labeled = label_residence(pct, dim_cit_res)
    return labeled.select("res", "res_desc", F.col("n").alias("n_stays"), F.col("p50").cast("int"), F.col("p90").cast("int"))


def stay_length_percentiles_by_residence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median and 90th percentile of stay length per country of residence."""
    return stay_percentiles_by_residence(fact_from_sources(spark, source_dir), dim_from_sources(spark, source_dir, "dim_cit_res"))


def age_bands(fact: DataFrame, dim_visa: DataFrame, width: int = 10) -> DataFrame:
    """Arrivals per visa label and age band (ages below zero left out)."""
    band = (F.floor(F.col("age") / width) * width).cast("int")
    counted = fact.where(F.col("age") >= 0).groupBy("visa_code", band.alias("band_start")).agg(_rows().alias("arrivals"))
    labeled = label_visa(counted, dim_visa)
    return labeled.groupBy("visa_desc", "band_start").agg(F.sum("arrivals").cast("bigint").alias("arrivals"))


def age_bands_by_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per ten-year age band and visa category label."""
    return age_bands(fact_from_sources(spark, source_dir), dim_from_sources(spark, source_dir, "dim_visa"))


def share_within(counts: DataFrame, count_col: str, *within: str) -> Column:
    """``count_col`` divided by its total within the given key columns (a window over aggregated rows)."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*within))


def gender_mix(fact: DataFrame) -> DataFrame:
    """Arrivals per (residence, gender) and the gender's share of the residence's arrivals."""
    counts = fact.groupBy("res", "gender").agg(_rows().alias("arrivals"))
    return counts.withColumn("share", share_within(counts, "arrivals", "res"))


def gender_mix_by_residence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per country of residence and recorded gender, with each gender's share."""
    return gender_mix(fact_from_sources(spark, source_dir))


def arrivals_per_resident(fact: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Arrivals per destination state against the summed population of its surveyed cities."""
    arrivals = fact.groupBy("us_address_state").agg(_rows().alias("arrivals"))
    population = (
        demographics_per_city(dim_city)
        .groupBy(F.col("_state_code").alias("_pop_state"))
        .agg(F.sum("total_population").cast("bigint").alias("population"))
    )
    joined = left_lookup(arrivals, F.col("us_address_state"), population, "_pop_state")
    per_1000 = F.when(F.col("population") != 0, F.col("arrivals") * 1000.0 / F.col("population"))
    return joined.select("us_address_state", "arrivals", "population", per_1000.alias("per_1000"))


def arrivals_per_resident_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per thousand residents of the destination state."""
    return arrivals_per_resident(fact_from_sources(spark, source_dir), dim_from_sources(spark, source_dir, "dim_city_demos"))


AIR = 1


def airline_share(fact: DataFrame) -> DataFrame:
    """Each carrier's arrivals and share of air arrivals per (year, month)."""
    counts = fact.where(F.col("arrival_mode") == AIR).groupBy("year", "month", "airline").agg(_rows().alias("arrivals"))
    return counts.withColumn("share", share_within(counts, "arrivals", "year", "month"))


def airline_monthly_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each carrier's share of air arrivals per month."""
    return airline_share(fact_from_sources(spark, source_dir))


def daily_port_counts(fact: DataFrame) -> DataFrame:
    """Arrivals per (port, arrival_date)."""
    return fact.groupBy("port", "arrival_date").agg(_rows().alias("arrivals"))


def rolling_daily(fact: DataFrame, days: int = 7) -> DataFrame:
    """Daily arrivals per port and the trailing ``days``-day average (missing days count as zero)."""
    daily = daily_port_counts(fact).withColumn("_day", F.unix_date("arrival_date"))
    w = Window.partitionBy("port").orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select("port", "arrival_date", "arrivals", (F.sum("arrivals").over(w) / float(days)).alias("rolling_7d"))


def port_daily_rolling_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily arrivals per port with the trailing seven-day average."""
    return rolling_daily(fact_from_sources(spark, source_dir))


def month_over_month(fact: DataFrame, first: tuple[int, int] = (2016, 1), last: tuple[int, int] = (2017, 12)) -> DataFrame:
    """Monthly arrivals per port against the preceding calendar month, within [first, last]."""
    year, month = F.year("arrival_date"), F.month("arrival_date")
    index = year * 12 + month - 1
    lo, hi = first[0] * 12 + first[1] - 1, last[0] * 12 + last[1] - 1
    monthly = (
        fact.where(index.between(lo, hi))
        .groupBy("port", year.alias("year"), month.alias("month"))
        .agg(_rows().alias("arrivals"))
        .withColumn("_m", F.col("year") * 12 + F.col("month") - 1)
    )
    prev_window = Window.partitionBy("port").orderBy("_m").rangeBetween(-1, -1)
    prev = F.when(F.col("_m") > lo, F.coalesce(F.sum("arrivals").over(prev_window), F.lit(0)).cast("bigint"))
    out = monthly.withColumn("prev_arrivals", prev).withColumn("change", F.col("arrivals") - F.col("prev_arrivals"))
    pct = F.when(F.col("prev_arrivals") != 0, F.col("change") / F.col("prev_arrivals"))
    return out.select("port", "year", "month", "arrivals", "prev_arrivals", "change", pct.alias("pct_change"))


def port_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change in monthly arrivals per port against the preceding calendar month."""
    return month_over_month(fact_from_sources(spark, source_dir))


def weekday_profile(fact: DataFrame) -> DataFrame:
    """Arrivals per port and weekday (1 Monday to 7 Sunday), with the weekday's share of the port."""
    counts = fact.groupBy("port", (F.weekday("arrival_date") + 1).alias("weekday")).agg(_rows().alias("arrivals"))
    return counts.withColumn("share", share_within(counts, "arrivals", "port"))


def port_weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per port and day of the week, with each weekday's share."""
    return weekday_profile(fact_from_sources(spark, source_dir))


def by_airport_region(fact: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """Arrivals and distinct ports per region of the airport serving the port (NULL: no airport)."""
    per_port = fact.groupBy("port").agg(_rows().alias("_n"))
    located = left_lookup(per_port, F.col("port"), airport_per_code(dim_airport), "_iata_key")
    return located.groupBy("airport_region").agg(
        F.sum("_n").cast("bigint").alias("arrivals"), F.count_distinct("port").alias("ports")
    )


def arrivals_by_airport_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per region of the airport serving the port of entry."""
    return by_airport_region(fact_from_sources(spark, source_dir), dim_from_sources(spark, source_dir, "dim_airport_codes"))


def port_month_counts(fact: DataFrame, dim_port: DataFrame) -> DataFrame:
    """Arrivals and distinct travellers per (port, year, month), with the port's city and state."""
    counts = fact.groupBy("port", "year", "month").agg(
        _rows().alias("arrivals"), F.count_distinct("admission_number").alias("travellers")
    )
    labeled = label_port(counts, dim_port)
    return labeled.select("port", "year", "month", "port_city", "port_state", "arrivals", "travellers")


def arrivals_by_port_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals and distinct admission numbers per port and month, with the port's city and state."""
    return port_month_counts(fact_from_sources(spark, source_dir), dim_from_sources(spark, source_dir, "dim_port"))


def residence_year(fact: DataFrame, dim_cit_res: DataFrame) -> DataFrame:
    """Arrivals per (residence, year), the residence label, and its share of the year."""
    counts = fact.groupBy("res", "year").agg(_rows().alias("arrivals"))
    counts = counts.withColumn("share", share_within(counts, "arrivals", "year"))
    return label_residence(counts, dim_cit_res).select("res", "year", "res_desc", "arrivals", "share")


def arrivals_by_residence_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per country of residence and year, with the label and the share of the year."""
    return residence_year(fact_from_sources(spark, source_dir), dim_from_sources(spark, source_dir, "dim_cit_res"))


def top_ports(fact: DataFrame, dim_port: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest ports per year (ties by port code), with their city and state."""
    counts = fact.groupBy("year", "port").agg(_rows().alias("arrivals"))
    order = Window.partitionBy("year").orderBy(F.col("arrivals").desc(), F.col("port").asc_nulls_last())
    ranked = counts.withColumn("port_rank", F.row_number().over(order)).where(F.col("port_rank") <= k)
    labeled = label_port(ranked, dim_port)
    return labeled.select("year", "port_rank", "port", "port_city", "port_state", "arrivals")


def top_ports_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten busiest ports of entry in each year."""
    return top_ports(fact_from_sources(spark, source_dir), dim_from_sources(spark, source_dir, "dim_port"))


def top_residences(fact: DataFrame, dim_cit_res: DataFrame, k: int = 5) -> DataFrame:
    """Per port, the ``k`` residence codes sending most arrivals, with their share of the port."""
    counts = fact.groupBy("port", "res").agg(_rows().alias("arrivals"))
    counts = counts.withColumn("share_of_port", share_within(counts, "arrivals", "port"))
    order = Window.partitionBy("port").orderBy(F.col("arrivals").desc(), F.col("res").asc_nulls_last())
    ranked = counts.withColumn("res_rank", F.row_number().over(order)).where(F.col("res_rank") <= k)
    labeled = label_residence(ranked, dim_cit_res)
    return labeled.select("port", "res_rank", "res", "res_desc", "arrivals", "share_of_port")


def top_residences_per_port(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every port, the five countries of residence sending the most arrivals."""
    return top_residences(fact_from_sources(spark, source_dir), dim_from_sources(spark, source_dir, "dim_cit_res"))


def rollup_year_visa_mode(fact: DataFrame, dim_visa: DataFrame, dim_mode: DataFrame) -> DataFrame:
    """Arrival counts at four levels: (year, visa, mode), (year, visa), year, and the grand total."""
    base = summarize_arrivals(fact, dim_visa, dim_mode)
    rolled = base.rollup("year", "visa_desc", "arrival_mode_desc").agg(
        F.sum("arrivals").cast("bigint").alias("arrivals"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "year", "visa_desc", "arrival_mode_desc", "arrivals")


def arrivals_rollup_year_visa_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival counts with subtotals per year and visa label, per year, and overall."""
    return rollup_year_visa_mode(
        fact_from_sources(spark, source_dir),
        dim_from_sources(spark, source_dir, "dim_visa"),
        dim_from_sources(spark, source_dir, "dim_mode"),
    )


MONTHS = list(range(1, 13))


def residence_months(fact: DataFrame, dim_cit_res: DataFrame) -> DataFrame:
    """One row per residence code: arrivals in each calendar month (both years together) and in total."""
    wide = fact.groupBy("res").pivot("month", MONTHS).agg(_rows())
    months = [F.coalesce(F.col(str(m)), F.lit(0)).cast("bigint").alias(f"m{m:02d}") for m in MONTHS]
    wide = wide.select("res", *months)
    total = sum((F.col(f"m{m:02d}") for m in MONTHS), F.lit(0)).cast("bigint")
    labeled = label_residence(wide.withColumn("total", total), dim_cit_res)
    return labeled.select("res", "res_desc", *[f"m{m:02d}" for m in MONTHS], "total")


def residence_month_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """A wide table of arrivals per country of residence with one column per calendar month."""
    return residence_months(fact_from_sources(spark, source_dir), dim_from_sources(spark, source_dir, "dim_cit_res"))


def travellers_by_port(fact: DataFrame) -> DataFrame:
    """Exact distinct admission numbers and rows per (port, year)."""
    return fact.groupBy("port", "year").agg(F.count_distinct("admission_number").alias("travellers"), _rows().alias("arrivals"))


def distinct_travellers_by_port(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact number of distinct admission numbers arriving at each port each year."""
    return travellers_by_port(fact_from_sources(spark, source_dir))


# Reference SQL (DuckDB) for the reports.
def _with(extra: str = "") -> str:
    from starmart.plans.star import _label_ctes

    return f"WITH {_label_ctes()}{extra}\n"


_STAY_SQL = (
    "CASE WHEN f.departure_date <> '01-01-1901' AND CAST(f.departure_date AS DATE) >= f.arrival_date "
    "THEN datediff('day', f.arrival_date, CAST(f.departure_date AS DATE)) END"
)

STAY_LENGTH_BY_VISA_SQL = _with() + f"""
SELECT year, visa_type, count(*) AS n_arrivals, count(stay) AS n_departed, avg(stay) AS avg_stay,
       CAST(min(stay) AS INTEGER) AS min_stay, CAST(max(stay) AS INTEGER) AS max_stay
FROM (SELECT f.*, {_STAY_SQL} AS stay FROM fact f) GROUP BY ALL
"""

STAY_LENGTH_PERCENTILES_BY_RESIDENCE_SQL = _with(
    f", stays AS (SELECT f.res, {_STAY_SQL} AS stay FROM fact f)"
) + """
SELECT s.res, r.res_desc, count(*) AS n_stays,
       CAST(quantile_disc(stay, 0.5) AS INTEGER) AS p50, CAST(quantile_disc(stay, 0.9) AS INTEGER) AS p90
FROM stays s LEFT JOIN res_l r ON CAST(s.res AS VARCHAR) = r.k
WHERE stay IS NOT NULL GROUP BY s.res, r.res_desc
"""

AGE_BANDS_BY_VISA_SQL = _with() + """
SELECT v.visa_desc, CAST(floor(f.age / 10) * 10 AS INTEGER) AS band_start, count(*) AS arrivals
FROM fact f LEFT JOIN visa_l v ON CAST(f.visa_code AS VARCHAR) = v.k
WHERE f.age >= 0 GROUP BY ALL
"""

GENDER_MIX_BY_RESIDENCE_SQL = _with() + """
SELECT res, gender, count(*) AS arrivals, count(*) / sum(count(*)) OVER (PARTITION BY res) AS share
FROM fact GROUP BY res, gender
"""


def _population_sql() -> str:
    from starmart.plans.star import _city_figures_sql

    return f", pop AS (SELECT _state_code, CAST(sum(total_population) AS BIGINT) AS population FROM ({_city_figures_sql()}) GROUP BY 1)"


ARRIVALS_PER_RESIDENT_BY_STATE_SQL = _with(_population_sql()) + """
SELECT a.us_address_state, a.arrivals, p.population,
       CASE WHEN p.population <> 0 THEN a.arrivals * 1000.0 / p.population END AS per_1000
FROM (SELECT us_address_state, count(*) AS arrivals FROM fact GROUP BY 1) a
LEFT JOIN pop p ON a.us_address_state = p._state_code
"""

AIRLINE_MONTHLY_SHARE_SQL = _with() + """
SELECT year, month, airline, count(*) AS arrivals,
       count(*) / sum(count(*)) OVER (PARTITION BY year, month) AS share
FROM fact WHERE arrival_mode = 1 GROUP BY year, month, airline
"""

PORT_DAILY_ROLLING_AVERAGE_SQL = _with() + """
SELECT d.port, d.arrival_date, d.arrivals,
       (SELECT sum(e.arrivals) FROM (SELECT port, arrival_date, count(*) AS arrivals FROM fact GROUP BY 1, 2) e
        WHERE e.port = d.port AND e.arrival_date BETWEEN d.arrival_date - INTERVAL 6 DAY AND d.arrival_date) / 7.0 AS rolling_7d
FROM (SELECT port, arrival_date, count(*) AS arrivals FROM fact GROUP BY 1, 2) d
"""

PORT_MONTH_OVER_MONTH_SQL = _with(
    ", m AS (SELECT port, year(arrival_date) AS year, month(arrival_date) AS month, count(*) AS arrivals FROM fact "
    "WHERE arrival_date >= DATE '2016-01-01' AND arrival_date < DATE '2018-01-01' GROUP BY 1, 2, 3)"
) + """
SELECT m.port, m.year, m.month, m.arrivals,
       CASE WHEN m.year = 2016 AND m.month = 1 THEN NULL ELSE COALESCE(p.arrivals, 0) END AS prev_arrivals,
       m.arrivals - (CASE WHEN m.year = 2016 AND m.month = 1 THEN NULL ELSE COALESCE(p.arrivals, 0) END) AS change,
       CASE WHEN COALESCE(p.arrivals, 0) <> 0 AND NOT (m.year = 2016 AND m.month = 1)
            THEN (m.arrivals - p.arrivals) / p.arrivals END AS pct_change
FROM m LEFT JOIN m p ON p.port = m.port AND p.year * 12 + p.month = m.year * 12 + m.month - 1
"""

PORT_WEEKDAY_PROFILE_SQL = _with() + """
SELECT port, isodow(arrival_date) AS weekday, count(*) AS arrivals,
       count(*) / sum(count(*)) OVER (PARTITION BY port) AS share
FROM fact GROUP BY port, isodow(arrival_date)
"""


def _airport_ctes() -> str:
    from starmart.plans.star import _airport_sql

    return f", airport AS ({_airport_sql()})"


ARRIVALS_BY_AIRPORT_REGION_SQL = _with(_airport_ctes()) + """
SELECT a.airport_region, count(*) AS arrivals, count(DISTINCT f.port) AS ports
FROM fact f LEFT JOIN airport a ON f.port = a._iata_key GROUP BY 1
"""

ARRIVALS_BY_PORT_MONTH_SQL = _with() + """
SELECT f.port, f.year, f.month, p.port_city, p.port_state, count(*) AS arrivals,
       count(DISTINCT f.admission_number) AS travellers
FROM fact f LEFT JOIN port_l p ON f.port = p._port_key GROUP BY ALL
"""

ARRIVALS_BY_RESIDENCE_YEAR_SQL = _with() + """
SELECT f.res, f.year, r.res_desc, count(*) AS arrivals,
       count(*) / sum(count(*)) OVER (PARTITION BY f.year) AS share
FROM fact f LEFT JOIN res_l r ON CAST(f.res AS VARCHAR) = r.k GROUP BY f.res, f.year, r.res_desc
"""

TOP_PORTS_PER_YEAR_SQL = _with() + """
SELECT t.year, t.port_rank, t.port, p.port_city, p.port_state, t.arrivals FROM (
  SELECT year, port, count(*) AS arrivals,
         row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, port) AS port_rank
  FROM fact GROUP BY year, port) t
LEFT JOIN port_l p ON t.port = p._port_key WHERE t.port_rank <= 10
"""

TOP_RESIDENCES_PER_PORT_SQL = _with() + """
SELECT t.port, t.res_rank, t.res, r.res_desc, t.arrivals, t.share_of_port FROM (
  SELECT port, res, count(*) AS arrivals,
         count(*) / sum(count(*)) OVER (PARTITION BY port) AS share_of_port,
         row_number() OVER (PARTITION BY port ORDER BY count(*) DESC, res) AS res_rank
  FROM fact GROUP BY port, res) t
LEFT JOIN res_l r ON CAST(t.res AS VARCHAR) = r.k WHERE t.res_rank <= 5
"""

ARRIVALS_ROLLUP_YEAR_VISA_MODE_SQL = _with(
    ", labeled AS (SELECT f.year, v.visa_desc, m.arrival_mode_desc FROM fact f "
    "LEFT JOIN visa_l v ON CAST(f.visa_code AS VARCHAR) = v.k LEFT JOIN mode_l m ON CAST(f.arrival_mode AS VARCHAR) = m.k)"
) + """
SELECT 3 AS level, year, visa_desc, arrival_mode_desc, count(*) AS arrivals FROM labeled GROUP BY ALL
UNION ALL SELECT 2, year, visa_desc, NULL, count(*) FROM labeled GROUP BY year, visa_desc
UNION ALL SELECT 1, year, NULL, NULL, count(*) FROM labeled GROUP BY year
UNION ALL SELECT 0, NULL, NULL, NULL, count(*) FROM labeled
"""

RESIDENCE_MONTH_PIVOT_SQL = _with() + "SELECT f.res, r.res_desc, " + ", ".join(
    f"count(*) FILTER (WHERE f.month = {m}) AS m{m:02d}" for m in range(1, 13)
) + """, count(*) AS total
FROM fact f LEFT JOIN res_l r ON CAST(f.res AS VARCHAR) = r.k GROUP BY f.res, r.res_desc
"""

DISTINCT_TRAVELLERS_BY_PORT_SQL = _with() + """
SELECT port, year, count(DISTINCT admission_number) AS travellers, count(*) AS arrivals FROM fact GROUP BY ALL
"""
