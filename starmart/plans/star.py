"""Star lookups over the arrivals fact and the flagship summary.

Fact codes are integers while dimension keys are untrimmed text, so keys are compared as decimal
text against white-space-stripped dimension keys.  Each dimension is first reduced to one row per
key (its lowest label), which keeps every fact row exactly once; the reduced dimensions are small
and are broadcast after a size check, so labelling the fact needs no shuffle of the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import strip_whitespace
from starmart.operators.lookup import broadcast_if_small, left_lookup, lowest_label_per_key
from starmart.plans.arrivals import FACT_ARRIVALS_SQL, FACT_COLUMNS, fact_from_sources
from starmart.plans.dimensions import dim_from_sources

LABEL_COLUMNS = ("arrival_mode_desc", "visa_desc", "state_desc", "port_city", "port_state", "city_desc", "res_desc")


def mode_labels(dim_mode: DataFrame) -> DataFrame:
    """``_mode_key, arrival_mode_desc``: one row per stripped mode code."""
    return lowest_label_per_key(dim_mode, "arrival_mode", ["arrival_mode_desc"], "_mode_key", ["arrival_mode_desc"])


def visa_labels(dim_visa: DataFrame) -> DataFrame:
    """``_visa_key, visa_desc``: one row per stripped visa code."""
    return lowest_label_per_key(dim_visa, "visa_code", ["visa_desc"], "_visa_key", ["visa_desc"])


def state_labels(dim_state: DataFrame) -> DataFrame:
    """``_state_key, state_desc``: one row per stripped state code."""
    return lowest_label_per_key(dim_state, "us_address_state", ["state_desc"], "_state_key", ["state_desc"])


def port_labels(dim_port: DataFrame) -> DataFrame:
    """``_port_key, port_city, port_state``: the lowest (city, state) per stripped port code."""
    return lowest_label_per_key(dim_port, "port", ["city", "state"], "_port_key", ["port_city", "port_state"])


def residence_labels(dim_cit_res: DataFrame, key_alias: str, label_alias: str) -> DataFrame:
    """``key_alias, label_alias``: one row per stripped residence code."""
    return lowest_label_per_key(dim_cit_res, "city_res", ["city_res_desc"], key_alias, [label_alias])


def label_mode(fact: DataFrame, dim_mode: DataFrame) -> DataFrame:
    """Add ``arrival_mode_desc``."""
    return left_lookup(fact, F.col("arrival_mode").cast("string"), mode_labels(dim_mode), "_mode_key")


def label_visa(fact: DataFrame, dim_visa: DataFrame) -> DataFrame:
    """Add ``visa_desc``."""
    return left_lookup(fact, F.col("visa_code").cast("string"), visa_labels(dim_visa), "_visa_key")


def label_state(fact: DataFrame, dim_state: DataFrame) -> DataFrame:
    """Add ``state_desc``."""
    return left_lookup(fact, F.col("us_address_state"), state_labels(dim_state), "_state_key")


def label_port(fact: DataFrame, dim_port: DataFrame) -> DataFrame:
    """Add ``port_city`` and ``port_state``."""
    return left_lookup(fact, F.col("port"), port_labels(dim_port), "_port_key")


def label_residence(fact: DataFrame, dim_cit_res: DataFrame) -> DataFrame:
    """Add ``res_desc`` (residence code)."""
    return left_lookup(fact, F.col("res").cast("string"), residence_labels(dim_cit_res, "_res_key", "res_desc"), "_res_key")


def label_citizenship(fact: DataFrame, dim_cit_res: DataFrame) -> DataFrame:
    """Add ``city_desc`` (citizenship code, which shares the residence code list)."""
    return left_lookup(fact, F.col("city"), residence_labels(dim_cit_res, "_city_key", "city_desc"), "_city_key")


def star_lookup_frame(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Every fact row once, with its seven labels; unmatched codes get NULL labels."""
    out = label_mode(fact, dims["dim_mode"])
    out = label_visa(out, dims["dim_visa"])
    out = label_state(out, dims["dim_state"])
    out = label_port(out, dims["dim_port"])
    out = label_citizenship(out, dims["dim_cit_res"])
    out = label_residence(out, dims["dim_cit_res"])
    return out.select(*FACT_COLUMNS, *LABEL_COLUMNS)


def airport_per_code(dim_airport: DataFrame) -> DataFrame:
    """One airport per three-letter code: the lowest ``ident``; the ``'XXX'`` marker never matches."""
    best = F.min_by(
        F.struct(
            F.col("ident").alias("airport_ident"),
            F.col("name").alias("airport_name"),
            F.col("type").alias("airport_type"),
            F.col("iso_region").alias("airport_region"),
            F.col("municipality").alias("airport_municipality"),
            F.col("elevation_ft").alias("airport_elevation_ft"),
        ),
        F.col("ident"),
    )
    reduced = (
        dim_airport.where((F.col("iata_code") != "XXX") & F.col("ident").isNotNull())
        .groupBy(F.col("iata_code").alias("_iata_key"))
        .agg(best.alias("_a"))
    )
    return reduced.select("_iata_key", "_a.*")


AIRPORT_COLUMNS = (
    "airport_ident",
    "airport_name",
    "airport_type",
    "airport_region",
    "airport_municipality",
    "airport_elevation_ft",
)


def star_airport_lookup_frame(fact: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """Every fact row once, with the details of the airport whose IATA code equals its port."""
    out = left_lookup(fact, F.col("port"), airport_per_code(dim_airport), "_iata_key")
    return out.select(*FACT_COLUMNS, *AIRPORT_COLUMNS)


def demographics_per_city(dim_city: DataFrame) -> DataFrame:
    """One row per (upper-cased stripped city, state code), each figure its maximum over the city's rows."""
    return (
        dim_city.where(F.col("city").isNotNull())
        .groupBy(F.upper(strip_whitespace("city")).alias("_city_key"), F.col("state_code").alias("_state_code"))
        .agg(
            F.max("median_age").alias("median_age"),
            F.max("total_population").alias("total_population"),
            F.max("num_foreign_born").alias("num_foreign_born"),
            F.max("avg_hhd_size").alias("avg_hhd_size"),
        )
    )


DEMOGRAPHIC_COLUMNS = ("port_city", "port_state", "median_age", "total_population", "num_foreign_born", "avg_hhd_size")


def star_demographics_lookup_frame(fact: DataFrame, dim_port: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Every fact row once, with figures of the city its port lies in (matched through the port label)."""
    with_port = label_port(fact, dim_port)
    cities = broadcast_if_small(demographics_per_city(dim_city))
    cond = (F.upper(with_port["port_city"]) == cities["_city_key"]) & (with_port["port_state"] == cities["_state_code"])
    joined = with_port.join(cities, cond, "left")
    return joined.select(*FACT_COLUMNS, *DEMOGRAPHIC_COLUMNS)


def summarize_arrivals(fact: DataFrame, dim_visa: DataFrame, dim_mode: DataFrame) -> DataFrame:
    """Arrivals per (year, visa label, travel-mode label); unlabeled codes form a NULL-label group."""
    labeled = label_mode(label_visa(fact, dim_visa), dim_mode)
    return labeled.groupBy("year", "visa_desc", "arrival_mode_desc").agg(F.count(F.lit(1)).alias("arrivals"))


def mart_dims(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The code and port dimensions built from the raw tables of ``source_dir`` (lazy)."""
    names = ("dim_mode", "dim_visa", "dim_state", "dim_port", "dim_cit_res")
    return {n: dim_from_sources(spark, source_dir, n) for n in names}


def star_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact of ``source_dir`` with the labels of its mode, visa, state, port, citizenship and residence."""
    return star_lookup_frame(fact_from_sources(spark, source_dir), mart_dims(spark, source_dir))


def star_airport_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact of ``source_dir`` with the airport serving each port."""
    fact = fact_from_sources(spark, source_dir)
    return star_airport_lookup_frame(fact, dim_from_sources(spark, source_dir, "dim_airport_codes"))


def star_demographics_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact of ``source_dir`` with demographics of each port's city."""
    fact = fact_from_sources(spark, source_dir)
    return star_demographics_lookup_frame(
        fact, dim_from_sources(spark, source_dir, "dim_port"), dim_from_sources(spark, source_dir, "dim_city_demos")
    )


def star_arrivals_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many visitors arrived each year, by visa category and travel mode."""
    return summarize_arrivals(
        fact_from_sources(spark, source_dir),
        dim_from_sources(spark, source_dir, "dim_visa"),
        dim_from_sources(spark, source_dir, "dim_mode"),
    )


# Reference SQL (DuckDB).  Keys and labels are stripped of edge white space; the lowest label wins.
_STRIP = "regexp_replace({0}, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g')"


def _strip(expr: str) -> str:
    return _STRIP.format(expr)


def _labels_sql(dim_sql: str, key: str, label: str, key_alias: str, label_alias: str) -> str:
    return (
        f"SELECT {key_alias}, min({label_alias}) AS {label_alias} FROM ("
        f"SELECT {_strip(key)} AS {key_alias}, {_strip(label)} AS {label_alias} FROM ({dim_sql})) "
        f"WHERE {key_alias} IS NOT NULL GROUP BY {key_alias}"
    )


def _port_labels_sql() -> str:
    from starmart.plans.dimensions import DIM_PORT_SQL

    return (
        "SELECT _port_key, port_city, port_state FROM ("
        f"SELECT {_strip('port')} AS _port_key, {_strip('city')} AS port_city, {_strip('state')} AS port_state, "
        f"row_number() OVER (PARTITION BY {_strip('port')} ORDER BY {_strip('city')} NULLS LAST, {_strip('state')} NULLS LAST) AS _rn "
        f"FROM ({DIM_PORT_SQL}) WHERE port IS NOT NULL) WHERE _rn = 1"
    )


def _label_ctes() -> str:
    from starmart.plans.arrivals import FACT_ARRIVALS_SQL
    from starmart.plans.dimensions import DIM_CITY_RES_SQL, DIM_MODE_SQL, DIM_STATE_SQL, DIM_VISA_SQL

    return (
        f"fact AS ({FACT_ARRIVALS_SQL}),\n"
        f"mode_l AS ({_labels_sql(DIM_MODE_SQL, 'arrival_mode', 'arrival_mode_desc', 'k', 'arrival_mode_desc')}),\n"
        f"visa_l AS ({_labels_sql(DIM_VISA_SQL, 'visa_code', 'visa_desc', 'k', 'visa_desc')}),\n"
        f"state_l AS ({_labels_sql(DIM_STATE_SQL, 'us_address_state', 'state_desc', 'k', 'state_desc')}),\n"
        f"res_l AS ({_labels_sql(DIM_CITY_RES_SQL, 'city_res', 'city_res_desc', 'k', 'res_desc')}),\n"
        f"port_l AS ({_port_labels_sql()})"
    )


FACT_COLUMN_LIST = ", ".join(f"f.{c}" for c in FACT_COLUMNS)

STAR_LOOKUP_SQL = f"""
WITH {_label_ctes()}
SELECT {FACT_COLUMN_LIST}, m.arrival_mode_desc, v.visa_desc, s.state_desc, p.port_city, p.port_state,
       c.res_desc AS city_desc, r.res_desc
FROM fact f
LEFT JOIN mode_l m ON CAST(f.arrival_mode AS VARCHAR) = m.k
LEFT JOIN visa_l v ON CAST(f.visa_code AS VARCHAR) = v.k
LEFT JOIN state_l s ON f.us_address_state = s.k
LEFT JOIN port_l p ON f.port = p._port_key
LEFT JOIN res_l c ON f.city = c.k
LEFT JOIN res_l r ON CAST(f.res AS VARCHAR) = r.k
"""

STAR_ARRIVALS_SUMMARY_SQL = f"""
WITH {_label_ctes()}
SELECT f.year, v.visa_desc, m.arrival_mode_desc, count(*) AS arrivals
FROM fact f
LEFT JOIN mode_l m ON CAST(f.arrival_mode AS VARCHAR) = m.k
LEFT JOIN visa_l v ON CAST(f.visa_code AS VARCHAR) = v.k
GROUP BY ALL
"""


def _airport_sql() -> str:
    from starmart.plans.dimensions import DIM_AIRPORT_SQL

    return (
        "SELECT iata_code AS _iata_key, ident AS airport_ident, name AS airport_name, type AS airport_type, "
        "iso_region AS airport_region, municipality AS airport_municipality, elevation_ft AS airport_elevation_ft FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY iata_code ORDER BY ident) AS _rn FROM ({DIM_AIRPORT_SQL}) "
        "WHERE iata_code <> 'XXX' AND ident IS NOT NULL) WHERE _rn = 1"
    )


STAR_AIRPORT_LOOKUP_SQL = f"""
WITH fact AS ({FACT_ARRIVALS_SQL}), airport AS ({_airport_sql()})
SELECT {FACT_COLUMN_LIST}, a.airport_ident, a.airport_name, a.airport_type, a.airport_region,
       a.airport_municipality, a.airport_elevation_ft
FROM fact f LEFT JOIN airport a ON f.port = a._iata_key
"""


def _city_figures_sql() -> str:
    from starmart.plans.dimensions import DIM_CITY_DEMOGRAPHICS_SQL

    return (
        f"SELECT upper({_strip('city')}) AS _city_key, state_code AS _state_code, max(median_age) AS median_age, "
        "max(total_population) AS total_population, max(num_foreign_born) AS num_foreign_born, "
        f"max(avg_hhd_size) AS avg_hhd_size FROM ({DIM_CITY_DEMOGRAPHICS_SQL}) WHERE city IS NOT NULL GROUP BY ALL"
    )


STAR_DEMOGRAPHICS_LOOKUP_SQL = f"""
WITH {_label_ctes()}, cities AS ({_city_figures_sql()})
SELECT {FACT_COLUMN_LIST}, p.port_city, p.port_state, c.median_age, c.total_population, c.num_foreign_born, c.avg_hhd_size
FROM fact f
LEFT JOIN port_l p ON f.port = p._port_key
LEFT JOIN cities c ON upper(p.port_city) = c._city_key AND p.port_state = c._state_code
"""
