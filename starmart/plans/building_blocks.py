"""Single operators applied to whole source tables, one query each.

These show each building block on the real data: a scan, a sink, a column operator, a scalar
function or one step of a builder, over every row of the tables it names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import (
    collapse_placeholders,
    fill_null,
    fill_null_as_text,
    parse_date,
    sas_days_to_date,
    split_city_state,
    split_coordinates,
    split_key_value,
    strip_quotes,
)
from starmart.operators.columns import (
    cast_columns,
    drop_columns,
    filter_required,
    normalize_headers,
    rename_and_reorder,
    rename_in_place,
)
from starmart.operators.union import align_batch
from starmart.plans.arrivals import (
    DROPPED_ARRIVAL_COLUMNS,
    FACT_RENAMES,
    RAW_ARRIVALS_SCHEMA,
    SURPLUS_ARRIVAL_COLUMNS,
    arrival_mode_code,
    convert_arrivals,
    fact_from_sources,
    staged_from_sources,
    treat_missing_arrivals,
)
from starmart.plans.dimensions import CODE_LISTS, convert_airports, read_source, treat_missing_airports
from starmart.session import new_run_dir
from starmart.sources.readers import read_parquet
from starmart.sources.sinks import write_clustered, write_overwrite


def scan_parquet(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw arrivals batch as stored."""
    return read_parquet(spark, f"{source_dir.rstrip('/')}/arrival_records.parquet")


def scan_parquet_folders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every arrival batch found under the source folder, read as one table (one scan per schema)."""
    return staged_from_sources(spark, source_dir)


def union_by_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both arrival batches appended by position under the declared names, types widened."""
    return staged_from_sources(spark, source_dir)


def union_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """The drifted batch with its surplus columns dropped and columns named as declared, by position."""
    drift = read_source(spark, source_dir, "arrival_records_drift")
    return align_batch(drift, RAW_ARRIVALS_SCHEMA, SURPLUS_ARRIVAL_COLUMNS)


def sink_parquet_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged arrivals written twice to one place with overwrite, then read back: the rerun leaves one copy."""
    path = f"{new_run_dir(spark, 'sink')}/arrivals"
    staged = staged_from_sources(spark, source_dir)
    write_overwrite(staged, path)
    write_overwrite(staged, path)
    return read_parquet(spark, path)


def sink_hash_clustered(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact hash-clustered by filing day into at most 20 files, read back."""
    path = f"{new_run_dir(spark, 'sink')}/fact_arrivals"
    write_clustered(fact_from_sources(spark, source_dir), path, "date_file_added", 20)
    return read_parquet(spark, path)


def normalize_headers_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """City demographics with every space in a column name turned into ``_`` (case and hyphens kept)."""
    return normalize_headers(read_source(spark, source_dir, "city_demographics"))


def rename_and_reorder_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged arrivals with the fact's 22 renames; renamed columns first, in mapping order."""
    return rename_and_reorder(staged_from_sources(spark, source_dir), FACT_RENAMES)


def rename_in_place_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """City demographics with three figures renamed where they stand."""
    renames = {"number_of_veterans": "num_veterans", "foreign_born": "num_foreign_born", "average_household_size": "avg_hhd_size"}
    return rename_in_place(read_source(spark, source_dir, "city_demographics"), renames)


def drop_columns_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged arrivals without the four columns the fact does not carry."""
    return drop_columns(staged_from_sources(spark, source_dir), DROPPED_ARRIVAL_COLUMNS)


INTEGER_CODES = ("cicid", "i94yr", "i94mon", "i94res", "i94mode", "i94visa")


def cast_columns_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged arrivals with the record number and codes as integers (truncated; junk NULL)."""
    return cast_columns(staged_from_sources(spark, source_dir), INTEGER_CODES, "int")


def filter_required_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged arrivals whose travel mode converts to a value: the fact's only row filter."""
    return filter_required(staged_from_sources(spark, source_dir), arrival_mode_code())


TEXT_FILLS = {"i94addr": "XX", "visapost": "XXX", "entdepa": "X", "entdepd": "X", "matflag": "X", "fltno": "00000", "airline": "XX"}


def fill_nulls_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged arrivals with the fact's constant fills applied to the text columns, types kept."""
    staged = staged_from_sources(spark, source_dir)
    return staged.withColumns({c: fill_null(c, v, "string") for c, v in TEXT_FILLS.items()})


def fill_nulls_as_text_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record number with citizenship and birth year as integer text, markers where missing."""
    converted = convert_arrivals(staged_from_sources(spark, source_dir))
    return converted.select(
        "ID",
        fill_null_as_text("city", "X").alias("city"),
        fill_null_as_text("birth_year", "9999").alias("birth_year"),
        fill_null_as_text("departure_date", "01-01-1901").alias("departure_date"),
    )


def collapse_placeholders_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record number, raw gender, and gender with NULL, 'U' and 'X' collapsed to 'X'."""
    staged = staged_from_sources(spark, source_dir)
    return staged.select("cicid", "gender", collapse_placeholders("gender", ["U", "X"], "X").alias("gender_clean"))


def sas_days_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival and departure day numbers with the dates they stand for."""
    staged = staged_from_sources(spark, source_dir)
    return staged.select(
        "cicid", "arrdate", "depdate",
        sas_days_to_date("arrdate").alias("arrival_date"), sas_days_to_date("depdate").alias("departure_date"),
    )


def parse_date_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filing and admitted-until texts with the dates they read as (NULL when unreadable)."""
    staged = staged_from_sources(spark, source_dir)
    s = staged.schema
    return staged.select(
        "cicid", "dtadfile", "dtaddto",
        parse_date("dtadfile", "yyyyMMdd", s["dtadfile"].dataType).alias("filed"),
        parse_date("dtaddto", "ddMMyyyy", s["dtaddto"].dataType).alias("admitted_to"),
    )


def strip_quotes_ports(spark: SparkSession, source_dir: str) -> DataFrame:
    """The port list with every single quote removed."""
    ports = read_source(spark, source_dir, "port_codes")
    return ports.select(strip_quotes("port").alias("port"), strip_quotes("city_state").alias("city_state"))


def split_key_value_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line of the four code lists with its code and label."""
    parts = []
    for name, (table, _, _) in CODE_LISTS.items():
        key, label = split_key_value("value")
        parts.append(read_source(spark, source_dir, table).select(F.lit(name).alias("list_name"), "value", key.alias("code"), label.alias("label")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def split_coordinates_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each airport's coordinates text with longitude and latitude text."""
    lon, lat = split_coordinates("coordinates")
    return read_source(spark, source_dir, "airport_codes").select("ident", "coordinates", lon.alias("lon"), lat.alias("lat"))


def split_city_state_ports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each port label (quotes stripped) with its city and state."""
    ports = read_source(spark, source_dir, "port_codes")
    label = strip_quotes("city_state")
    city, state = split_city_state(label)
    return ports.select(strip_quotes("port").alias("port"), label.alias("city_state"), city.alias("city"), state.alias("state"))


def treat_missing_arrivals_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Converted arrivals after the missing-value policy (one row filter, 14 fills)."""
    return treat_missing_arrivals(convert_arrivals(staged_from_sources(spark, source_dir)))


def treat_missing_airports_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Converted airports after the airport missing-value policy (five fills)."""
    return treat_missing_airports(convert_airports(read_source(spark, source_dir, "airport_codes")))


# Reference SQL (DuckDB).
def _sql(module: str, name: str) -> str:
    import importlib

    return getattr(importlib.import_module(module), name)


SCAN_PARQUET_SQL = "SELECT * FROM arrival_records"
NORMALIZE_HEADERS_SQL = "SELECT * FROM city_demographics"
UNION_BY_POSITION_SQL = _sql("starmart.plans.arrivals", "STAGED_ARRIVALS_SQL")
UNION_SCHEMA_DRIFT_SQL = """
SELECT cicid, i94yr, i94mon, i94cit AS i94city, i94res, i94port, arrdate, i94mode, i94addr, depdate, i94bir, i94visa,
       "count", dtadfile, visapost, occup, entdepa, entdepd, entdepu, matflag, biryear, dtaddto, gender, insnum,
       airline, admnum, fltno, visatype
FROM arrival_records_drift
"""
SINK_HASH_CLUSTERED_SQL = _sql("starmart.plans.arrivals", "FACT_ARRIVALS_SQL")
STRIP_QUOTES_SQL = "SELECT replace(port, '''', '') AS port, replace(city_state, '''', '') AS city_state FROM port_codes"
SPLIT_COORDINATES_SQL = (
    "SELECT ident, coordinates, string_split(coordinates, ',')[1] AS lon, string_split(coordinates, ',')[2] AS lat FROM airport_codes"
)
SPLIT_CITY_STATE_SQL = """
SELECT replace(port, '''', '') AS port, replace(city_state, '''', '') AS city_state,
       string_split(replace(city_state, '''', ''), ',')[1] AS city,
       COALESCE(trim(string_split(replace(city_state, '''', ''), ',')[2]), 'XX') AS state
FROM port_codes
"""
SPLIT_KEY_VALUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS list_name, value, replace(string_split(value, '=')[1], '''', '') AS code, "
    f"replace(string_split(value, '=')[2], '''', '') AS label FROM {table}"
    for name, table in (("residence", "residence_codes"), ("state", "state_codes"), ("mode", "mode_codes"), ("visa", "visa_codes"))
)
TREAT_MISSING_ARRIVALS_SQL = _sql("starmart.plans.arrivals", "FACT_ARRIVALS_SQL")
TREAT_MISSING_AIRPORTS_SQL = _sql("starmart.plans.dimensions", "DIM_AIRPORT_SQL")
COLLAPSE_PLACEHOLDERS_SQL = f"""
SELECT cicid, gender, CASE WHEN gender IS NULL OR gender IN ('U', 'X') THEN 'X' ELSE gender END AS gender_clean
FROM ({UNION_BY_POSITION_SQL})
"""
DROP_COLUMNS_SQL = f"SELECT * EXCLUDE (\"count\", occup, entdepu, insnum) FROM ({UNION_BY_POSITION_SQL})"
FILTER_REQUIRED_SQL = f"SELECT * FROM ({UNION_BY_POSITION_SQL}) WHERE TRY_CAST(trunc(i94mode) AS INTEGER) IS NOT NULL"
CAST_COLUMNS_SQL = f"""
SELECT * REPLACE (TRY_CAST(trunc(cicid) AS INTEGER) AS cicid, TRY_CAST(trunc(i94yr) AS INTEGER) AS i94yr,
                  TRY_CAST(trunc(i94mon) AS INTEGER) AS i94mon, TRY_CAST(trunc(i94res) AS INTEGER) AS i94res,
                  TRY_CAST(trunc(i94mode) AS INTEGER) AS i94mode, TRY_CAST(trunc(i94visa) AS INTEGER) AS i94visa)
FROM ({UNION_BY_POSITION_SQL})
"""
SAS_DAYS_TO_DATE_SQL = f"""
SELECT cicid, arrdate, depdate, DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS arrival_date,
       DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER) AS departure_date
FROM ({UNION_BY_POSITION_SQL})
"""
_RENAMED = ", ".join(
    f'"{old}" AS {new}' for old, new in (
        ("cicid", "ID"), ("i94yr", "year"), ("i94mon", "month"), ("i94city", "city"), ("i94res", "res"), ("i94port", "port"),
        ("arrdate", "arrival_date"), ("i94mode", "arrival_mode"), ("i94addr", "us_address_state"), ("depdate", "departure_date"),
        ("i94bir", "age"), ("i94visa", "visa_code"), ("dtadfile", "date_file_added"), ("visapost", "loc_visa_issued"),
        ("entdepa", "arrival_flag"), ("entdepd", "departure_flag"), ("matflag", "match_flag"), ("biryear", "birth_year"),
        ("dtaddto", "date_admitted_to"), ("admnum", "admission_number"), ("fltno", "flight_number"), ("visatype", "visa_type"),
    )
)
RENAME_AND_REORDER_SQL = f'SELECT {_RENAMED}, "count", occup, entdepu, gender, insnum, airline FROM ({UNION_BY_POSITION_SQL})'
RENAME_IN_PLACE_SQL = """
SELECT city, state, median_age, male_population, female_population, total_population, number_of_veterans AS num_veterans,
       foreign_born AS num_foreign_born, average_household_size AS avg_hhd_size, state_code, race, "count"
FROM city_demographics
"""
FILL_NULLS_SQL = f"""
SELECT * REPLACE (COALESCE(i94addr, 'XX') AS i94addr, COALESCE(visapost, 'XXX') AS visapost, COALESCE(entdepa, 'X') AS entdepa,
                  COALESCE(entdepd, 'X') AS entdepd, COALESCE(matflag, 'X') AS matflag, COALESCE(fltno, '00000') AS fltno,
                  COALESCE(airline, 'XX') AS airline)
FROM ({UNION_BY_POSITION_SQL})
"""
FILL_NULLS_AS_TEXT_SQL = f"""
SELECT TRY_CAST(trunc(cicid) AS INTEGER) AS ID,
       COALESCE(CAST(TRY_CAST(trunc(i94city) AS INTEGER) AS VARCHAR), 'X') AS city,
       COALESCE(CAST(TRY_CAST(trunc(biryear) AS INTEGER) AS VARCHAR), '9999') AS birth_year,
       COALESCE(strftime(DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER), '%Y-%m-%d'), '01-01-1901') AS departure_date
FROM ({UNION_BY_POSITION_SQL})
"""
PARSE_DATE_SQL = f"""
SELECT cicid, dtadfile, dtaddto,
       CASE WHEN regexp_full_match(f, '[0-9]{{8}}') THEN CAST(try_strptime(f, '%Y%m%d') AS DATE) END AS filed,
       CASE WHEN regexp_full_match(a, '[0-9]{{8}}') THEN CAST(try_strptime(a, '%d%m%Y') AS DATE) END AS admitted_to
FROM (SELECT *, CASE WHEN regexp_full_match(dtadfile, '[0-9]{{1,7}}') THEN lpad(dtadfile, 8, '0') ELSE dtadfile END AS f,
             CASE WHEN regexp_full_match(dtaddto, '[0-9]{{1,7}}') THEN lpad(dtaddto, 8, '0') ELSE dtaddto END AS a
      FROM ({UNION_BY_POSITION_SQL}))
"""
