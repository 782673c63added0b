"""The seven dimensions of the arrivals mart and how each is built from its staged source.

Each builder is one projection over its source: no shuffle, one output row per input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from starmart.schemas import schema
from starmart.functions import (
    collapse_placeholders,
    fill_null,
    split_city_state,
    split_coordinates,
    split_key_value,
    strip_quotes,
    to_float,
    to_int,
)
from starmart.operators.columns import normalize_headers
from starmart.sources.readers import read_parquet

AIRPORT_SCHEMA = schema(
    "ident string, type string, name string, elevation_ft int, continent string, iso_country string, "
    "iso_region string, municipality string, gps_code string, iata_code string, local_code string, "
    "lon string, lat string"
)
CITY_DEMOGRAPHICS_SCHEMA = schema(
    "city string, state string, median_age float, male_population int, female_population int, "
    "total_population int, num_veterans int, num_foreign_born int, avg_hhd_size float, "
    "state_code string, race string"
)
PORT_SCHEMA = schema("port string, city string, state string")
CITY_RES_SCHEMA = schema("city_res string, city_res_desc string")
MODE_SCHEMA = schema("arrival_mode string, arrival_mode_desc string")
STATE_SCHEMA = schema("us_address_state string, state_desc string")
VISA_SCHEMA = schema("visa_code string, visa_desc string")

# Raw source table of each code list, and the two column names of the dimension built from it.
CODE_LISTS = {
    "residence": ("residence_codes", "city_res", "city_res_desc"),
    "state": ("state_codes", "us_address_state", "state_desc"),
    "mode": ("mode_codes", "arrival_mode", "arrival_mode_desc"),
    "visa": ("visa_codes", "visa_code", "visa_desc"),
}


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A raw source table stored as Parquet under ``source_dir``."""
    return read_parquet(spark, f"{source_dir.rstrip('/')}/{name}.parquet")


def convert_airports(staged: DataFrame) -> DataFrame:
    """Airports with integer elevation and coordinates split into lon and lat (no fills)."""
    lon, lat = split_coordinates("coordinates")
    return staged.select(
        "ident", "type", "name", to_int("elevation_ft").alias("elevation_ft"), "continent", "iso_country",
        "iso_region", "municipality", "gps_code", "iata_code", "local_code", lon.alias("lon"), lat.alias("lat"),
    )


def treat_missing_airports(converted: DataFrame) -> DataFrame:
    """The airport missing-value policy: five fills, and the ``'0'`` IATA placeholder as ``'XXX'``."""
    policy = {
        "elevation_ft": fill_null("elevation_ft", 0, "int"),
        "municipality": fill_null("municipality", "Unknown", "string"),
        "gps_code": fill_null("gps_code", "XXXX", "string"),
        "iata_code": collapse_placeholders("iata_code", ["0"], "XXX"),
        "local_code": fill_null("local_code", "XXX", "string"),
    }
    return converted.select(*[policy[c].alias(c) if c in policy else F.col(c) for c in converted.columns])


def build_dim_airport(staged: DataFrame) -> DataFrame:
    """Airports: integer elevation (junk and NULL give 0), fills, coordinates split into lon and lat."""
    return treat_missing_airports(convert_airports(staged))


def build_dim_city_demographics(staged: DataFrame) -> DataFrame:
    """City demographics: group count dropped, figures typed, missing counts and sizes zero-filled."""
    s = normalize_headers(staged)
    return s.select(
        "city",
        "state",
        to_float("median_age").alias("median_age"),
        fill_null(to_int("male_population"), 0, "int").alias("male_population"),
        fill_null(to_int("female_population"), 0, "int").alias("female_population"),
        to_int("total_population").alias("total_population"),
        fill_null(to_int("number_of_veterans"), 0, "int").alias("num_veterans"),
        fill_null(to_int("foreign_born"), 0, "int").alias("num_foreign_born"),
        fill_null(to_float("average_household_size"), 0.0, "float").alias("avg_hhd_size"),
        "state_code",
        "race",
    )


def build_dim_port(staged: DataFrame) -> DataFrame:
    """Ports: quotes stripped, label split into city and state, missing state ``'XX'``."""
    city, state = split_city_state(strip_quotes("city_state"))
    return staged.select(strip_quotes("port").alias("port"), city.alias("city"), state.alias("state"))


def build_code_dim(staged: DataFrame, key_name: str, label_name: str) -> DataFrame:
    """A code list's lines split at ``=`` into (code, label), quotes removed, nothing trimmed."""
    key, label = split_key_value("value")
    return staged.select(key.alias(key_name), label.alias(label_name))


def build_dim_city_res(staged: DataFrame) -> DataFrame:
    """Residence (and citizenship) codes and their descriptions."""
    return build_code_dim(staged, "city_res", "city_res_desc")


def build_dim_mode(staged: DataFrame) -> DataFrame:
    """Travel-mode codes and their descriptions."""
    return build_code_dim(staged, "arrival_mode", "arrival_mode_desc")


def build_dim_state(staged: DataFrame) -> DataFrame:
    """Destination-state codes and their descriptions."""
    return build_code_dim(staged, "us_address_state", "state_desc")


def build_dim_visa(staged: DataFrame) -> DataFrame:
    """Visa category codes and their descriptions."""
    return build_code_dim(staged, "visa_code", "visa_desc")


def dim_from_sources(spark: SparkSession, source_dir: str, dim_name: str) -> DataFrame:
    """A dimension built straight from its raw source table in ``source_dir`` (lazy)."""
    builders = {
        "dim_airport_codes": ("airport_codes", build_dim_airport),
        "dim_city_demos": ("city_demographics", build_dim_city_demographics),
        "dim_port": ("port_codes", build_dim_port),
        "dim_cit_res": ("residence_codes", build_dim_city_res),
        "dim_mode": ("mode_codes", build_dim_mode),
        "dim_state": ("state_codes", build_dim_state),
        "dim_visa": ("visa_codes", build_dim_visa),
    }
    if dim_name not in builders:
        raise ValueError(f"unknown dimension {dim_name!r}")
    source, builder = builders[dim_name]
    return builder(read_source(spark, source_dir, source))


def build_dim_airport_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The airport dimension built from the raw ``airport_codes`` table in ``source_dir``."""
    return dim_from_sources(spark, source_dir, "dim_airport_codes")


def build_dim_city_demographics_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The city demographics dimension built from ``city_demographics``."""
    return dim_from_sources(spark, source_dir, "dim_city_demos")


def build_dim_port_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The port dimension built from ``port_codes``."""
    return dim_from_sources(spark, source_dir, "dim_port")


def build_dim_city_res_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The residence dimension built from ``residence_codes``."""
    return dim_from_sources(spark, source_dir, "dim_cit_res")


def build_dim_mode_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The travel-mode dimension built from ``mode_codes``."""
    return dim_from_sources(spark, source_dir, "dim_mode")


def build_dim_state_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The destination-state dimension built from ``state_codes``."""
    return dim_from_sources(spark, source_dir, "dim_state")


def build_dim_visa_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The visa dimension built from ``visa_codes``."""
    return dim_from_sources(spark, source_dir, "dim_visa")


def _code_dim_sql(source: str, key: str, label: str) -> str:
    return (
        f"SELECT replace(string_split(value, '=')[1], '''', '') AS {key}, "
        f"replace(string_split(value, '=')[2], '''', '') AS {label} FROM {source}"
    )


# Reference SQL (DuckDB) for each dimension built from its raw table.
DIM_AIRPORT_SQL = """
SELECT ident, type, name,
       COALESCE(TRY_CAST(trunc(TRY_CAST(elevation_ft AS DECIMAL(38, 18))) AS INTEGER), 0) AS elevation_ft,
       continent, iso_country, iso_region,
       COALESCE(municipality, 'Unknown') AS municipality,
       COALESCE(gps_code, 'XXXX') AS gps_code,
       CASE WHEN iata_code IS NULL OR iata_code = '0' THEN 'XXX' ELSE iata_code END AS iata_code,
       COALESCE(local_code, 'XXX') AS local_code,
       string_split(coordinates, ',')[1] AS lon,
       string_split(coordinates, ',')[2] AS lat
FROM airport_codes
"""
DIM_CITY_DEMOGRAPHICS_SQL = """
SELECT city, state,
       TRY_CAST(median_age AS FLOAT) AS median_age,
       COALESCE(TRY_CAST(trunc(TRY_CAST(male_population AS DECIMAL(38, 18))) AS INTEGER), 0) AS male_population,
       COALESCE(TRY_CAST(trunc(TRY_CAST(female_population AS DECIMAL(38, 18))) AS INTEGER), 0) AS female_population,
       TRY_CAST(trunc(TRY_CAST(total_population AS DECIMAL(38, 18))) AS INTEGER) AS total_population,
       COALESCE(TRY_CAST(trunc(TRY_CAST(number_of_veterans AS DECIMAL(38, 18))) AS INTEGER), 0) AS num_veterans,
       COALESCE(TRY_CAST(trunc(TRY_CAST(foreign_born AS DECIMAL(38, 18))) AS INTEGER), 0) AS num_foreign_born,
       COALESCE(TRY_CAST(average_household_size AS FLOAT), CAST(0 AS FLOAT)) AS avg_hhd_size,
       state_code, race
FROM city_demographics
"""
DIM_PORT_SQL = """
SELECT replace(port, '''', '') AS port,
       string_split(replace(city_state, '''', ''), ',')[1] AS city,
       COALESCE(trim(string_split(replace(city_state, '''', ''), ',')[2]), 'XX') AS state
FROM port_codes
"""
DIM_CITY_RES_SQL = _code_dim_sql("residence_codes", "city_res", "city_res_desc")
DIM_MODE_SQL = _code_dim_sql("mode_codes", "arrival_mode", "arrival_mode_desc")
DIM_STATE_SQL = _code_dim_sql("state_codes", "us_address_state", "state_desc")
DIM_VISA_SQL = _code_dim_sql("visa_codes", "visa_code", "visa_desc")
