"""Raw arrivals: the declared schema, batch discovery and staging, and the arrivals fact builder.

The fact is built by one projection and one row filter over the staged rows, so Spark runs it as a
single stage with no shuffle; every conversion is a built-in expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import schema
from starmart.functions import (
    collapse_placeholders,
    date_text,
    fill_null,
    parse_date,
    sas_days_to_date,
    to_bigint,
    to_int,
)
from starmart.operators.union import union_by_position
from starmart.sources.readers import list_batch_folders, read_parquet, typed_empty_table

# The declared 28-column raw arrivals schema, in export order.
RAW_ARRIVALS_SCHEMA = schema(
    "cicid double, i94yr double, i94mon double, i94city double, i94res double, i94port string, "
    "arrdate double, i94mode double, i94addr string, depdate double, i94bir double, i94visa double, "
    "count double, dtadfile string, visapost string, occup string, entdepa string, entdepd string, "
    "entdepu string, matflag string, biryear double, dtaddto string, gender string, insnum string, "
    "airline string, admnum double, fltno string, visatype string"
)

# Columns some monthly exports add after ``count``; they are dropped before the union.
SURPLUS_ARRIVAL_COLUMNS = ("validres", "delete_days", "delete_mexl", "delete_dup", "delete_visa", "delete_recdup")

# Raw columns the fact does not carry.
DROPPED_ARRIVAL_COLUMNS = ("count", "occup", "entdepu", "insnum")

# Text written in place of a missing or unreadable date in the fact's text date columns.
MISSING_DATE = "01-01-1901"

FACT_SCHEMA = schema(
    "ID int, year int, month int, city string, res int, port string, arrival_date date, "
    "arrival_mode int, us_address_state string, departure_date string, age int, visa_code int, "
    "date_file_added string, loc_visa_issued string, arrival_flag string, departure_flag string, "
    "match_flag string, birth_year string, date_admitted_to string, admission_number bigint, "
    "flight_number string, visa_type string, gender string, airline string"
)

FACT_COLUMNS = tuple(FACT_SCHEMA.fieldNames())


def list_arrival_batches(spark: SparkSession, prefix: str) -> list[str]:
    """Batch folders (or files) directly under ``prefix``, in name order."""
    return list_batch_folders(spark, prefix)


def read_arrival_batches(spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
    """One lazy scan per distinct batch schema: batches exported alike are read together."""
    groups: dict[str, list[str]] = {}
    for p in paths:
        schema = read_parquet(spark, p).schema
        groups.setdefault(schema.json(), []).append(p)
    return [read_parquet(spark, *group) for group in groups.values()]


def staged_arrivals(spark: SparkSession, batch_paths: Sequence[str]) -> DataFrame:
    """All arrival batches as one uncleaned table under the declared schema (an empty one if none)."""
    if not batch_paths:
        return typed_empty_table(spark, RAW_ARRIVALS_SCHEMA)
    batches = read_arrival_batches(spark, batch_paths)
    return union_by_position(RAW_ARRIVALS_SCHEMA, batches, SURPLUS_ARRIVAL_COLUMNS)


def stage_arrival_frames(frames: Sequence[DataFrame]) -> DataFrame:
    """Stage already-opened batches (for example streaming sources) under the declared schema."""
    return union_by_position(RAW_ARRIVALS_SCHEMA, list(frames), SURPLUS_ARRIVAL_COLUMNS)


def arrival_mode_code() -> Column:
    """The converted travel mode; rows where it is NULL never enter the fact."""
    return to_int("i94mode")


def filing_date(col: str = "dtadfile", source_type=None) -> Column:
    """The day a record was filed, read as ``yyyyMMdd``; NULL when unreadable."""
    return parse_date(col, "yyyyMMdd", source_type)


# Raw column -> fact column, in fact order; ``gender`` and ``airline`` keep their names.
FACT_RENAMES = {
    "cicid": "ID",
    "i94yr": "year",
    "i94mon": "month",
    "i94city": "city",
    "i94res": "res",
    "i94port": "port",
    "arrdate": "arrival_date",
    "i94mode": "arrival_mode",
    "i94addr": "us_address_state",
    "depdate": "departure_date",
    "i94bir": "age",
    "i94visa": "visa_code",
    "dtadfile": "date_file_added",
    "visapost": "loc_visa_issued",
    "entdepa": "arrival_flag",
    "entdepd": "departure_flag",
    "matflag": "match_flag",
    "biryear": "birth_year",
    "dtaddto": "date_admitted_to",
    "admnum": "admission_number",
    "fltno": "flight_number",
    "visatype": "visa_type",
}


def converted_projection(staged: DataFrame) -> list[Column]:
    """The 24 fact columns renamed, cast and with dates converted, before any missing-value rule."""
    s = staged.schema
    return [
        to_int("cicid").alias("ID"),
        to_int("i94yr").alias("year"),
        to_int("i94mon").alias("month"),
        to_int("i94city").alias("city"),
        to_int("i94res").alias("res"),
        F.col("i94port").cast("string").alias("port"),
        sas_days_to_date("arrdate").alias("arrival_date"),
        arrival_mode_code().alias("arrival_mode"),
        F.col("i94addr").alias("us_address_state"),
        sas_days_to_date("depdate").alias("departure_date"),
        to_int("i94bir").alias("age"),
        to_int("i94visa").alias("visa_code"),
        filing_date("dtadfile", s["dtadfile"].dataType).alias("date_file_added"),
        F.col("visapost").alias("loc_visa_issued"),
        F.col("entdepa").alias("arrival_flag"),
        F.col("entdepd").alias("departure_flag"),
        F.col("matflag").alias("match_flag"),
        to_int("biryear").alias("birth_year"),
        parse_date("dtaddto", "ddMMyyyy", s["dtaddto"].dataType).alias("date_admitted_to"),
        to_bigint("admnum").alias("admission_number"),
        F.col("fltno").alias("flight_number"),
        F.col("visatype").cast("string").alias("visa_type"),
        F.col("gender"),
        F.col("airline"),
    ]


def convert_arrivals(staged: DataFrame) -> DataFrame:
    """Staged arrivals renamed, cast and date-converted to the fact's 24 columns (no fills, no filter)."""
    return staged.select(*converted_projection(staged))


def missing_value_policy() -> dict[str, Column]:
    """The fact's missing-value rule for each converted column that has one."""
    return {
        "city": F.coalesce(F.col("city").cast("string"), F.lit("X")),
        "us_address_state": fill_null("us_address_state", "XX", "string"),
        "departure_date": date_text(F.col("departure_date"), MISSING_DATE),
        "age": fill_null("age", 0, "int"),
        "date_file_added": date_text(F.col("date_file_added"), MISSING_DATE),
        "loc_visa_issued": fill_null("loc_visa_issued", "XXX", "string"),
        "arrival_flag": fill_null("arrival_flag", "X", "string"),
        "departure_flag": fill_null("departure_flag", "X", "string"),
        "match_flag": fill_null("match_flag", "X", "string"),
        "birth_year": F.coalesce(F.col("birth_year").cast("string"), F.lit("9999")),
        "date_admitted_to": date_text(F.col("date_admitted_to"), MISSING_DATE),
        "flight_number": fill_null("flight_number", "00000", "string"),
        "gender": collapse_placeholders("gender", ["U", "X"], "X"),
        "airline": fill_null("airline", "XX", "string"),
    }


def treat_missing_arrivals(converted: DataFrame) -> DataFrame:
    """Apply the fact's missing-value policy: drop rows without a travel mode, then 14 fills."""
    policy = missing_value_policy()
    kept = converted.where(F.col("arrival_mode").isNotNull())
    return kept.select(*[policy[c].alias(c) if c in policy else F.col(c) for c in converted.columns])


def build_fact(staged: DataFrame) -> DataFrame:
    """Clean staged arrivals into the 24-column fact: renames, casts and dates, then the
    missing-value policy.  Catalyst collapses both steps into one projection and one filter, so
    the builder runs as a single stage.  Repeated records stay; nothing is deduplicated here.
    """
    kept = staged.where(F.col("i94mode").isNotNull() & arrival_mode_code().isNotNull())
    return treat_missing_arrivals(convert_arrivals(kept))


def fact_from_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact over every arrival batch found under ``source_dir`` (lazy)."""
    return build_fact(staged_from_sources(spark, source_dir))


def arrival_batch_paths(spark: SparkSession, source_dir: str) -> list[str]:
    """Arrival batches of a source folder: every entry whose name starts with ``arrival_records``."""
    return list_arrival_batches(spark, f"{source_dir.rstrip('/')}/arrival_records")


def staged_from_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged (uncleaned, unioned) arrivals of a source folder (lazy)."""
    return staged_arrivals(spark, arrival_batch_paths(spark, source_dir))


def build_fact_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The arrivals fact of a source folder (every batch, cleaned; lazy)."""
    return fact_from_sources(spark, source_dir)


# Reference SQL (DuckDB) for the staged arrivals: the drifted batch matched to the declared
# columns by position, its surplus columns left out and its numbers widened.
STAGED_ARRIVALS_SQL = """
SELECT cicid, i94yr, i94mon, i94city, i94res, i94port, arrdate, i94mode, i94addr, depdate, i94bir,
       i94visa, "count", dtadfile, visapost, occup, entdepa, entdepd, entdepu, matflag, biryear,
       dtaddto, gender, insnum, airline, admnum, fltno, visatype
FROM arrival_records
UNION ALL
SELECT CAST(cicid AS DOUBLE), CAST(i94yr AS DOUBLE), CAST(i94mon AS DOUBLE), i94cit, i94res, i94port,
       arrdate, i94mode, i94addr, depdate, i94bir, i94visa, "count", CAST(dtadfile AS VARCHAR),
       visapost, occup, entdepa, entdepd, entdepu, matflag, biryear, dtaddto, gender, insnum,
       airline, CAST(admnum AS DOUBLE), fltno, visatype
FROM arrival_records_drift
"""

# Reference SQL (DuckDB) for converting staged rows to fact columns (every staged column is kept
# too); integer conversion truncates and junk gives NULL.
CONVERTED_ARRIVALS_SQL = f"""
WITH staged AS ({STAGED_ARRIVALS_SQL}),
texts AS (
  SELECT *,
    CASE WHEN regexp_full_match(dtadfile, '[0-9]{{1,7}}') THEN lpad(dtadfile, 8, '0') ELSE dtadfile END AS filed_text,
    CASE WHEN regexp_full_match(dtaddto, '[0-9]{{1,7}}') THEN lpad(dtaddto, 8, '0') ELSE dtaddto END AS admit_text
  FROM staged
)
SELECT texts.* EXCLUDE (gender, airline),
  TRY_CAST(trunc(cicid) AS INTEGER) AS ID,
  TRY_CAST(trunc(i94yr) AS INTEGER) AS year,
  TRY_CAST(trunc(i94mon) AS INTEGER) AS month,
  COALESCE(CAST(TRY_CAST(trunc(i94city) AS INTEGER) AS VARCHAR), 'X') AS city,
  TRY_CAST(trunc(i94res) AS INTEGER) AS res,
  i94port AS port,
  DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS arrival_date,
  TRY_CAST(trunc(i94mode) AS INTEGER) AS arrival_mode,
  COALESCE(i94addr, 'XX') AS us_address_state,
  COALESCE(strftime(DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER), '%Y-%m-%d'), '01-01-1901') AS departure_date,
  COALESCE(TRY_CAST(trunc(i94bir) AS INTEGER), 0) AS age,
  TRY_CAST(trunc(i94visa) AS INTEGER) AS visa_code,
  COALESCE(strftime(CASE WHEN regexp_full_match(filed_text, '[0-9]{{8}}') THEN CAST(try_strptime(filed_text, '%Y%m%d') AS DATE) END, '%Y-%m-%d'), '01-01-1901') AS date_file_added,
  COALESCE(visapost, 'XXX') AS loc_visa_issued,
  COALESCE(entdepa, 'X') AS arrival_flag,
  COALESCE(entdepd, 'X') AS departure_flag,
  COALESCE(matflag, 'X') AS match_flag,
  COALESCE(CAST(TRY_CAST(trunc(biryear) AS INTEGER) AS VARCHAR), '9999') AS birth_year,
  COALESCE(strftime(CASE WHEN regexp_full_match(admit_text, '[0-9]{{8}}') THEN CAST(try_strptime(admit_text, '%d%m%Y') AS DATE) END, '%Y-%m-%d'), '01-01-1901') AS date_admitted_to,
  TRY_CAST(trunc(admnum) AS BIGINT) AS admission_number,
  COALESCE(fltno, '00000') AS flight_number,
  visatype AS visa_type,
  CASE WHEN gender IS NULL OR gender IN ('U', 'X') THEN 'X' ELSE gender END AS gender,
  COALESCE(airline, 'XX') AS airline
FROM texts
"""

# Reference SQL (DuckDB) for the arrivals fact: converted rows whose travel mode is present.
FACT_ARRIVALS_SQL = f"""
SELECT {", ".join(FACT_COLUMNS)} FROM ({CONVERTED_ARRIVALS_SQL}) WHERE arrival_mode IS NOT NULL
"""
