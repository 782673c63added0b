"""Profiles of the staged arrivals: the whole report and each of its parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import profiling
from starmart.plans.arrivals import arrival_batch_paths, staged_from_sources
from starmart.sources.readers import read_parquet

STAGED_ARRIVALS_NAME = "arrivals_staging"


def profile_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The long profile report of the staged arrivals (three passes over the data)."""
    return profiling.profile(staged_from_sources(spark, source_dir), STAGED_ARRIVALS_NAME)


def profile_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position, name, type and nullability of each staged arrivals column; reads no rows."""
    return profiling.schema_report(spark, staged_from_sources(spark, source_dir).schema)


def profile_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and columns of each raw arrivals batch, named by its table name."""
    parts = []
    for path in arrival_batch_paths(spark, source_dir):
        name = path.rstrip("/").rsplit("/", 1)[-1].removesuffix(".parquet")
        parts.append(profiling.shape(read_parquet(spark, path)).selectExpr(f"'{name}' AS table_name", "n_rows", "n_columns"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct rows and exact duplicates of the staged arrivals."""
    return profiling.duplicates(staged_from_sources(spark, source_dir))


def profile_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and share of missing values per staged arrivals column."""
    return profiling.missing(staged_from_sources(spark, source_dir))


def profile_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per value of every string column of the staged arrivals."""
    return profiling.value_counts(staged_from_sources(spark, source_dir))


def profile_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, max, min and sample standard deviation of every numeric staged arrivals column."""
    return profiling.numeric_stats(staged_from_sources(spark, source_dir))


def profile_top_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 most frequent values of each string column of the staged arrivals."""
    return profiling.top_values(profiling.value_counts(staged_from_sources(spark, source_dir)))


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten staged arrivals rows for a quick look."""
    return profiling.preview(staged_from_sources(spark, source_dir))


# Reference SQL (DuckDB) for the profiles of the staged arrivals.
STAGED_STRING_COLUMNS = (
    "i94port", "i94addr", "dtadfile", "visapost", "occup", "entdepa", "entdepd", "entdepu",
    "matflag", "dtaddto", "gender", "insnum", "airline", "fltno", "visatype",
)
STAGED_NUMERIC_COLUMNS = (
    "cicid", "i94yr", "i94mon", "i94city", "i94res", "arrdate", "i94mode", "depdate", "i94bir",
    "i94visa", "count", "biryear", "admnum",
)


def _staged_with() -> str:
    from starmart.plans.arrivals import STAGED_ARRIVALS_SQL

    return f"WITH s AS ({STAGED_ARRIVALS_SQL})\n"


def _union(parts) -> str:
    return "\nUNION ALL\n".join(parts)


PROFILE_MISSING_SQL = _staged_with() + _union(
    [f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL OR isnan(\"{c}\")) AS n_missing, "
     f"count(*) FILTER (WHERE \"{c}\" IS NULL OR isnan(\"{c}\")) / nullif(count(*), 0) AS missing_fraction FROM s"
     for c in STAGED_NUMERIC_COLUMNS]
    + [f"SELECT '{c}', count(*) FILTER (WHERE \"{c}\" IS NULL OR COALESCE(isnan(TRY_CAST(\"{c}\" AS DOUBLE)), false)), "
       f"count(*) FILTER (WHERE \"{c}\" IS NULL OR COALESCE(isnan(TRY_CAST(\"{c}\" AS DOUBLE)), false)) / nullif(count(*), 0) FROM s"
       for c in STAGED_STRING_COLUMNS]
)

_VALUE_COUNTS = _union(
    [f"SELECT '{c}' AS column_name, \"{c}\" AS value, count(*) AS n FROM s GROUP BY 2" for c in STAGED_STRING_COLUMNS]
)

PROFILE_VALUE_COUNTS_SQL = _staged_with() + _VALUE_COUNTS

PROFILE_TOP_VALUES_SQL = _staged_with() + f"""
SELECT column_name, value, n, value_rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS LAST) AS INTEGER) AS value_rank
  FROM ({_VALUE_COUNTS})) WHERE value_rank <= 20
"""

PROFILE_NUMERIC_SQL = _staged_with() + _union(
    [f"SELECT '{c}' AS column_name, avg(\"{c}\") AS mean, max(\"{c}\") AS max, min(\"{c}\") AS min, "
     f"stddev_samp(\"{c}\") AS stddev FROM s" for c in STAGED_NUMERIC_COLUMNS]
)

PROFILE_DUPLICATES_SQL = _staged_with() + """
SELECT count(*) AS n_rows, count(DISTINCT s) AS n_distinct, count(*) - count(DISTINCT s) AS n_duplicates FROM s
"""

PROFILE_SHAPE_SQL = """
SELECT 'arrival_records' AS table_name, count(*) AS n_rows, 28 AS n_columns FROM arrival_records
UNION ALL SELECT 'arrival_records_drift', count(*), 34 FROM arrival_records_drift
"""

PROFILE_SCHEMA_SQL = f"""
SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name,
       CASE column_type WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type) END AS data_type,
       true AS nullable
FROM (DESCRIBE ({_staged_with().removeprefix('WITH s AS (').rstrip().removesuffix(')')}))
"""

_STAT_ROWS = _union(
    [f"SELECT '{c}' AS column_name, '{m}' AS metric, CAST({fn}(\"{c}\") AS DOUBLE) AS number_value FROM s"
     for c in STAGED_NUMERIC_COLUMNS for m, fn in (("mean", "avg"), ("max", "max"), ("min", "min"), ("stddev", "stddev_samp"))]
)

PROFILE_TABLE_SQL = _staged_with() + f"""
SELECT 'arrivals_staging' AS table_name, column_name, metric, CAST(value_rank AS INTEGER) AS value_rank, text_value, number_value FROM (
  SELECT NULL AS column_name, 'n_rows' AS metric, NULL AS value_rank, NULL AS text_value, CAST(count(*) AS DOUBLE) AS number_value FROM s
  UNION ALL SELECT NULL, 'n_columns', NULL, NULL, 28.0
  UNION ALL SELECT NULL, 'n_distinct_rows', NULL, NULL, CAST(count(DISTINCT s) AS DOUBLE) FROM s
  UNION ALL SELECT NULL, 'n_duplicates', NULL, NULL, CAST(count(*) - count(DISTINCT s) AS DOUBLE) FROM s
  UNION ALL SELECT column_name, 'data_type', NULL,
         CASE column_type WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type) END, NULL
         FROM (DESCRIBE s)
  UNION ALL SELECT column_name, 'missing_fraction', NULL, NULL, missing_fraction FROM ({PROFILE_MISSING_SQL.removeprefix(_staged_with())})
  UNION ALL SELECT column_name, metric, NULL, NULL, number_value FROM ({_STAT_ROWS})
  UNION ALL SELECT column_name, 'top_value', value_rank, value, CAST(n AS DOUBLE) FROM (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS LAST) AS value_rank
    FROM ({_VALUE_COUNTS})) WHERE value_rank <= 20
)
"""
