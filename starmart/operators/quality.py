"""Data-quality checks that report instead of stopping at the first failure.

Every check returns report rows ``table_name, check_name, column_name, expected, actual, passed``.
The row count and every column's NULL count come from one aggregate, so a contract check reads
the table once whatever its width; column count and types come from metadata.  ``enforce`` raises
one error naming every failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

REPORT_SCHEMA = "table_name string, check_name string, column_name string, expected string, actual string, passed boolean"


class ContractViolation(ValueError):
    """Raised by :func:`enforce`; the message names every failed check."""

    def __init__(self, failures: list[tuple]):
        self.failures = failures
        lines = [f"{t}.{c or '*'}: {check} expected {e}, got {a}" for t, check, c, e, a in failures]
        super().__init__("data-quality checks failed:\n" + "\n".join(lines))


def _q(name: str):
    return F.col(f"`{name}`")


def null_counts(df: DataFrame) -> DataFrame:
    """One row: ``_rows`` and one ``_n<i>`` NULL count per column (NaN and '' are not NULL)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(_q(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    return df.agg(*aggs)


def no_nulls_report(df: DataFrame) -> DataFrame:
    """``column_name, n_null, passed`` per column, from one aggregate."""
    one = null_counts(df)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("n_null")) for i, c in enumerate(df.columns)]
    return one.select(F.inline(F.array(*rows))).withColumn("passed", F.col("n_null") == 0)


def column_count_finding(table_name: str, df_schema: StructType, expected: int) -> tuple:
    actual = len(df_schema.fields)
    return (table_name, "column_count", None, str(expected), str(actual), actual == expected)


def column_type_findings(table_name: str, actual: StructType, expected: StructType) -> list[tuple]:
    """One finding per expected column (type or ``'missing'``) and per unexpected one (``'absent'``)."""
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in expected.fields}
    out = []
    for name, t in want.items():
        got = have.get(name)
        out.append((table_name, "column_types", name, t.simpleString(), got.simpleString() if got else "missing", got == t))
    for name, t in have.items():
        if name not in want:
            out.append((table_name, "column_types", name, "absent", t.simpleString(), False))
    return out


def contract_report(df: DataFrame, table_name: str, expected: StructType) -> DataFrame:
    """All findings for one table: not empty, column count, column types, and no NULLs per column."""
    spark = df.sparkSession
    schema_rows = [column_count_finding(table_name, df.schema, len(expected.fields))]
    schema_rows += column_type_findings(table_name, df.schema, expected)
    schema_part = spark.createDataFrame(schema_rows, REPORT_SCHEMA)
    one = null_counts(df)
    rows = [
        F.struct(
            F.lit("not_empty").alias("check_name"),
            F.lit(None).cast("string").alias("column_name"),
            F.lit(">0").alias("expected"),
            F.col("_rows").cast("string").alias("actual"),
            (F.col("_rows") > 0).alias("passed"),
        )
    ]
    rows += [
        F.struct(
            F.lit("no_nulls").alias("check_name"),
            F.lit(c).alias("column_name"),
            F.lit("0").alias("expected"),
            F.col(f"_n{i}").cast("string").alias("actual"),
            (F.col(f"_n{i}") == 0).alias("passed"),
        )
        for i, c in enumerate(df.columns)
    ]
    data_part = one.select(F.lit(table_name).alias("table_name"), F.inline(F.array(*rows)))
    return data_part.unionByName(schema_part)


def not_empty_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, n_rows, passed`` per table; all counts run as one Spark job."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("n_rows") > 0)


def column_count_report(spark: SparkSession, tables: dict[str, tuple[StructType, int]]) -> DataFrame:
    """``table_name, expected, actual, passed`` from metadata only."""
    rows = [(name, exp, len(s.fields), len(s.fields) == exp) for name, (s, exp) in tables.items()]
    return spark.createDataFrame(rows, "table_name string, expected int, actual int, passed boolean")


def column_types_report(spark: SparkSession, actual: StructType, expected: StructType) -> DataFrame:
    """``column_name, expected, actual, passed`` by name; order and nullability ignored."""
    rows = [(c, e, a, p) for _, _, c, e, a, p in column_type_findings("", actual, expected)]
    return spark.createDataFrame(rows, "column_name string, expected string, actual string, passed boolean")


def failures(report: DataFrame) -> list[tuple]:
    """The failed findings of a report (a small, bounded result: one row per check)."""
    bad = report.where(~F.col("passed")).select("table_name", "check_name", "column_name", "expected", "actual")
    return [tuple(r) for r in bad.collect()]


def enforce(report: DataFrame) -> DataFrame:
    """Raise :class:`ContractViolation` naming every failed finding; return the report otherwise."""
    bad = failures(report)
    if bad:
        raise ContractViolation(bad)
    return report
