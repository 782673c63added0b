"""Unions, profiles and checks on small rows built here."""

import math

import pytest
from pyspark.sql import functions as F

from starmart.operators import profiling, quality
from starmart.operators.union import SchemaMismatch, union_by_position
from starmart.schemas import schema


def test_union_widens_to_text(spark):
    declared = schema("x string")
    a = spark.createDataFrame([(1,)], "n int")
    b = spark.createDataFrame([("LAND",)], "s string")
    out = union_by_position(declared, [a, b])
    assert out.schema["x"].dataType.simpleString() == "string"
    assert sorted(r[0] for r in out.collect()) == ["1", "LAND"]


def test_union_drops_surplus_and_rejects_other_widths(spark):
    declared = schema("a double, b string")
    batch = spark.createDataFrame([(1, 9.0, "x")], "a bigint, extra double, b string")
    out = union_by_position(declared, [batch], surplus=["extra"])
    assert out.columns == ["a", "b"] and out.schema["a"].dataType.simpleString() == "double"
    with pytest.raises(SchemaMismatch):
        union_by_position(declared, [spark.createDataFrame([(1,)], "a int")])


def test_union_keeps_row_totals(spark):
    declared = schema("a double")
    parts = [spark.range(n).selectExpr("CAST(id AS INT) AS a") for n in (3, 0, 5)]
    assert union_by_position(declared, parts).count() == 8


def test_duplicates_count_rows_with_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 3)], "a int, b int")
    assert tuple(profiling.duplicates(df).first()) == (3, 2, 1)


def test_missing_counts_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (2.0,)], "x double")
    row = profiling.missing(df).first()
    assert row["n_missing"] == 2 and row["missing_fraction"] == 0.5
    empty = spark.createDataFrame([], "x double")
    assert profiling.missing(empty).first()["missing_fraction"] is None


def test_missing_text_nan(spark):
    df = spark.createDataFrame([("nan",), ("",), ("1",)], "s string")
    assert profiling.missing(df).first()["n_missing"] == 1


def test_numeric_single_row_has_no_stddev(spark):
    df = spark.createDataFrame([(5,)], "x int")
    row = profiling.numeric_stats(df).first()
    assert row["mean"] == 5.0 and row["stddev"] is None


def test_top_values_break_ties_by_value(spark):
    values = [f"v{i:02d}" for i in range(25)]
    df = spark.createDataFrame([(v,) for v in reversed(values)], "s string")
    top = profiling.top_values(profiling.value_counts(df))
    assert [r["value"] for r in top.orderBy("value_rank").collect()] == values[:20]


def test_top_values_null_last(spark):
    df = spark.createDataFrame([(None,), ("b",), ("a",)], "s string")
    ranked = profiling.top_values(profiling.value_counts(df)).orderBy("value_rank").collect()
    assert [r["value"] for r in ranked] == ["a", "b", None]


def test_profile_table_uses_three_scans(spark, tmp_dir):
    df = spark.createDataFrame([(1.0, "a"), (None, "b")], "x double, s string")
    df.write.parquet(f"{tmp_dir}/t")
    report = profiling.profile(spark.read.parquet(f"{tmp_dir}/t"), "t")
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") <= 3
    metrics = {(r["column_name"], r["metric"]): r["number_value"] for r in report.collect() if r["metric"] != "top_value"}
    assert metrics[(None, "n_rows")] == 2 and metrics[("x", "missing_fraction")] == 0.5


def test_no_nulls_check(spark):
    df = spark.createDataFrame([(float("nan"), "", None)], "a double, b string, c int")
    result = {r["column_name"]: r["passed"] for r in quality.no_nulls_report(df).collect()}
    assert result == {"a": True, "b": True, "c": False}


def test_contract_empty_table_fails_only_not_empty(spark):
    contract = schema("a int, b string")
    empty = spark.createDataFrame([], contract)
    report = quality.contract_report(empty, "t", contract).collect()
    failed = [r["check_name"] for r in report if not r["passed"]]
    assert failed == ["not_empty"]


def test_contract_renamed_column(spark):
    contract = schema("a int, b string")
    df = spark.createDataFrame([(1, "x")], "a int, z string")
    report = quality.contract_report(df, "t", contract).collect()
    by = {(r["check_name"], r["column_name"]): r for r in report}
    assert by[("column_count", None)]["passed"]
    assert by[("column_types", "b")]["actual"] == "missing"
    assert by[("column_types", "z")]["expected"] == "absent"
    with pytest.raises(quality.ContractViolation) as err:
        quality.enforce(quality.contract_report(df, "t", contract))
    assert "b" in str(err.value) and "z" in str(err.value)


def test_no_batches_give_the_empty_declared_table(spark):
    from starmart.plans.arrivals import RAW_ARRIVALS_SCHEMA, staged_arrivals

    empty = staged_arrivals(spark, [])
    assert empty.schema == RAW_ARRIVALS_SCHEMA and empty.count() == 0
