"""A profile put together from batches against one of the whole table, over rows made up here."""

import math
import random

from pyspark.sql import functions as F

from starmart.operators import profiling
from starmart.operators.running_profile import add_batches, read_profile, stored_batches


def figures(report):
    return {(r["column_name"], r["metric"], r["value_rank"]): (r["text_value"], r["number_value"]) for r in report.collect()}


def same(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and (math.isclose(a, b, rel_tol=1e-9) or math.isnan(a) and math.isnan(b)))


def test_batches_add_up_to_the_whole_profile(spark, tmp_dir):
    rng = random.Random(2)
    rows = [(rng.randrange(3), 2016.0 + rng.random(), rng.choice([None, 7, 7, 8]), rng.choice([None, "", "a", "b", f"v{rng.randrange(900)}"]), None) for _ in range(4000)]
    rows += rows[:300] + [(1, float("nan"), 1, "NaN", None), (2, None, None, None, None)]
    table = spark.createDataFrame(rows, "batch int, `a x` double, i int, s string, none double")
    add_batches(table.where("batch = 1"), tmp_dir)
    add_batches(table.where("batch <> 1"), tmp_dir)
    add_batches(table.where("batch = 1"), tmp_dir)
    merged = read_profile(spark, tmp_dir, stored_batches(spark, tmp_dir)).cache()
    for upto in range(3):
        seen = table.where(F.col("batch") <= upto).drop("batch")
        want, got = figures(profiling.profile(seen, "t")), figures(merged.where((F.col("batch") == upto) & F.col("estimate").isNull() & ~F.col("metric").isin("median", "distinct_values")))
        assert want.keys() == got.keys()
        assert not {k: (want[k], got[k]) for k in want if not all(map(same, want[k], got[k]))}
        estimates = {(r["column_name"], r["metric"]): r["estimate"] for r in merged.where((F.col("batch") == upto) & F.col("metric").isin("median", "distinct_values")).collect()}
        assert len(estimates) == 7 and estimates["none", "median"] is None and estimates["none", "distinct_values"] == 0
        for column in ("a x", "i", "s"):
            values = sorted(r[0] for r in seen.select(f"`{column}`").dropna().collect()) if column != "a x" else sorted(
                (r[0] for r in seen.select("`a x`").collect() if r[0] is not None), key=lambda x: (math.isnan(x), x))
            distinct = len(set(map(str, values)))
            assert abs(estimates[column, "distinct_values"] - distinct) <= max(2, distinct / 20)
            if column != "s":
                median, n = estimates[column, "median"], len(values)
                places = [i + 1 for i, v in enumerate(values) if v == median]
                assert places and places[0] - n / 100 <= math.ceil(n / 2) <= places[-1] + n / 100
    latest = read_profile(spark, tmp_dir)
    assert {r["batch"] for r in latest.select("batch").distinct().collect()} == {2}


def test_batches_are_read_where_they_are_stored(spark, tmp_dir, monkeypatch):
    table = spark.createDataFrame([(1, "a"), (1, "b"), (2, None)], "batch int, s string")
    kept = []
    for name in ("persist", "cache"):
        monkeypatch.setattr(type(table), name, lambda df, *level: kept.append(df) or df)
    add_batches(table, tmp_dir)
    assert not kept and stored_batches(spark, tmp_dir).count() == 2
