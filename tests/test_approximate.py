"""Approximate answers against brute-force exact ones over the fact."""

import math

import pytest
from pyspark.sql import functions as F

from starmart.operators.sketches import heavy_hitters
from starmart.plans import approx, reports
from starmart.plans.arrivals import fact_from_sources


@pytest.fixture(scope="module")
def fact(spark, sf_medium):
    return fact_from_sources(spark, sf_medium).cache()


def test_distinct_estimates_within_bounds(spark, fact):
    est = approx.approx_travellers(fact)
    exact = reports.travellers_by_port(fact)
    rows = est.join(exact, ["port", "year"]).collect()
    assert len(rows) == exact.count()
    for r in rows:
        bound = 2 if r["travellers"] < 40 else 0.05 * r["travellers"]
        assert abs(r["travellers_est"] - r["travellers"]) <= bound


def test_age_quartiles_within_rank_error(spark, fact):
    est = {r["visa_type"]: r for r in approx.approx_age_quartiles(fact).collect()}
    ages = fact.where("age >= 0").groupBy("visa_type").agg(F.sort_array(F.collect_list("age")).alias("a")).collect()
    for row in ages:
        a = row["a"]
        n = len(a)
        got = est[row["visa_type"]]
        assert got["n"] == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            target = math.ceil(q * n)
            lo, hi = target - 0.01 * n, target + 0.01 * n
            ranks = [i + 1 for i, v in enumerate(a) if v == got[name]]
            assert ranks and any(lo - 1 <= r <= hi + 1 for r in ranks) or (ranks and min(ranks) <= hi + 1 and max(ranks) >= lo - 1)


def test_top_airlines_meet_thresholds(spark, fact):
    air = fact.where("arrival_mode = 1")
    n = air.count()
    exact = {r["airline"]: r["count"] for r in air.groupBy("airline").count().collect()}
    est = {r["airline"]: r["est_arrivals"] for r in approx.top_airlines(fact).collect()}
    for airline, c in exact.items():
        if c >= 0.01 * n:
            assert airline in est
    for airline, e in est.items():
        assert exact[airline] >= 0.009 * n
        assert abs(e - exact[airline]) <= 0.001 * n


def test_heavy_hitters_among_many_rare_values(spark):
    value = F.when(F.col("id") % 10 == 0, "a").when(F.col("id") % 50 == 1, "b").when(F.col("id") % 20 == 2, None).otherwise(F.col("id").cast("string"))
    got = {r["item"]: r["est_count"] for r in heavy_hitters(spark.range(0, 200_000, 1, 8).select(value.alias("v")), "v", 0.01).collect()}
    assert set(got) == {"a", "b", None} and got[None] == 10_000
    assert abs(got["a"] - 20_000) <= 80 and abs(got["b"] - 4_000) <= 80
    assert heavy_hitters(spark.range(0).select(F.lit("x").alias("v")), "v", 0.01).count() == 0


def test_sample_is_reproducible_and_bounded(spark, fact):
    a = approx.sample_by_month(fact)
    b = approx.sample_by_month(fact)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    sizes = {(r["year"], r["month"]): r["count"] for r in fact.groupBy("year", "month").count().collect()}
    got = {(r["year"], r["month"]): r["count"] for r in a.groupBy("year", "month").count().collect()}
    for key, m in sizes.items():
        assert abs(got.get(key, 0) - 0.01 * m) <= 4 * math.sqrt(0.01 * 0.99 * m) + 1
    assert a.exceptAll(fact).count() == 0


def test_equal_rows_are_drawn_one_by_one(spark):
    equal = spark.range(20_000).selectExpr("2016 AS year", "1 AS month", "'same' AS port")
    sizes = {approx.sample_by_month(equal, seed=seed).count() for seed in (1, 1, 2)}
    assert len(sizes) == 2 and all(abs(n - 200) <= 4 * math.sqrt(0.01 * 0.99 * 20_000) + 1 for n in sizes)


def test_stay_median_within_rank_error(spark, fact):
    est = {r["port"]: r for r in approx.approx_stay_median(fact).collect()}
    stays = fact.select("port", reports.stay_days().alias("s")).where("s IS NOT NULL")
    for row in stays.groupBy("port").agg(F.sort_array(F.collect_list("s")).alias("a")).collect():
        a, got = row["a"], est[row["port"]]
        n = len(a)
        assert got["n_stays"] == n
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(a) if v == got["median_stay"]]
        assert ranks and min(ranks) <= target + 0.01 * n + 1 and max(ranks) >= target - 0.01 * n - 1
