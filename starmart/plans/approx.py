"""Approximate and sampled answers for dashboards over very large arrival histories.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles the Greenwald-Khanna
style summaries of ``percentile_approx``: both are fixed-size aggregation buffers that combine
before the shuffle.  Heavy hitters use a mergeable summary of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.sampling import stratified_sample
from starmart.operators.sketches import heavy_hitters
from starmart.plans.arrivals import fact_from_sources
from starmart.plans.reports import AIR, stay_days

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error is about n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_travellers(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct admission numbers and exact rows per (port, year)."""
    return fact.groupBy("port", "year").agg(
        F.approx_count_distinct("admission_number", rsd).cast("double").alias("travellers_est"),
        F.count(F.lit(1)).alias("arrivals"),
    )


def approx_distinct_travellers_by_port(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct admission numbers per port and year, estimated with a fixed-memory sketch."""
    return approx_travellers(fact_from_sources(spark, source_dir))


def approx_age_quartiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 25th, 50th and 75th age percentiles per visa type, with the exact row count."""
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    out = fact.where(F.col("age") >= 0).groupBy("visa_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("visa_type", "n", *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(["p25", "p50", "p75"])])


def approx_age_quantiles_by_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of traveller age per visa type."""
    return approx_age_quartiles(fact_from_sources(spark, source_dir))


def top_airlines(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Carriers with at least ``min_share`` of air arrivals and their estimated counts, in one pass."""
    air = fact.where(F.col("arrival_mode") == AIR).select("airline")
    return heavy_hitters(air, "airline", min_share).withColumnRenamed("item", "airline").withColumnRenamed("est_count", "est_arrivals")


def approx_top_airlines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carriers carrying at least one percent of air arrivals, with estimated counts."""
    return top_airlines(fact_from_sources(spark, source_dir))


SAMPLE_SEED = 20160101


def sample_by_month(fact: DataFrame, fraction: float = 0.01, seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible Bernoulli sample at the same rate within every (year, month) stratum."""
    return stratified_sample(fact, ["year", "month"], fraction, seed)


def stratified_sample_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """A reproducible one-percent sample of fact rows within every arrival month."""
    return sample_by_month(fact_from_sources(spark, source_dir))


def approx_stay_median(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per port: the exact number of stays and an approximate median stay."""
    stays = fact.select("port", stay_days().alias("stay")).where(F.col("stay").isNotNull())
    return stays.groupBy("port").agg(
        F.count(F.lit(1)).alias("n_stays"), F.percentile_approx("stay", 0.5, accuracy).cast("int").alias("median_stay")
    )


def approx_stay_median_by_port(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median length of stay per port of entry."""
    return approx_stay_median(fact_from_sources(spark, source_dir))
