"""Reproducible sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stratified_sample(df: DataFrame, strata: Sequence[str], fraction: float | Mapping[tuple, float], seed: int) -> DataFrame:
    """Keep each row independently with its stratum's probability (one rate for all, or per stratum).

    A single rate gives a proportionate stratified sample: every stratum of size ``m`` yields about
    ``fraction * m`` rows.  The draw is a hash of the row and the seed, so the same seed and rows give
    the same sample on any cluster.  Rows equal in every column are counted first and drawn one by one.
    """
    if isinstance(fraction, Mapping):
        rate = F.lit(0.0)
        for key, p in fraction.items():
            cond = F.lit(True)
            for col, v in zip(strata, key):
                cond = cond & (F.col(col) == F.lit(v))
            rate = F.when(cond, F.lit(float(p))).otherwise(rate)
    else:
        rate = F.lit(float(fraction))
    columns = [F.col(f"`{c}`") for c in df.columns]
    draw = lambda copy: F.pmod(F.xxhash64(F.lit(seed), copy, *columns), F.lit(2**53)) / F.lit(float(2**53))
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    kept = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies")))
    return counted.select(*columns, kept.alias("_copy")).where(draw(F.col("_copy")) < rate).select(*columns)
