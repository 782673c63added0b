"""Bounded-memory summaries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, min_share: float, tracked: int = 10_000) -> DataFrame:
    """``item, est_count`` for every value holding at least ``min_share`` of the rows, in one pass.

    Each task keeps a summary of at most ``tracked`` values, and Spark merges the summaries.  Estimates are
    within ``4 / tracked`` of the rows, so every value at or above ``min_share`` is reported, and every
    reported value holds at least ``min_share - 8 / tracked`` of the rows.  NULL is a value, counted exactly.
    """
    error = 4 / tracked
    most = math.ceil(1 / (min_share - 2 * error))
    value = F.col(column).cast("string")
    summary = df.select(value.alias("value")).agg(
        F.expr(f"approx_top_k(value, {most}, {tracked})").alias("top"), F.count("*").alias("n"), F.count_if(F.col("value").isNull()).alias("n_nulls")
    )
    named = F.filter(F.transform("top", lambda t: F.struct(t["item"].alias("item"), t["count"].alias("est"))), lambda t: t["item"].isNotNull())
    nulls = F.array(F.struct(F.lit(None).cast("string").alias("item"), F.col("n_nulls").alias("est")))
    items = summary.select("n", F.explode(F.concat(named, nulls)).alias("found"))
    enough = (F.col("found.est") > 0) & (F.col("found.est") >= (min_share - error) * F.col("n"))
    return items.where(enough).select("found.item", F.col("found.est").cast("double").alias("est_count"))
