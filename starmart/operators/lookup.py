"""Dimension lookups for the star schema.

Dimension keys are compared with leading and trailing white space removed, and a key with several
labels keeps its lowest label, so a lookup never multiplies fact rows.  A reduced dimension is
broadcast only after its row count is checked against a bound; above it, the join stays a shuffle
join, so a dimension that grows with the data never overwhelms the executors' memory.  Where few keys
may hold most rows, ``join_hot_keys`` keeps them from meeting in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import strip_whitespace

# Largest dimension, in rows, that is shipped whole to every executor.
BROADCAST_ROW_LIMIT = 500_000

# Keys with more rows than this are joined through a broadcast of their values.
HOT_GROUP_SIZE = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows; otherwise leave it as is.

    The check is a bounded count (it stops reading after ``max_rows + 1`` rows).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lowest_label_per_key(dim: DataFrame, key: str, labels: Sequence[str], key_alias: str, label_aliases: Sequence[str]) -> DataFrame:
    """One row per stripped key with its lowest (byte order) stripped label tuple; NULL keys dropped."""
    stripped = dim.select(
        strip_whitespace(key).alias(key_alias),
        *[strip_whitespace(lbl).alias(alias) for lbl, alias in zip(labels, label_aliases)],
    ).where(F.col(key_alias).isNotNull())
    if len(label_aliases) == 1:
        best = F.min(label_aliases[0]).alias(label_aliases[0])
        return stripped.groupBy(key_alias).agg(best)
    # Lowest label tuple in byte order; as with a single label, a NULL is never the lowest.
    ordered = []
    for a in label_aliases:
        ordered += [F.col(a).isNull().alias(f"_null_{a}"), F.col(a)]
    packed = F.min(F.struct(*ordered)).alias("_labels")
    return stripped.groupBy(key_alias).agg(packed).select(key_alias, *[F.col(f"_labels.{a}").alias(a) for a in label_aliases])


def left_lookup(fact: DataFrame, fact_key: Column, dim: DataFrame, dim_key: str, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left-join ``dim`` (one row per key) onto ``fact``; every fact row stays exactly once."""
    small = broadcast_if_small(dim, max_rows)
    return fact.join(small, fact_key == small[dim_key], "left").drop(small[dim_key])


def label_as_of(rows: DataFrame, key: str, day: str, versions: DataFrame, label: str) -> DataFrame:
    """Add to each row the ``label`` that its key had on its own day.

    ``versions`` has columns ``key, label, valid_from``; a version holds until the key's next one, and one
    without a label withdraws the key.  Keys are compared exactly.  Every row stays exactly once, with a
    NULL label when its key had none that day, and a later version changes no label of an earlier day.  A
    key's versions travel as one value, so the join is an ordinary lookup by key.
    """
    dated = versions.where(F.col("key").isNotNull()).groupBy(F.col("key").alias("_key")).agg(F.collect_set(F.struct("valid_from", "label")).alias("_versions"))
    known = F.filter("_versions", lambda v: v["valid_from"] <= F.col(day))
    return left_lookup(rows, F.col(key), dated, "_key").withColumn(label, F.array_max(known)["label"]).drop("_versions")


def join_hot_keys(rows: DataFrame, key: str, values: DataFrame, values_key: str, how: str = "inner", hot_size: int = HOT_GROUP_SIZE) -> DataFrame:
    """Join ``values`` (one row per key) onto ``rows`` when a few keys may hold most of the rows.

    Keys with more than ``hot_size`` rows number at most rows / ``hot_size``: their values are
    broadcast and their rows join where they are.  All other keys use an ordinary shuffle join.  The
    two sides must not share column names.
    """
    hot = rows.groupBy(F.col(key).alias("_hot")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > hot_size).select("_hot").persist()
    same = F.col(key) == F.col(values_key)
    if hot.isEmpty():
        return rows.join(values, same, how)
    hot = broadcast_if_small(hot)
    hot_values = broadcast_if_small(values.join(hot, F.col(values_key) == F.col("_hot"), "left_semi"))
    in_hot = F.col(key) == F.col("_hot")
    return rows.join(hot, in_hot, "left_semi").join(hot_values, same, how).unionByName(
        rows.join(hot, in_hot, "left_anti").join(values, same, how)
    )
