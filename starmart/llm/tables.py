"""Reading, storing and joining tables, shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import new_run_dir

# Tables of at most this many rows may be sent to every executor.
SMALL_TABLE_ROWS = 50_000
# A key is hot when it holds more than this share of the rows; at most 1 / share keys can.
HOT_SHARE = 0.001


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


# Makes Spark remove a query's shuffle files when the query ends.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


# Parquet checks its buffers only every hundred rows and reads a row group's nested columns whole.  For rows of
# several megabytes these write options keep both to a few rows.
LARGE_ROWS = {
    "parquet.block.size": 16_000_000,
    "parquet.block.size.row.check.min": 1,
    "parquet.block.size.row.check.max": 1,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def stored(df: DataFrame, label: str, large_rows: bool = False) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, and safe from lost executors.

    The shuffle files behind it are removed once it is written.  ``large_rows`` is for tables with
    megabytes in a row.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, label)
    before = spark.conf.get(CLEAN_SHUFFLES, None)
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.options(**(LARGE_ROWS if large_rows else {})).parquet(path)
    finally:
        spark.conf.unset(CLEAN_SHUFFLES) if before is None else spark.conf.set(CLEAN_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def attach_by_key(rows: DataFrame, keyed: DataFrame, key: str, weight: str) -> DataFrame:
    """Inner-join ``keyed`` (one row per ``key``; ``weight`` counts the key's rows) onto ``rows``.

    A small ``keyed`` is broadcast after its size is checked.  Otherwise keys above ``HOT_SHARE`` of
    all rows, of which there are at most ``1 / HOT_SHARE``, are broadcast and join where their rows
    lie; only the other keys are shuffled, so no task gets a hot key whole.
    """
    if keyed.limit(SMALL_TABLE_ROWS + 1).count() <= SMALL_TABLE_ROWS:
        return rows.join(F.broadcast(keyed.drop(weight)), key)
    total = keyed.agg(F.sum(weight)).first()[0] or 0
    is_hot = F.col(weight) > total * HOT_SHARE
    hot = F.broadcast(keyed.where(is_hot).drop(weight))
    cold = keyed.where(~is_hot).drop(weight)
    return rows.join(hot, key).unionByName(rows.join(hot.select(key), key, "left_anti").join(cold, key))
