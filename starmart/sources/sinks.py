"""Parquet sinks.

Every sink replaces what it targets, so rerunning a job gives the same files.  Clustering by a key
is a hash repartition before the write: rows of one key land in one file, and the number of files
is bounded by ``num_files``.  Partition overwrite replaces only the partitions present in the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_overwrite(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def write_clustered(df: DataFrame, path: str, key: str | None, num_files: int, balanced: bool = False) -> None:
    """Replace the table, clustering rows by ``key`` into at most ``num_files`` files.

    By default rows are hash-partitioned by the key, so all rows of one key land in one file.
    ``balanced`` range-partitions by (key, row hash) instead: keys stay contiguous and in order
    across files, while a key holding a large share of the rows is spread over several writer
    tasks rather than one.  Without a key, rows are written where they are read, with no shuffle.
    """
    if key is None:
        clustered = df.coalesce(num_files)
    elif balanced:
        spread = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
        clustered = df.repartitionByRange(num_files, F.col(key), spread)
    else:
        clustered = df.repartition(num_files, key)
    clustered.write.mode("overwrite").parquet(path)


def write_single_file(df: DataFrame, path: str) -> None:
    """Replace the table with one file; for small, bounded tables such as code lists."""
    df.repartition(1).write.mode("overwrite").parquet(path)


def write_csv_exact(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Replace the folder with comma-separated text, a header in each file, from which every value can be read.

    A field with a comma, quote or line break stands in double quotes, and a quote inside it is doubled.
    A backslash is an ordinary character.  NULL is an empty field, empty text an empty field in quotes.
    Such text has no blank lines, so a table needs two columns at least.  ``readers.read_csv_exact`` reads it,
    each file in one task, so no file holds more than ``rows_per_file`` rows.
    """
    if len(df.columns) < 2:
        raise ValueError("a table of one column would turn NULL into a blank line, which readers skip")
    writer = df.write.mode("overwrite").options(header=True, escape='"', nullValue="", emptyValue='""', timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    writer.options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, maxRecordsPerFile=rows_per_file).csv(path)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str], gather: bool = True) -> None:
    """Replace only the partitions that ``df`` holds rows for; all other partitions stay as they are.

    Rows are gathered by the partition columns, so small partitions get few files, while adaptive
    execution spreads a large partition over several writers.  Turn ``gather`` off when each
    input task already holds few partitions: rows are then written where they are, with no shuffle.
    """
    rows = df.hint("rebalance", *partition_cols) if gather else df
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the session's Hadoop file system."""
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def mark_name(spark: SparkSession, folder: str, name: str) -> None:
    """Create an empty file called ``name``, the record of a finished piece of work; one that exists stays."""
    fs, marker = file_system(spark, f"{folder.rstrip('/')}/{name}")
    fs.createNewFile(marker)


def marked_names(spark: SparkSession, folder: str) -> set[str]:
    """Names of the files and folders right below ``folder``; none if it does not exist."""
    fs, hpath = file_system(spark, folder)
    return {s.getPath().getName() for s in fs.listStatus(hpath)} if fs.exists(hpath) else set()
