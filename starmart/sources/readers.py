"""Scans of raw and stored tables.

Delimited sources are read with every column as a string and no type inference: cleaning decides
types later, from declared rules, so a stray value never changes a column's type between runs.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_parquet(spark: SparkSession, *paths: str, schema: StructType | None = None) -> DataFrame:
    """Read one Parquet table (or several with one schema) lazily; filters and projections push down."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*paths)


def _normalize_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*[name.replace(" ", "_") for name in df.columns])


def _read_delimited(spark: SparkSession, path: str, sep: str, header: bool, schema: str | None = None) -> DataFrame:
    reader = spark.read.option("header", header).option("sep", sep).option("inferSchema", False)
    reader = reader.option("mode", "PERMISSIVE").option("encoding", "UTF-8").option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_header(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated text with a header line; all columns strings; spaces in names become ``_``."""
    return _normalize_headers(_read_delimited(spark, path, ",", True))


def read_csv_semicolon(spark: SparkSession, path: str) -> DataFrame:
    """Semicolon-separated text with a header line; spaces in names become ``_``."""
    return _normalize_headers(_read_delimited(spark, path, ";", True))


def read_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated text with a header; an unnamed trailing field is called ``_c2`` and so on."""
    return _normalize_headers(_read_delimited(spark, path, "\t", True))


def read_code_list(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """A ``code = 'label'`` list, one raw line per row in a single string column ``value``.

    Lines are kept exactly as written: commas, quotes, tabs, empty and blank lines included,
    because the whole line is the value.  ``header`` drops the first line of each file, which
    names the column.  Files are read with the splittable line reader; the first line of a file
    is the earliest row of the split that starts at offset zero, found with one small grouped
    minimum per file, so no file is ever read whole by one task.
    """
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_row"),
    )
    if header:
        firsts = lines.where(F.col("_start") == 0).groupBy("_file").agg(F.min("_row").alias("_row"))
        lines = lines.join(firsts, ["_file", "_row"], "left_anti")
    return lines.select("value")


def read_csv_exact(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Text written by ``sinks.write_csv_exact``, with the given types; unreadable values raise an error.

    Values may hold line breaks, so each file is read by one task.
    """
    # Spark tells NULL from empty text only by a marker of its own for an empty field.
    reader = spark.read.schema(schema).options(header=True, escape='"', multiLine=True, mode="FAILFAST", nullValue="\x00null", emptyValue="")
    return reader.options(timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path)


def typed_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """A zero-row table with a declared schema (used when no batch exists)."""
    return spark.createDataFrame([], schema)


def list_batch_folders(spark: SparkSession, prefix: str, name_pattern: str | None = None) -> list[str]:
    """Entries directly under ``prefix`` (a folder, or a folder plus a name prefix), sorted by name.

    ``s3://bucket/raw/arrivals_`` lists everything in ``raw/`` whose name starts with ``arrivals_``.
    Hidden entries (``_`` or ``.`` first) are skipped.  Uses the Hadoop file system of the session,
    so the same call works for local paths, HDFS and object stores.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(prefix)
    fs = path.getFileSystem(conf)
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        parent, stem = path, ""
    else:
        parent, stem = path.getParent(), path.getName()
        if parent is None or not fs.exists(parent):
            return []
    pattern = re.compile(name_pattern) if name_pattern else None
    found = []
    for status in fs.listStatus(parent):
        name = status.getPath().getName()
        if name.startswith(("_", ".")) or not name.startswith(stem):
            continue
        if pattern is not None and not pattern.search(name):
            continue
        found.append(status.getPath().toString())
    return sorted(found)
