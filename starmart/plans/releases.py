"""Releases of the whole mart: eight tables that go live together, with what was held back beside them.

A release is one version of the mart's folder.  It holds the eight tables below ``tables`` and the rows
that a NULL keeps out of them below ``quarantine``.  All tables are written and checked before the
release goes live in one step, so readers never see new facts with old dimensions, and a release that
fails or is stopped changes nothing for them.  Earlier releases stay and can be restored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators import quality
from starmart.plans.jobs import MART_LAYOUT, RawSources, read_raw, write_layout
from starmart.sources.published import current_path, make_current, published_versions, version_path, write_version
from starmart.sources.readers import read_parquet
from starmart.sources.sinks import write_overwrite

NULL_COLUMNS = "null_columns"


def split_incomplete(built: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows without any NULL, and the other rows with the names of their NULL columns."""
    names = F.array_compact(F.array(*[F.when(F.col(f"`{c}`").isNull(), F.lit(c)) for c in built.columns]))
    complete = F.size(names) == 0
    return built.where(complete), built.where(~complete).withColumn(NULL_COLUMNS, names)


def release_mart_job(
    spark: SparkSession,
    sources: RawSources,
    mart_dir: str,
    files: dict[str, int] | None = None,
    balanced: bool = False,
    on_written: Callable[[str], None] | None = None,
) -> DataFrame:
    """Build all eight mart tables from raw sources, check them, and put them live together.

    Rows with a NULL go to the table's quarantine.  If a check fails, the error names every failed
    check and the live release stays.  ``on_written`` is called with the name of each table once it is
    written, for progress reports.  ``files`` and ``balanced`` are as in ``stage_sources_job``.  Returns
    :func:`release_report` of the new release.
    """

    def write(folder: str) -> None:
        for name, (staging, builder, _, key, n_files) in MART_LAYOUT.items():
            complete, incomplete = split_incomplete(builder(read_raw(spark, sources, staging)))
            write_layout(complete, f"{folder}/tables/{name}", key, (files or {}).get(name, n_files), balanced)
            write_overwrite(incomplete, f"{folder}/quarantine/{name}")
            if on_written:
                on_written(name)

    def check(folder: str) -> None:
        reports = [quality.contract_report(read_parquet(spark, f"{folder}/tables/{name}"), name, layout[2]) for name, layout in MART_LAYOUT.items()]
        report = reports[0]
        for part in reports[1:]:
            report = report.unionByName(part)
        quality.enforce(report)

    make_current(spark, mart_dir, write_version(spark, mart_dir, write, check))
    return release_report(spark, mart_dir)


def live_release(spark: SparkSession, mart_dir: str) -> str:
    """Folder of the live release.  Read all tables of one report from the same release."""
    if not published_versions(spark, mart_dir):
        raise ValueError(f"no release of the mart in {mart_dir} is live")
    return current_path(spark, mart_dir)


def read_released(spark: SparkSession, release: str, table_name: str, columns: StructType | None = None) -> DataFrame:
    """One mart table of a release.  Its files are opened at once to find their columns, unless ``columns`` names them."""
    return read_parquet(spark, f"{release}/tables/{table_name}", schema=columns)


def read_quarantine(spark: SparkSession, release: str, table_name: str, columns: StructType | None = None) -> DataFrame:
    """Rows that a release kept out of a mart table, with the names of their NULL columns; ``columns`` is as in ``read_released``."""
    return read_parquet(spark, f"{release}/quarantine/{table_name}", schema=columns)


def restore_previous_release(spark: SparkSession, mart_dir: str) -> str:
    """Put the release that was live before the present one live again; returns its folder."""
    live = published_versions(spark, mart_dir)
    earlier = [marker for marker in live if version_path(mart_dir, marker) != version_path(mart_dir, live[-1])]
    if not earlier:
        raise ValueError(f"the mart in {mart_dir} has no earlier release")
    make_current(spark, mart_dir, earlier[-1].split("-")[1])
    return live_release(spark, mart_dir)


def release_report(spark: SparkSession, mart_dir: str) -> DataFrame:
    """``table_name, n_rows, n_quarantined`` of the live release, counted in the stored files."""
    release, counts = live_release(spark, mart_dir), None
    n, none = F.count(F.lit(1)), F.lit(0).cast("bigint")
    for name, (_, _, columns, *_) in MART_LAYOUT.items():
        live = read_released(spark, release, name, columns).agg(n.alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows", none.alias("n_quarantined"))
        held = read_quarantine(spark, release, name, columns).agg(n.alias("n")).select(F.lit(name), none, "n")
        counts = live.union(held) if counts is None else counts.union(live).union(held)
    return counts.groupBy("table_name").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_quarantined").alias("n_quarantined"))
