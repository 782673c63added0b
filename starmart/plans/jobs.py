"""Jobs that read, write and check whole tables: staging, mart build, audit and checked refresh.

All of them run in one Spark application.  Each writes with overwrite semantics, so a rerun on
the same inputs leaves the same tables; each report is read back from what was written.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from starmart.operators import profiling, quality
from starmart.operators.union import SchemaMismatch, align_batch, cast_widened
from starmart.plans import dimensions as dims
from starmart.plans.arrivals import (
    FACT_COLUMNS,
    FACT_SCHEMA,
    RAW_ARRIVALS_SCHEMA,
    SURPLUS_ARRIVAL_COLUMNS,
    build_fact,
    list_arrival_batches,
    read_arrival_batches,
    staged_arrivals,
)
from starmart.operators.union import union_by_position
from starmart.sources.readers import (
    read_code_list,
    read_csv_header,
    read_csv_semicolon,
    read_parquet,
    read_tsv,
    typed_empty_table,
)
from starmart.schemas import schema
from starmart.session import new_run_dir
from starmart.sources.published import current_path, publish, read_published
from starmart.sources.sinks import mark_name, marked_names, overwrite_partitions, path_exists, write_clustered, write_overwrite, write_single_file


@dataclass(frozen=True)
class RawSources:
    """Where the eight raw sources are.

    ``text_format`` is ``"delimited"`` for the original files (comma, semicolon and tab separated
    text, and line-per-code lists) or ``"parquet"`` when they were already read into Parquet with
    every column a string.  Arrival batches are Parquet folders found under ``arrivals_prefix``.
    """

    arrivals_prefix: str
    airports: str
    cities: str
    ports: str
    residence_codes: str
    state_codes: str
    mode_codes: str
    visa_codes: str
    text_format: str = "delimited"

    @classmethod
    def parquet_folder(cls, folder: str) -> "RawSources":
        """All sources as Parquet tables named after the source under one folder."""
        f = folder.rstrip("/")
        return cls(
            arrivals_prefix=f"{f}/arrival_records",
            airports=f"{f}/airport_codes.parquet",
            cities=f"{f}/city_demographics.parquet",
            ports=f"{f}/port_codes.parquet",
            residence_codes=f"{f}/residence_codes.parquet",
            state_codes=f"{f}/state_codes.parquet",
            mode_codes=f"{f}/mode_codes.parquet",
            visa_codes=f"{f}/visa_codes.parquet",
            text_format="parquet",
        )


def _text_reader(sources: RawSources, spark: SparkSession, path: str, kind: str) -> DataFrame:
    if sources.text_format == "parquet":
        return read_parquet(spark, path)
    if kind == "csv":
        return read_csv_header(spark, path)
    if kind == "semicolon":
        return read_csv_semicolon(spark, path)
    if kind == "tsv":
        return read_tsv(spark, path)
    if kind == "codes_with_header":
        return read_code_list(spark, path, header=True)
    return read_code_list(spark, path, header=False)


# Staging table -> (source field of RawSources, reader kind, clustering key, number of files).
STAGING_LAYOUT: dict[str, tuple[str, str, str | None, int]] = {
    "arrivals_staging": ("arrivals_prefix", "arrivals", None, 20),
    "airport_staging": ("airports", "csv", "ident", 20),
    "city_staging": ("cities", "semicolon", "city", 20),
    "port_staging": ("ports", "tsv", "port", 1),
    "cit_res_map_staging": ("residence_codes", "codes_with_header", "value", 1),
    "mode_staging": ("mode_codes", "codes", "value", 1),
    "state_staging": ("state_codes", "codes", "value", 1),
    "visa_staging": ("visa_codes", "codes", "value", 1),
}


def read_raw(spark: SparkSession, sources: RawSources, staging_table: str) -> DataFrame:
    """The raw rows that feed one staging table, with no cleaning."""
    field, kind, _, _ = STAGING_LAYOUT[staging_table]
    path = getattr(sources, field)
    if kind == "arrivals":
        return staged_arrivals(spark, list_arrival_batches(spark, path))
    df = _text_reader(sources, spark, path, kind)
    if kind.startswith("codes"):
        return df.select("value")
    return df


def write_layout(df: DataFrame, path: str, key: str | None, num_files: int, balanced: bool = False) -> None:
    """Write a table as one file, or clustered by ``key`` into at most ``num_files``."""
    if num_files == 1:
        write_single_file(df, path)
    else:
        write_clustered(df, path, key, num_files, balanced)


def _files(layout_files: int, name: str, files: dict[str, int] | None) -> int:
    return (files or {}).get(name, layout_files)


def _counts_report(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    parts = []
    for name, path in written.items():
        stored = read_parquet(spark, path)
        parts.append(
            stored.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), "n_rows", F.lit(len(stored.columns)).alias("n_columns")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stage_sources_job(
    spark: SparkSession,
    sources: RawSources,
    staging_dir: str,
    tables: Sequence[str] | None = None,
    profile: bool = True,
    files: dict[str, int] | None = None,
    balanced: bool = False,
) -> DataFrame:
    """Stage each source into its own Parquet table and profile the staged copy.

    Returns ``table_name, n_rows, n_columns`` read back from the written tables.  Profiles go to
    ``<staging_dir>/_profiles/<table>`` and ten-row previews to ``<staging_dir>/_previews/<table>``.  ``files`` overrides the number of files per table (the
    defaults suit small data; at scale choose about one file per gigabyte), and ``balanced``
    spreads heavy keys over several writers (see ``write_clustered``).
    """
    names = list(tables) if tables is not None else list(STAGING_LAYOUT)
    unknown = [n for n in names if n not in STAGING_LAYOUT]
    if unknown:
        raise ValueError(f"unknown staging tables: {unknown}")
    written = {}
    for name in names:
        _, _, key, n_files = STAGING_LAYOUT[name]
        path = f"{staging_dir.rstrip('/')}/{name}"
        write_layout(read_raw(spark, sources, name), path, key, _files(n_files, name, files), balanced)
        written[name] = path
        if profile:
            report, sample = profiling.profile_with_preview(read_parquet(spark, path), name)
            report.repartition(1).write.mode("overwrite").parquet(f"{staging_dir.rstrip('/')}/_profiles/{name}")
            sample.write.mode("overwrite").parquet(f"{staging_dir.rstrip('/')}/_previews/{name}")
    return _counts_report(spark, written)


# Mart table -> (staging table it is built from, builder, contract, clustering key, number of files).
MART_LAYOUT: dict[str, tuple[str, Callable[[DataFrame], DataFrame], StructType, str | None, int]] = {
    "fact_arrivals": ("arrivals_staging", build_fact, FACT_SCHEMA, "date_file_added", 20),
    "dim_airport_codes": ("airport_staging", dims.build_dim_airport, dims.AIRPORT_SCHEMA, "ident", 20),
    "dim_city_demos": ("city_staging", dims.build_dim_city_demographics, dims.CITY_DEMOGRAPHICS_SCHEMA, "city", 20),
    "dim_port": ("port_staging", dims.build_dim_port, dims.PORT_SCHEMA, None, 1),
    "dim_cit_res": ("cit_res_map_staging", dims.build_dim_city_res, dims.CITY_RES_SCHEMA, None, 1),
    "dim_mode": ("mode_staging", dims.build_dim_mode, dims.MODE_SCHEMA, None, 1),
    "dim_state": ("state_staging", dims.build_dim_state, dims.STATE_SCHEMA, None, 1),
    "dim_visa": ("visa_staging", dims.build_dim_visa, dims.VISA_SCHEMA, None, 1),
}


def _check_names(tables: Sequence[str] | None) -> list[str]:
    names = list(tables) if tables is not None else list(MART_LAYOUT)
    unknown = [n for n in names if n not in MART_LAYOUT]
    if unknown:
        raise ValueError(f"unknown mart tables: {unknown}")
    return names


def build_mart_job(
    spark: SparkSession,
    staging_dir: str,
    mart_dir: str,
    tables: Sequence[str] | None = None,
    files: dict[str, int] | None = None,
    balanced: bool = False,
) -> DataFrame:
    """Build each mart table from its staging table and publish it; report read-back counts.

    Each table replaces its earlier version in one step, and earlier versions stay.  ``files`` and ``balanced`` are as in :func:`stage_sources_job`.
    """
    written = {}
    for name in _check_names(tables):
        staging, builder, _, key, n_files = MART_LAYOUT[name]
        built = builder(read_parquet(spark, f"{staging_dir.rstrip('/')}/{staging}"))
        path = f"{mart_dir.rstrip('/')}/{name}"
        publish(spark, path, lambda folder: write_layout(built, folder, key, _files(n_files, name, files), balanced))
        written[name] = current_path(spark, path)
    return _counts_report(spark, written)


def audit_mart_job(spark: SparkSession, mart_dir: str, tables: Sequence[str] | None = None, enforce: bool = False) -> DataFrame:
    """Check each stored mart table against its contract; optionally raise naming every failure."""
    parts = []
    for name in _check_names(tables):
        stored = read_published(spark, f"{mart_dir.rstrip('/')}/{name}")
        parts.append(quality.contract_report(stored, name, MART_LAYOUT[name][2]))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return quality.enforce(report) if enforce else report


REFRESH_SCHEMA = "table_name string, rows_staged bigint, rows_published bigint, status string, error string"


def refresh_mart_job(
    spark: SparkSession,
    sources: RawSources,
    warehouse_dir: str,
    tables: Sequence[str] | None = None,
    files: dict[str, int] | None = None,
    balanced: bool = False,
) -> DataFrame:
    """Stage, build, check and publish each mart table; a table is published only if every check passes.

    Each table is written beside its published version and checked there before it goes live, so a
    failing or stopped table keeps what was published, and the others go on.  Read the tables with
    ``sources.published.read_published``.  Returns one row
    per table: ``table_name, rows_staged, rows_published, status, error``.
    """
    names = _check_names(tables)
    root = warehouse_dir.rstrip("/")
    staging_dir, mart_dir = f"{root}/staging", f"{root}/mart"
    staging_tables = sorted({MART_LAYOUT[n][0] for n in names})
    staged_counts: dict[str, int] = {}
    staging_errors: dict[str, str] = {}
    for staging in staging_tables:
        try:
            report = stage_sources_job(spark, sources, staging_dir, [staging], files=files, balanced=balanced)
            staged_counts[staging] = report.first()["n_rows"]
        except Exception as exc:  # a bad source fails its own table only
            staging_errors[staging] = f"staging failed: {type(exc).__name__}: {exc}"
    rows = []
    for name in names:
        staging, builder, contract, key, n_files = MART_LAYOUT[name]
        if staging in staging_errors:
            rows.append((name, None, None, "failed", staging_errors[staging]))
            continue
        try:
            built = builder(read_parquet(spark, f"{staging_dir}/{staging}"))
            stored = publish(
                spark,
                f"{mart_dir}/{name}",
                lambda folder: write_layout(built, folder, key, _files(n_files, name, files), balanced),
                lambda written: quality.enforce(quality.contract_report(written, name, contract)),
            )
            rows.append((name, staged_counts[staging], stored.count(), "published", None))
        except quality.ContractViolation as exc:
            bad = sorted(exc.failures, key=lambda f: (f[1], f[2] or ""))
            text = "; ".join(f"{check} {col or '*'}: expected {exp}, got {act}" for _, check, col, exp, act in bad)
            rows.append((name, staged_counts[staging], None, "failed", text))
        except Exception as exc:
            rows.append((name, staged_counts.get(staging), None, "failed", f"{type(exc).__name__}: {exc}"))
    return spark.createDataFrame(rows, REFRESH_SCHEMA)


DAY_PARTITION = "date_file_added"


def _filed_on(batch: DataFrame, days: Sequence[_dt.date]) -> DataFrame:
    """Raw rows of one batch filed on any of ``days``, with a predicate on the raw column that
    Parquet can use to skip row groups."""
    field = batch.schema["dtadfile"]
    texts = [d.strftime("%Y%m%d") for d in days]
    if isinstance(field.dataType, NumericType):
        return batch.where(F.col("dtadfile").isin([int(t) for t in texts]))
    col = F.col("dtadfile").cast("string")
    padded = F.when(col.rlike("^[0-9]{1,7}$"), F.lpad(col, 8, "0")).otherwise(col)
    exact = col.isin(texts)
    if any(t.startswith("0") for t in texts):
        exact = exact | padded.isin(texts)
    return batch.where(exact)


def fact_rows_filed_on(spark: SparkSession, batch_paths: Sequence[str], days: Sequence[_dt.date], batches: Sequence[DataFrame] | None = None) -> DataFrame:
    """Fact rows of the records filed on the given days, reading only those raw rows.

    ``batches`` may pass the already-opened batch scans, so repeated calls do not reread footers.
    """
    opened = list(batches) if batches is not None else read_arrival_batches(spark, batch_paths)
    batches = [_filed_on(align_batch(b, RAW_ARRIVALS_SCHEMA, SURPLUS_ARRIVAL_COLUMNS), days) for b in opened]
    if not batches:
        return typed_empty_table(spark, FACT_SCHEMA)
    staged = union_by_position(RAW_ARRIVALS_SCHEMA, batches, SURPLUS_ARRIVAL_COLUMNS)
    wanted = [d.isoformat() for d in days]
    return build_fact(staged).where(F.col(DAY_PARTITION).isin(wanted))


def read_day_partitioned_fact(spark: SparkSession, table_path: str) -> DataFrame:
    """The day-partitioned fact with its 24 columns in fact order (partition values read as text)."""
    return read_parquet(spark, table_path, schema=FACT_SCHEMA).select(*FACT_COLUMNS)


def fill_day_partitioned_fact(fact: DataFrame, table_path: str) -> None:
    """Write a whole fact as a table partitioned by filing day."""
    fact.hint("rebalance", DAY_PARTITION).write.mode("overwrite").partitionBy(DAY_PARTITION).parquet(table_path)


def _replace_days(spark: SparkSession, rows: DataFrame, days: Sequence[_dt.date], table_path: str) -> None:
    """Make ``rows`` the whole content of the given days' partitions.

    A partition overwrite leaves days without rows alone, so a stored day that has none left is
    overwritten with an empty file.
    """
    folders = {d.isoformat(): f"{table_path.rstrip('/')}/{DAY_PARTITION}={d.isoformat()}" for d in days}
    stored = {day: folder for day, folder in folders.items() if path_exists(spark, folder)}
    overwrite_partitions(rows, table_path, [DAY_PARTITION])
    if not stored:
        return
    filled = {r[0] for r in rows.select(DAY_PARTITION).distinct().collect()}
    for day, folder in stored.items():
        if day not in filled:
            write_overwrite(typed_empty_table(spark, FACT_SCHEMA).drop(DAY_PARTITION), folder)


def refresh_fact_day_job(spark: SparkSession, batch_paths: Sequence[str], day: _dt.date, table_path: str) -> DataFrame:
    """Rebuild one filing day of the day-partitioned fact; every other partition is left untouched."""
    rows = fact_rows_filed_on(spark, batch_paths, [day])
    _replace_days(spark, rows, [day], table_path)
    return read_day_partitioned_fact(spark, table_path)


BACKFILL_SCHEMA = "date_file_added string, n_rows bigint, status string"


def _recorded_units(spark: SparkSession, progress_path: str) -> set[str]:
    """Names of the batches that a progress table records as finished; a small, bounded set."""
    if not path_exists(spark, progress_path):
        return set()
    return {r[0] for r in read_parquet(spark, progress_path).select("unit").distinct().collect()}


def _record_units(spark: SparkSession, progress_path: str, units: Sequence[str]) -> None:
    spark.createDataFrame([(u,) for u in units], "unit string").write.mode("append").parquet(progress_path)


def backfill_fact_days_job(
    spark: SparkSession,
    batch_paths: Sequence[str],
    first: _dt.date,
    last: _dt.date,
    table_path: str,
    progress_path: str,
    days_at_once: int = 8,
    max_days: int | None = None,
) -> DataFrame:
    """Rebuild every filing day in [first, last], resuming after a stop with the first unfinished day.

    The rows of all unfinished days are prepared in one pass over the raw batches and kept in the shared
    folder.  Each day's partition is then overwritten on its own and the day recorded as finished, so a
    restart repeats only days that were not complete.  ``days_at_once`` small jobs run side by side;
    ``max_days`` leaves the days after that many for a later call.  Returns one row per day in the range.
    """
    days = [first + _dt.timedelta(days=i) for i in range((last - first).days + 1)]
    done = marked_names(spark, progress_path)
    todo = [d for d in days if d.isoformat() not in done][:max_days]
    if todo:
        prepared = f"{new_run_dir(spark, 'backfill-days')}/rows"
        fill_day_partitioned_fact(fact_rows_filed_on(spark, batch_paths, todo), prepared)
        filled = marked_names(spark, prepared)
        columns = StructType([f for f in FACT_SCHEMA if f.name != DAY_PARTITION])

        def rebuild(day: str) -> None:
            partition = f"{DAY_PARTITION}={day}"
            if partition in filled:
                rows = read_parquet(spark, f"{prepared}/{partition}", schema=columns).withColumn(DAY_PARTITION, F.lit(day))
                overwrite_partitions(rows, table_path, [DAY_PARTITION], gather=False)
            elif path_exists(spark, f"{table_path.rstrip('/')}/{partition}"):
                write_overwrite(typed_empty_table(spark, columns), f"{table_path.rstrip('/')}/{partition}")
            mark_name(spark, progress_path, day)

        with ThreadPoolExecutor(days_at_once) as pool:
            started = [pool.submit(rebuild, day.isoformat()) for day in todo]
            try:
                for day in started:
                    day.result()
            finally:
                pool.shutdown(cancel_futures=True)
    return backfill_report(spark, table_path, progress_path, first, last)


def backfill_report(spark: SparkSession, table_path: str, progress_path: str, first: _dt.date, last: _dt.date) -> DataFrame:
    """Per day in [first, last]: rows now in its partition, and whether it is recorded as done."""
    calendar = spark.sql(
        f"SELECT CAST(d AS STRING) AS date_file_added FROM "
        f"(SELECT explode(sequence(DATE '{first.isoformat()}', DATE '{last.isoformat()}', INTERVAL 1 DAY)) AS d)"
    )
    if path_exists(spark, table_path):
        counts = (
            read_day_partitioned_fact(spark, table_path)
            .where(F.col(DAY_PARTITION).between(first.isoformat(), last.isoformat()))
            .groupBy(DAY_PARTITION)
            .agg(F.count(F.lit(1)).alias("n_rows"))
        )
    else:
        counts = spark.createDataFrame([], "date_file_added string, n_rows bigint")
    finished = sorted(marked_names(spark, progress_path))
    done = spark.createDataFrame([(day, True) for day in finished], "date_file_added string, _done boolean")
    out = calendar.join(counts, DAY_PARTITION, "left").join(done, DAY_PARTITION, "left")
    status = F.when(F.col("_done"), F.lit("done")).otherwise(F.lit("pending"))
    return out.select(DAY_PARTITION, F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), status.alias("status"))


BATCH_COLUMN = "source_batch"


def _check_fits_declared(batch: DataFrame, path: str) -> None:
    """An incremental staging table keeps the declared types, so a batch holding text where a
    number is declared cannot be appended without changing the table; reject it by name."""
    for field in RAW_ARRIVALS_SCHEMA.fields:
        got = batch.schema[field.name].dataType
        if isinstance(got, StringType) and not isinstance(field.dataType, StringType):
            raise SchemaMismatch(f"{path}: column {field.name} is text, the staged table declares {field.dataType.simpleString()}")


def incremental_stage_job(
    spark: SparkSession,
    landing_prefix: str,
    staging_path: str,
    progress_path: str,
    batches_per_job: int = 12,
    max_jobs: int | None = None,
) -> DataFrame:
    """Stage only batch folders not yet recorded as staged, then record them.

    The staging table is partitioned by source batch, and each run replaces exactly its batches'
    partitions, so a batch whose write did not finish is written again in full and never twice.
    Returns the staged rows under the declared 28-column schema.
    """
    found = list_arrival_batches(spark, landing_prefix)
    done = _recorded_units(spark, progress_path)
    todo = [p for p in found if p.rstrip("/").rsplit("/", 1)[-1] not in done]
    jobs = 0
    for start in range(0, len(todo), batches_per_job):
        if max_jobs is not None and jobs >= max_jobs:
            break
        chunk = todo[start : start + batches_per_job]
        frames = []
        for path in chunk:
            batch = align_batch(read_parquet(spark, path), RAW_ARRIVALS_SCHEMA, SURPLUS_ARRIVAL_COLUMNS)
            _check_fits_declared(batch, path)
            frames.append(batch.withColumn(BATCH_COLUMN, F.lit(path.rstrip("/").rsplit("/", 1)[-1])))
        typed = [f.select(*[cast_widened(F.col(c.name), f.schema[c.name].dataType, c.dataType).alias(c.name) for c in RAW_ARRIVALS_SCHEMA.fields], BATCH_COLUMN) for f in frames]
        out = typed[0]
        for f in typed[1:]:
            out = out.unionByName(f)
        overwrite_partitions(out, staging_path, [BATCH_COLUMN], gather=False)
        _record_units(spark, progress_path, [p.rstrip("/").rsplit("/", 1)[-1] for p in chunk])
        jobs += 1
    return read_incremental_staging(spark, staging_path)


def read_incremental_staging(spark: SparkSession, staging_path: str) -> DataFrame:
    """The incrementally staged arrivals under the declared schema (empty if nothing is staged)."""
    if not path_exists(spark, staging_path):
        return typed_empty_table(spark, RAW_ARRIVALS_SCHEMA)
    with_batch = StructType(RAW_ARRIVALS_SCHEMA.fields + [schema(f"{BATCH_COLUMN} string").fields[0]])
    return read_parquet(spark, staging_path, schema=with_batch).select(*RAW_ARRIVALS_SCHEMA.fieldNames())


def stage_arrivals_job(spark: SparkSession, arrivals_prefix: str, staging_path: str, profile_path: str | None = None) -> DataFrame:
    """Discover batches under a prefix, stage them into one table, profile it, and read it back."""
    staged = staged_arrivals(spark, list_arrival_batches(spark, arrivals_prefix))
    _, _, key, n_files = STAGING_LAYOUT["arrivals_staging"]
    write_layout(staged, staging_path, key, n_files)
    stored = read_parquet(spark, staging_path)
    if profile_path:
        report, sample = profiling.profile_with_preview(stored, "arrivals_staging")
        report.repartition(1).write.mode("overwrite").parquet(profile_path)
        sample.write.mode("overwrite").parquet(f"{profile_path.rstrip('/')}_preview")
    return stored.select(*RAW_ARRIVALS_SCHEMA.fieldNames())


def _run_dir(spark: SparkSession, label: str) -> str:
    from starmart.session import new_run_dir

    return new_run_dir(spark, label)


def stage_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage every arrival batch of a Parquet source folder into a fresh run folder and read it back."""
    run = _run_dir(spark, "stage-arrivals")
    return stage_arrivals_job(spark, f"{source_dir.rstrip('/')}/arrival_records", f"{run}/arrivals_staging", f"{run}/_profiles/arrivals_staging")


def stage_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage all eight sources of a Parquet source folder; rows and columns read back per table."""
    return stage_sources_job(spark, RawSources.parquet_folder(source_dir), f"{_run_dir(spark, 'stage-sources')}/staging")


def build_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the sources, then build and write the eight mart tables; rows and columns read back."""
    run = _run_dir(spark, "build-mart")
    stage_sources_job(spark, RawSources.parquet_folder(source_dir), f"{run}/staging", profile=False)
    return build_mart_job(spark, f"{run}/staging", f"{run}/mart")


def audit_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage, build and store the mart, then check every stored table against its contract."""
    run = _run_dir(spark, "audit-mart")
    stage_sources_job(spark, RawSources.parquet_folder(source_dir), f"{run}/staging", profile=False)
    build_mart_job(spark, f"{run}/staging", f"{run}/mart")
    return audit_mart_job(spark, f"{run}/mart")


def refresh_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sources to a checked mart in one run, publishing only tables that pass every check."""
    return refresh_mart_job(spark, RawSources.parquet_folder(source_dir), _run_dir(spark, "refresh-mart"))


CODE_LIST_STAGING = {
    "residence": "cit_res_map_staging",
    "state": "state_staging",
    "mode": "mode_staging",
    "visa": "visa_staging",
}


def stage_code_lists_job(spark: SparkSession, sources: RawSources, staging_dir: str) -> DataFrame:
    """Stage the four code lists (one table each, column ``value`` only) and profile them.

    Returns ``list_name, value`` read back from the four written tables.
    """
    stage_sources_job(spark, sources, staging_dir, list(CODE_LIST_STAGING.values()))
    parts = [
        read_parquet(spark, f"{staging_dir.rstrip('/')}/{table}").select(F.lit(name).alias("list_name"), "value")
        for name, table in CODE_LIST_STAGING.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stage_table_job(spark: SparkSession, sources: RawSources, staging_dir: str, staging_table: str) -> DataFrame:
    """Stage one source, profile the staged copy, and return the staged table as read back."""
    stage_sources_job(spark, sources, staging_dir, [staging_table])
    return read_parquet(spark, f"{staging_dir.rstrip('/')}/{staging_table}")


# Reference SQL (DuckDB) for the staging and mart jobs.
def _arrivals_sql(name: str) -> str:
    from starmart.plans import arrivals

    return getattr(arrivals, name)


STAGE_ARRIVALS_SQL = _arrivals_sql("STAGED_ARRIVALS_SQL")

STAGE_SOURCES_SQL = f"""
SELECT 'arrivals_staging' AS table_name, count(*) AS n_rows, 28 AS n_columns FROM ({STAGE_ARRIVALS_SQL})
UNION ALL SELECT 'airport_staging', count(*), 12 FROM airport_codes
UNION ALL SELECT 'city_staging', count(*), 12 FROM city_demographics
UNION ALL SELECT 'port_staging', count(*), 3 FROM port_codes
UNION ALL SELECT 'cit_res_map_staging', count(*), 1 FROM residence_codes
UNION ALL SELECT 'mode_staging', count(*), 1 FROM mode_codes
UNION ALL SELECT 'state_staging', count(*), 1 FROM state_codes
UNION ALL SELECT 'visa_staging', count(*), 1 FROM visa_codes
"""

BUILD_MART_SQL = f"""
SELECT 'fact_arrivals' AS table_name, count(*) AS n_rows, 24 AS n_columns FROM ({_arrivals_sql("FACT_ARRIVALS_SQL")})
UNION ALL SELECT 'dim_airport_codes', count(*), 13 FROM airport_codes
UNION ALL SELECT 'dim_city_demos', count(*), 11 FROM city_demographics
UNION ALL SELECT 'dim_port', count(*), 3 FROM port_codes
UNION ALL SELECT 'dim_cit_res', count(*), 2 FROM residence_codes
UNION ALL SELECT 'dim_mode', count(*), 2 FROM mode_codes
UNION ALL SELECT 'dim_state', count(*), 2 FROM state_codes
UNION ALL SELECT 'dim_visa', count(*), 2 FROM visa_codes
"""


def _audit_contracts() -> list[tuple[str, str, str]]:
    from starmart.plans import dimensions

    return [
        ("fact_arrivals", _arrivals_sql("FACT_ARRIVALS_SQL"),
         "ID int, year int, month int, city string, res int, port string, arrival_date date, arrival_mode int, "
         "us_address_state string, departure_date string, age int, visa_code int, date_file_added string, "
         "loc_visa_issued string, arrival_flag string, departure_flag string, match_flag string, birth_year string, "
         "date_admitted_to string, admission_number bigint, flight_number string, visa_type string, gender string, airline string"),
        ("dim_airport_codes", dimensions.DIM_AIRPORT_SQL,
         "ident string, type string, name string, elevation_ft int, continent string, iso_country string, iso_region string, "
         "municipality string, gps_code string, iata_code string, local_code string, lon string, lat string"),
        ("dim_city_demos", dimensions.DIM_CITY_DEMOGRAPHICS_SQL,
         "city string, state string, median_age float, male_population int, female_population int, total_population int, "
         "num_veterans int, num_foreign_born int, avg_hhd_size float, state_code string, race string"),
        ("dim_port", dimensions.DIM_PORT_SQL, "port string, city string, state string"),
        ("dim_cit_res", dimensions.DIM_CITY_RES_SQL, "city_res string, city_res_desc string"),
        ("dim_mode", dimensions.DIM_MODE_SQL, "arrival_mode string, arrival_mode_desc string"),
        ("dim_state", dimensions.DIM_STATE_SQL, "us_address_state string, state_desc string"),
        ("dim_visa", dimensions.DIM_VISA_SQL, "visa_code string, visa_desc string"),
    ]


# Each mart table with its reference SQL and its declared columns.
AUDIT_CONTRACTS = _audit_contracts()


def _audit_sql() -> str:
    from starmart.plans import audits

    parts = []
    for name, sql, cols in AUDIT_CONTRACTS:
        columns = [tuple(item.split()) for item in cols.split(", ")]
        parts.append(f"SELECT * FROM ({audits._contract_sql(name, sql, columns)})")
    return "\nUNION ALL\n".join(parts)


AUDIT_MART_SQL = _audit_sql()


# Raw source table each mart table is built from.
MART_SOURCES = {
    "dim_airport_codes": "airport_codes",
    "dim_city_demos": "city_demographics",
    "dim_port": "port_codes",
    "dim_cit_res": "residence_codes",
    "dim_mode": "mode_codes",
    "dim_state": "state_codes",
    "dim_visa": "visa_codes",
}


def build_table(spark: SparkSession, source_dir: str, mart_table: str, out_dir: str | None = None) -> DataFrame:
    """Build one mart table from its raw source, write it with its layout, and read it back."""
    if mart_table not in MART_LAYOUT:
        raise ValueError(f"unknown mart table {mart_table!r}")
    _, builder, _, key, n_files = MART_LAYOUT[mart_table]
    if mart_table == "fact_arrivals":
        from starmart.plans.arrivals import staged_from_sources

        source = staged_from_sources(spark, source_dir)
    else:
        source = dims.read_source(spark, source_dir, MART_SOURCES[mart_table])
    path = f"{(out_dir or _run_dir(spark, 'build'))}/{mart_table}"
    write_layout(builder(source), path, key, n_files)
    return read_parquet(spark, path)


def fact_arrivals_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The arrivals fact written hash-clustered by filing day into at most 20 files, read back."""
    return build_table(spark, source_dir, "fact_arrivals")


def dim_airport_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The airport dimension written hash-clustered by ident into at most 20 files, read back."""
    return build_table(spark, source_dir, "dim_airport_codes")


def dim_city_demographics_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The city demographics dimension written hash-clustered by city into at most 20 files, read back."""
    return build_table(spark, source_dir, "dim_city_demos")


def dim_port_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The port dimension written as a single file, read back."""
    return build_table(spark, source_dir, "dim_port")


def dim_city_res_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The residence dimension written as a single file, read back."""
    return build_table(spark, source_dir, "dim_cit_res")


def dim_mode_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The travel-mode dimension written as a single file, read back."""
    return build_table(spark, source_dir, "dim_mode")


def dim_state_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The destination-state dimension written as a single file, read back."""
    return build_table(spark, source_dir, "dim_state")


def dim_visa_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The visa dimension written as a single file, read back."""
    return build_table(spark, source_dir, "dim_visa")


def _refresh_sql() -> str:
    from starmart.plans import audits

    staged_rows = {
        "fact_arrivals": f"(SELECT count(*) FROM ({STAGE_ARRIVALS_SQL}))",
        "dim_airport_codes": "(SELECT count(*) FROM airport_codes)",
        "dim_city_demos": "(SELECT count(*) FROM city_demographics)",
        "dim_port": "(SELECT count(*) FROM port_codes)",
        "dim_cit_res": "(SELECT count(*) FROM residence_codes)",
        "dim_mode": "(SELECT count(*) FROM mode_codes)",
        "dim_state": "(SELECT count(*) FROM state_codes)",
        "dim_visa": "(SELECT count(*) FROM visa_codes)",
    }
    parts = []
    for name, sql, cols in AUDIT_CONTRACTS:
        columns = [tuple(item.split()) for item in cols.split(", ")]
        findings = audits._contract_sql(name, sql, columns)
        parts.append(
            f"SELECT '{name}' AS table_name, {staged_rows[name]} AS rows_staged, "
            f"CASE WHEN bool_and(passed) THEN (SELECT count(*) FROM ({sql})) END AS rows_published, "
            "CASE WHEN bool_and(passed) THEN 'published' ELSE 'failed' END AS status, "
            "string_agg(CASE WHEN NOT passed THEN check_name || ' ' || COALESCE(column_name, '*') || ': expected ' || expected "
            "|| ', got ' || actual END, '; ' ORDER BY check_name, COALESCE(column_name, '')) AS error "
            f"FROM ({findings})"
        )
    return "\nUNION ALL\n".join(parts)


REFRESH_MART_SQL = _refresh_sql()
