"""Continuous staging and aggregation of arrival records with Structured Streaming.

Arrival exports land as Parquet files in one folder per export layout; each folder is read as a
file stream with its own schema, aligned to the declared 28 columns by position, and the streams
are unioned.  Every query keeps its progress (and, for aggregations, its state) in a checkpoint
location, so a stopped query resumes where it left off: file sinks are exactly-once, and
aggregations write each micro-batch's updated rows to a folder named after the batch id, which a
replayed batch simply rewrites.  ``available_now`` runs process everything that has landed and
stop, which is how a scheduled incremental job uses the same code.

The aggregations keep no watermark, because no record may be dropped for lateness; their state
is bounded by ports times days for daily counts and by record numbers for deduplication, whose state
is therefore kept in RocksDB, on disk, and not in the executors' memory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from starmart.operators.union import SchemaMismatch, align_batch, cast_widened
from starmart.plans.arrivals import RAW_ARRIVALS_SCHEMA, SURPLUS_ARRIVAL_COLUMNS, build_fact, filing_date

EPOCH = "batch_id"
_LATEST = "9999-12-31"


@dataclass(frozen=True)
class LandingFolder:
    """A folder where arrival files of one export layout land, and that layout's schema."""

    path: str
    schema: StructType


def staged_stream(spark: SparkSession, folders: Sequence[LandingFolder], max_files_per_trigger: int | None = None) -> DataFrame:
    """All landing folders as one stream of staged rows under the declared arrivals schema."""
    parts = []
    for folder in folders:
        reader = spark.readStream.schema(folder.schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        raw = reader.parquet(folder.path)
        aligned = align_batch(raw, RAW_ARRIVALS_SCHEMA, SURPLUS_ARRIVAL_COLUMNS)
        for field in RAW_ARRIVALS_SCHEMA.fields:
            # The streamed table keeps the declared types; text cannot flow into a number column.
            if isinstance(aligned.schema[field.name].dataType, StringType) and not isinstance(field.dataType, StringType):
                raise SchemaMismatch(f"{folder.path}: column {field.name} is text, the staged table declares {field.dataType.simpleString()}")
        parts.append(
            aligned.select(
                *[cast_widened(F.col(f.name), aligned.schema[f.name].dataType, f.dataType).alias(f.name) for f in RAW_ARRIVALS_SCHEMA.fields]
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _finish(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def stream_stage(spark: SparkSession, folders: Sequence[LandingFolder], output_path: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every landed record, once, to the staging table at ``output_path``."""
    stream = staged_stream(spark, folders, max_files_per_trigger)
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", output_path)
    return _finish(_run(writer, available_now), available_now)


def stream_fact(spark: SparkSession, folders: Sequence[LandingFolder], output_path: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Clean landed records into fact rows (the batch builder's rules) and append them once each."""
    fact = build_fact(staged_stream(spark, folders, max_files_per_trigger))
    writer = fact.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", output_path)
    return _finish(_run(writer, available_now), available_now)


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _large_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on disk, unless the session names a provider of its own.

    A query that goes on from a checkpoint keeps the provider that it began with.
    """
    before = spark.conf.get(STATE_PROVIDER)
    if before == IN_MEMORY:
        spark.conf.set(STATE_PROVIDER, ON_DISK)
    try:
        yield
    finally:
        spark.conf.set(STATE_PROVIDER, before)


def _write_updates(output_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed micro-batch rewrites its own folder, so each update is stored exactly once.
        batch.write.mode("overwrite").parquet(f"{output_path.rstrip('/')}/{EPOCH}={batch_id:010d}")

    return write


def _updates(stream: DataFrame, output_path: str, checkpoint: str, available_now: bool, mode: str = "update") -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(_write_updates(output_path))
    return _finish(_run(writer, available_now), available_now)


def stream_port_daily_counts(spark: SparkSession, folders: Sequence[LandingFolder], output_path: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep arrivals per (port, arrival day); a late record updates its day's count."""
    fact = build_fact(staged_stream(spark, folders, max_files_per_trigger))
    counts = fact.groupBy("port", "arrival_date").agg(F.count(F.lit(1)).alias("arrivals"))
    return _updates(counts, output_path, checkpoint, available_now)


def latest_updates(spark: SparkSession, output_path: str, keys: Sequence[str]) -> DataFrame:
    """The current value of every key: its row from the latest micro-batch that updated it."""
    updates = spark.read.parquet(output_path)
    values = [c for c in updates.columns if c not in keys and c != EPOCH]
    packed = F.max_by(F.struct(*values), F.col(EPOCH))
    return updates.groupBy(*keys).agg(packed.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def stream_dedupe(spark: SparkSession, folders: Sequence[LandingFolder], output_path: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep, per record number, the earliest filed version seen so far (unreadable days count as latest).

    State holds one row per record number; a micro-batch emits only the record numbers it touched.
    """
    stream = staged_stream(spark, folders, max_files_per_trigger)
    filed = F.coalesce(filing_date("dtadfile"), F.lit(_LATEST).cast("date"))
    row = F.struct(*[F.col(c) for c in RAW_ARRIVALS_SCHEMA.fieldNames()])
    best = stream.groupBy(F.col("cicid").alias("_key")).agg(F.min(F.struct(filed.alias("_filed"), row.alias("_row"))).alias("_best"))
    flat = best.select("_key", "_best._row.*").drop("_key")
    with _large_state(spark):
        return _updates(flat.withColumn("_cicid_key", F.col("cicid")), output_path, checkpoint, available_now)


def deduped_records(spark: SparkSession, output_path: str) -> DataFrame:
    """The current first-seen version of every record number."""
    return latest_updates(spark, output_path, ["_cicid_key"]).select(*RAW_ARRIVALS_SCHEMA.fieldNames())


def stream_null_monitor(spark: SparkSession, folders: Sequence[LandingFolder], output_path: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running row and NULL counts of every staged column; each micro-batch stores the running totals."""
    stream = staged_stream(spark, folders, max_files_per_trigger)
    cols = RAW_ARRIVALS_SCHEMA.fieldNames()
    totals = stream.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return _updates(totals.withColumn("_all", F.lit(1)), output_path, checkpoint, available_now, mode="update")


def null_totals(spark: SparkSession, output_path: str) -> DataFrame:
    """``column_name, n_rows, n_null`` from the latest running totals."""
    latest = latest_updates(spark, output_path, ["_all"])
    cols = RAW_ARRIVALS_SCHEMA.fieldNames()
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("n_rows"), F.col(f"`{c}`").alias("n_null")) for c in cols])
    return latest.select(F.inline(rows))
