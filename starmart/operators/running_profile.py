"""A table's profile kept current as batches come in, without reading earlier batches again.

Each batch leaves three partial results: figures and sketches per column, counts per text value, and
the distinct rows.  Each of them reads the batch where it is stored, as a copy kept in memory would take
more room than its files.  Partial results of any batches add up to the profile of all
their rows.  A batch's partial results replace those of an earlier attempt, and count only once all
three are stored, so a stopped load is simply run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType
from pyspark.sql.window import Window

from starmart.functions.missing import is_missing
from starmart.operators.profiling import top_values
from starmart.sources.readers import read_parquet
from starmart.sources.sinks import overwrite_partitions

BATCH = "batch"
# Sketch sizes: about 0.8% error for distinct values, 0.4% of the rows for a median's place.
DISTINCT_BITS = 14
MEDIAN_SIZE = 800


def _column_figures(field, col: Column) -> Column:
    """Partial results of one column; numbers have figures that text has not."""
    is_number = isinstance(field.dataType, NumericType)
    x = col.cast("double") if is_number else F.lit(None).cast("double")
    text = (x + 0.0).cast("string") if is_number else col.cast("string")
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.lit(field.dataType.simpleString()).alias("data_type"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_missing(col, field.dataType)).alias("n_missing"),
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        F.max(x).alias("max"),
        F.min(x).alias("min"),
        (F.var_pop(x) * F.count(x)).alias("spread"),
        F.hll_sketch_agg(text, F.lit(DISTINCT_BITS)).alias("distinct_sketch"),
        # A sketch skips NaN, which is the largest number.
        (F.kll_sketch_agg_double(F.when(F.isnan(x), float("inf")).otherwise(x), F.lit(MEDIAN_SIZE)) if is_number else F.lit(None).cast("binary")).alias("median_sketch"),
    )


def add_batches(rows: DataFrame, profile_dir: str) -> None:
    """Add one or more batches to the profile stored in ``profile_dir``.

    ``rows`` has the table's columns and ``batch``, a number that orders the batches.  Batches that the
    profile already holds are replaced.
    """
    fields = [f for f in rows.schema.fields if f.name != BATCH]
    one = rows.groupBy(BATCH).agg(F.array(*[_column_figures(f, F.col(f"`{f.name}`")) for f in fields]).alias("_columns"))
    texts = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`").alias("value")) for f in fields if isinstance(f.dataType, StringType)]
    if texts:
        values = rows.select(BATCH, F.inline(F.array(*texts))).groupBy(BATCH, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        overwrite_partitions(values, f"{profile_dir}/values", [BATCH])
    # Equal rows have equal text; the digest keeps one short value for each.
    packed = F.to_json(F.struct(*[F.col(f"`{f.name}`").alias(f"_{i}") for i, f in enumerate(fields)]))
    overwrite_partitions(rows.select(BATCH, F.unhex(F.sha2(packed, 256)).alias("row")).distinct(), f"{profile_dir}/rows", [BATCH])
    # Written last: a batch without its columns does not count.
    overwrite_partitions(one.select(BATCH, F.posexplode("_columns").alias("position", "_c")).select(BATCH, "position", "_c.*"), f"{profile_dir}/columns", [BATCH])


def stored_batches(spark: SparkSession, profile_dir: str) -> DataFrame:
    """The batches that a stored profile holds."""
    return read_parquet(spark, f"{profile_dir}/columns").select(BATCH).distinct()


def read_profile(spark: SparkSession, profile_dir: str, upto: DataFrame | None = None, k: int = 20) -> DataFrame:
    """The profile of all stored batches up to each one in ``upto`` (``batch``), by default the latest.

    Rows are those of ``profiling.profile`` with ``batch`` in place of the table's name, and two metrics
    more for each column, in ``estimate``: ``distinct_values``, and for numbers ``median``.  NaN counts as
    the largest number.
    """
    latest = upto if upto is not None else stored_batches(spark, profile_dir).agg(F.max(BATCH).alias(BATCH))
    latest = F.broadcast(latest.select(F.col(BATCH).cast("int").alias("_upto")))

    def read(name: str) -> DataFrame:
        return read_parquet(spark, f"{profile_dir}/{name}").join(latest, F.col(BATCH) <= F.col("_upto"))

    def report(df: DataFrame, column: Column, metric: Column, rank: Column = F.lit(None), text: Column = F.lit(None), number: Column = F.lit(None), estimate: Column = F.lit(None)) -> DataFrame:
        return df.select(
            F.col("_upto").alias(BATCH), column.cast("string").alias("column_name"), metric.alias("metric"), rank.cast("int").alias("value_rank"),
            text.cast("string").alias("text_value"), number.cast("double").alias("number_value"), estimate.cast("double").alias("estimate"),
        )

    of_column = Window.partitionBy("_upto", "column_name")
    parts = read("columns").withColumn("_mean", F.sum(F.col("mean") * F.col("n")).over(of_column) / F.nullif(F.sum("n").over(of_column), F.lit(0)))
    columns = parts.groupBy("_upto", "column_name", "data_type").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_missing").alias("n_missing"), F.sum("n").alias("n"), F.max("_mean").alias("mean"), F.max("max").alias("max"), F.min("min").alias("min"),
        F.sum(F.col("spread") + F.col("n") * (F.col("mean") - F.col("_mean")) ** 2).alias("spread"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_sketch")).alias("distinct_values"),
        F.kll_merge_agg_double("median_sketch").alias("_medians"),
    )
    is_number = F.col("data_type") != "string"
    middle = F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("_medians", F.lit(0.5)))
    metric = lambda name, number=F.lit(None), text=F.lit(None), estimate=F.lit(None), of_numbers=False: F.when(
        is_number if of_numbers else F.lit(True),
        F.struct(F.lit(name).alias("metric"), text.cast("string").alias("text"), number.cast("double").alias("number"), estimate.cast("double").alias("estimate")),
    )
    metrics = F.array_compact(F.array(
        metric("data_type", text=F.col("data_type")),
        metric("missing_fraction", F.try_divide(F.col("n_missing").cast("double"), F.col("n_rows"))),
        metric("mean", F.col("mean"), of_numbers=True), metric("max", F.col("max"), of_numbers=True), metric("min", F.col("min"), of_numbers=True),
        metric("stddev", F.when(F.col("n") > 1, F.sqrt(F.col("spread") / (F.col("n") - 1))), of_numbers=True),
        metric("distinct_values", estimate=F.col("distinct_values")),
        metric("median", estimate=F.when(middle == float("inf"), F.lit(float("nan"))).otherwise(middle), of_numbers=True),
    ))
    out = report(columns.select("_upto", "column_name", F.inline(metrics)), F.col("column_name"), F.col("metric"), text=F.col("text"), number=F.col("number"), estimate=F.col("estimate"))

    # A row is new in the first batch that has it.
    distinct = read_parquet(spark, f"{profile_dir}/rows").groupBy("row").agg(F.min(BATCH).alias(BATCH)).groupBy(BATCH).agg(F.count(F.lit(1)).alias("_new"))
    distinct = distinct.join(latest, F.col(BATCH) <= F.col("_upto")).groupBy("_upto").agg(F.sum("_new").alias("_distinct"))
    whole = columns.groupBy("_upto").agg(F.max("n_rows").alias("_rows"), F.count(F.lit(1)).alias("_columns")).join(distinct, "_upto")
    totals = {"n_rows": F.col("_rows"), "n_columns": F.col("_columns"), "n_distinct_rows": F.col("_distinct"), "n_duplicates": F.col("_rows") - F.col("_distinct")}
    table = whole.select("_upto", F.inline(F.array(*[F.struct(F.lit(name).alias("metric"), n.cast("double").alias("number")) for name, n in totals.items()])))
    out = out.unionByName(report(table, F.lit(None), F.col("metric"), number=F.col("number")))
    if "string" in {row[0] for row in columns.select("data_type").distinct().collect()}:
        counts = read("values").groupBy("_upto", "column_name", "value").agg(F.sum("n").alias("n"))
        top = top_values(counts, k, "_upto")
        out = out.unionByName(report(top, F.col("column_name"), F.lit("top_value"), F.col("value_rank"), F.col("value"), F.col("n")))
    return out
