"""Table profiles as report DataFrames.

A profile of any width takes three passes over the data: one aggregate for shape, missing values
and numeric statistics; one grouped count of every string column's values (unpivoted, so one
shuffle serves all columns); and one grouped count over whole rows for duplicates.  Schema facts
come from metadata and read no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType
from pyspark.sql.window import Window

from starmart.functions.missing import is_missing
from starmart.operators.columns import row_digest

TOP_K = 20
PREVIEW_ROWS = 10


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def _numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def schema_report(spark: SparkSession, schema: StructType) -> DataFrame:
    """``position, column_name, data_type, nullable`` for each column; reads no rows."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, nullable boolean")


def shape(df: DataFrame) -> DataFrame:
    """``n_rows, n_columns``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select("n_rows", F.lit(len(df.columns)).alias("n_columns"))


def duplicates(df: DataFrame) -> DataFrame:
    """``n_rows, n_distinct, n_duplicates`` over whole rows; NULL equals NULL.

    Rows are told apart by a digest, so that no whole row is shuffled, and the partial aggregation
    before the shuffle collapses repeated rows where they are read.
    """
    groups = df.groupBy(row_digest(df).alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    totals = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
    )
    return totals.select("n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("n_duplicates"))


def missing(df: DataFrame) -> DataFrame:
    """``column_name, n_missing, missing_fraction``; NaN counts as missing, the share is NULL on no rows."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(is_missing(_q(f.name), f.dataType)).alias(f"_m{i}") for i, f in enumerate(df.schema.fields)]
    one = df.agg(*aggs)
    rows = [
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").alias("n_missing"))
        for i, f in enumerate(df.schema.fields)
    ]
    return one.select("_rows", F.inline(F.array(*rows))).select(
        "column_name",
        "n_missing",
        F.try_divide(F.col("n_missing").cast("double"), F.col("_rows").cast("double")).alias("missing_fraction"),
    )


def numeric_stats(df: DataFrame) -> DataFrame:
    """``column_name, mean, max, min, stddev`` (sample) for each numeric column, all double."""
    cols = _numeric_columns(df)
    schema = "column_name string, mean double, max double, min double, stddev double"
    if not cols:
        return df.sparkSession.createDataFrame([], schema)
    aggs = []
    for i, c in enumerate(cols):
        x = _q(c).cast("double")
        aggs += [F.avg(x).alias(f"_a{i}"), F.max(x).alias(f"_x{i}"), F.min(x).alias(f"_n{i}"), F.stddev_samp(x).alias(f"_s{i}")]
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_a{i}").alias("mean"),
            F.col(f"_x{i}").alias("max"),
            F.col(f"_n{i}").alias("min"),
            F.col(f"_s{i}").alias("stddev"),
        )
        for i, c in enumerate(cols)
    ]
    return one.select(F.inline(F.array(*rows)))


def value_counts(df: DataFrame) -> DataFrame:
    """``column_name, value, n`` for every string column; NULL is its own group."""
    cols = _string_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, value string, n bigint")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), _q(c).alias("value")) for c in cols])
    long = df.select(F.inline(pairs))
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def top_values(counts: DataFrame, k: int = TOP_K, *groups: str) -> DataFrame:
    """The ``k`` most frequent values per column (and ``groups``): count descending, then value ascending, NULL last.

    ``row_number`` with a limit lets Spark keep only ``k`` rows per column in each task before the
    shuffle, so a column with many distinct values never gathers them in one place.
    """
    order = Window.partitionBy(*groups, "column_name").orderBy(F.col("n").desc(), F.col("value").asc_nulls_last())
    ranked = counts.withColumn("value_rank", F.row_number().over(order))
    return ranked.where(F.col("value_rank") <= k).select(*groups, "column_name", "value", "n", "value_rank")


def preview(df: DataFrame, n: int = PREVIEW_ROWS, order_by: list[str] | None = None) -> DataFrame:
    """``n`` rows for a quick look; which rows is undefined unless ``order_by`` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


PROFILE_SCHEMA = "table_name string, column_name string, metric string, value_rank int, text_value string, number_value double"


def profile(df: DataFrame, table_name: str, k: int = TOP_K) -> DataFrame:
    """The whole profile as one long report (three passes over the data).

    Rows: table-level ``n_rows, n_columns, n_distinct_rows, n_duplicates``; per column
    ``data_type`` and ``missing_fraction``; per numeric column ``mean, max, min, stddev``; per
    string column ``top_value`` rows with their rank.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    numeric = _numeric_columns(df)

    # Pass 1: shape, missing values and numeric statistics in one aggregate.
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(is_missing(_q(f.name), f.dataType)).alias(f"_m{i}") for i, f in enumerate(fields)]
    for i, c in enumerate(numeric):
        x = _q(c).cast("double")
        aggs += [F.avg(x).alias(f"_a{i}"), F.max(x).alias(f"_x{i}"), F.min(x).alias(f"_n{i}"), F.stddev_samp(x).alias(f"_s{i}")]
    one = df.agg(*aggs)

    def metric(column: str | None, name: str, number: Column) -> Column:
        return F.struct(
            F.lit(column).cast("string").alias("column_name"),
            F.lit(name).alias("metric"),
            number.cast("double").alias("number_value"),
        )

    rows = [metric(None, "n_rows", F.col("_rows")), metric(None, "n_columns", F.lit(len(fields)))]
    rows += [
        metric(f.name, "missing_fraction", F.try_divide(F.col(f"_m{i}").cast("double"), F.col("_rows").cast("double")))
        for i, f in enumerate(fields)
    ]
    for i, c in enumerate(numeric):
        rows += [
            metric(c, "mean", F.col(f"_a{i}")),
            metric(c, "max", F.col(f"_x{i}")),
            metric(c, "min", F.col(f"_n{i}")),
            metric(c, "stddev", F.col(f"_s{i}")),
        ]
    stats = one.select(F.inline(F.array(*rows))).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "metric",
        F.lit(None).cast("int").alias("value_rank"),
        F.lit(None).cast("string").alias("text_value"),
        "number_value",
    )

    # Schema facts come from metadata.
    types = spark.createDataFrame(
        [(table_name, f.name, "data_type", None, f.dataType.simpleString(), None) for f in fields], PROFILE_SCHEMA
    )

    # Pass 2: duplicates over whole rows.
    dup = duplicates(df).select(
        F.inline(
            F.array(
                F.struct(F.lit("n_distinct_rows").alias("metric"), F.col("n_distinct").cast("double").alias("number_value")),
                F.struct(F.lit("n_duplicates").alias("metric"), F.col("n_duplicates").cast("double").alias("number_value")),
            )
        )
    )
    dup = dup.select(
        F.lit(table_name).alias("table_name"),
        F.lit(None).cast("string").alias("column_name"),
        "metric",
        F.lit(None).cast("int").alias("value_rank"),
        F.lit(None).cast("string").alias("text_value"),
        "number_value",
    )

    # Pass 3: top values of every string column.
    top = top_values(value_counts(df), k).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.lit("top_value").alias("metric"),
        "value_rank",
        F.col("value").alias("text_value"),
        F.col("n").cast("double").alias("number_value"),
    )
    return stats.unionByName(types).unionByName(dup).unionByName(top)


def profile_with_preview(df: DataFrame, table_name: str, k: int = TOP_K, n: int = PREVIEW_ROWS) -> tuple[DataFrame, DataFrame]:
    """The long profile report and, as a separate output, an ``n``-row preview of the table."""
    return profile(df, table_name, k), preview(df, n)
