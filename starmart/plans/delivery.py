"""Tables handed over as standard comma-separated text that reads back without loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.sources.readers import read_csv_exact
from starmart.sources.sinks import write_csv_exact


class DeliveryMismatch(ValueError):
    """Raised when delivered text does not read back as the table it was written from."""


def _fingerprint(df: DataFrame) -> tuple:
    """Rows of a table and two sums over them that any changed, lost or repeated value alters."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    # Nulls do not enter a hash, so their places do.
    nulls = F.concat_ws("", *[c.isNull().cast("int").cast("string") for c in columns])
    sums = [F.sum(F.xxhash64(F.lit(seed), nulls, *columns).cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(df.agg(F.count(F.lit(1)), *sums).first())


def deliver_csv_job(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table to its own folder of ``out_dir`` as text, and compare every value read back.

    Raises :class:`DeliveryMismatch` naming the first table that differs.  Returns
    :func:`delivery_report` over the delivered text.
    """
    delivered = {}
    for name, table in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        write_csv_exact(table, path)
        delivered[name] = read_csv_exact(spark, path, table.schema)
        if _fingerprint(delivered[name]) != _fingerprint(table):
            raise DeliveryMismatch(f"{path} does not read back as the table {name}")
    return delivery_report(delivered)


def delivery_report(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, n_rows, n_null, n_empty, n_chars`` for every text column, one pass a table."""
    report = None
    for name, table in tables.items():
        texts = [f.name for f in table.schema.fields if isinstance(f.dataType, StringType)]
        counts = [F.count(F.lit(1)).alias("n_rows")]
        for i, c in enumerate(texts):
            col = F.col(f"`{c}`")
            counts.append(F.struct(
                F.count_if(col.isNull()).alias("n_null"), F.count_if(col == "").alias("n_empty"),
                F.coalesce(F.sum(F.length(col)), F.lit(0)).cast("bigint").alias("n_chars"),
            ).alias(f"_{i}"))
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), "n_rows", f"_{i}.n_null", f"_{i}.n_empty", f"_{i}.n_chars") for i, c in enumerate(texts)])
        part = table.agg(*counts).select(F.lit(name).alias("table_name"), F.inline(rows))
        report = part if report is None else report.unionByName(part)
    return report
