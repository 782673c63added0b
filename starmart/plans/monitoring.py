"""Whether a port's arrivals look as they usually do, so that missing or doubled loads show early."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.plans.arrivals import FACT_ARRIVALS_SQL, fact_from_sources

WEEKS = 8


def unusual_port_days(fact: DataFrame) -> DataFrame:
    """Each port's arrivals per day beside the median of the same weekday in the eight weeks before.

    A day is ``low`` or ``high`` when it is more than four standard deviations of a Poisson count away
    from usual.  A port's days run from its first arrival to the last of the whole fact, days without
    arrivals included, so a silent port shows; its first eight weeks are left out.  Windows run over one
    row per port and day.
    """
    counts = fact.where(F.col("arrival_date").isNotNull()).groupBy("port", "arrival_date").agg(F.count(F.lit(1)).alias("arrivals"))
    last = fact.agg(F.max("arrival_date")).first()[0]
    days = counts.groupBy("port").agg(F.min("arrival_date").alias("_first"))
    days = days.select("port", "_first", F.explode(F.sequence("_first", F.lit(last).cast("date"))).alias("arrival_date"))
    filled = days.join(counts.withColumnRenamed("port", "_port"), F.col("port").eqNullSafe(F.col("_port")) & (days["arrival_date"] == counts["arrival_date"]), "left").select(
        "port", "_first", days["arrival_date"], F.coalesce("arrivals", F.lit(0)).cast("bigint").alias("arrivals")
    )
    by_day = Window.partitionBy("port").orderBy("arrival_date")
    before = F.array_sort(F.array(*[F.lag("arrivals", 7 * week).over(by_day) for week in range(1, WEEKS + 1)]))
    usual = filled.withColumn("_before", before).where(F.datediff("arrival_date", "_first") >= 7 * WEEKS)
    usual = usual.withColumn("usual", (F.get("_before", WEEKS // 2 - 1) + F.get("_before", WEEKS // 2)) / 2)
    apart = F.col("arrivals") - F.col("usual")
    unusual = apart * apart > 16 * F.greatest("usual", F.lit(1.0))
    status = F.when(unusual & (apart < 0), "low").when(unusual, "high").otherwise("normal")
    return usual.select("port", "arrival_date", "arrivals", "usual", status.alias("status"))


def flag_unusual_port_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ports' daily arrivals marked as low, high or normal for their weekday."""
    return unusual_port_days(fact_from_sources(spark, source_dir))


# Reference SQL (DuckDB).
FLAG_UNUSUAL_PORT_DAYS_SQL = f"""
WITH fact AS ({FACT_ARRIVALS_SQL}),
ports AS (SELECT port, min(arrival_date) AS first FROM fact GROUP BY port),
days AS (SELECT port, first, CAST(unnest(generate_series(first, (SELECT max(arrival_date) FROM fact), INTERVAL 1 DAY)) AS DATE) AS day FROM ports),
counts AS (SELECT port, arrival_date, count(*) AS n FROM fact GROUP BY 1, 2),
filled AS (SELECT days.port, first, day, COALESCE(n, 0) AS n FROM days LEFT JOIN counts ON days.port = counts.port AND day = arrival_date),
usual AS (SELECT a.port, a.day, a.n, median(b.n) AS usual FROM filled a JOIN filled b ON a.port = b.port AND (a.day - b.day) % 7 = 0 AND a.day - b.day BETWEEN 7 AND 56
          WHERE a.day - a.first >= 56 GROUP BY ALL)
SELECT port, day, n, usual, CASE WHEN (n - usual) ** 2 <= 16 * greatest(usual, 1) THEN 'normal' WHEN n < usual THEN 'low' ELSE 'high' END FROM usual
"""
