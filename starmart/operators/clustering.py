"""k-means (Lloyd's algorithm) over DataFrame rows with a fixed, reproducible start.

Only the ``k`` centres travel to the driver and back, as literals in the next round's
expressions; points stay distributed, and each round is one aggregate grouped by cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _assign(points: DataFrame, features: Sequence[str], centres: Sequence[Sequence[float]], tag: str) -> DataFrame:
    """Add ``_c<tag>`` (nearest centre, ties to the lower number) and ``_d<tag>`` (squared distance).

    The centres travel as one array value, not as separate numbers, so the generated code is the
    same in every round and is compiled once.
    """
    point = F.array(*[F.col(f).cast("double") for f in features])
    grid = F.lit([[float(x) for x in c] for c in centres])
    dists = F.transform(
        grid, lambda c: F.aggregate(F.zip_with(c, point, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)
    )
    with_d = points.withColumn(f"_all{tag}", dists).withColumn(f"_d{tag}", F.array_min(f"_all{tag}"))
    nearest = (F.array_position(F.col(f"_all{tag}"), F.col(f"_d{tag}")) - 1).cast("int")
    return with_d.withColumn(f"_c{tag}", nearest).drop(f"_all{tag}")


def kmeans(points: DataFrame, features: Sequence[str], initial: Sequence[Sequence[float]], max_rounds: int = 100) -> tuple[DataFrame, list[list[float]]]:
    """Assign points to clusters until no assignment changes (or ``max_rounds``).

    Returns the points with ``cluster`` and squared ``distance`` to the final centre of their
    cluster, and the final centres.  An empty cluster keeps its previous centre.
    """
    centres = [list(map(float, c)) for c in initial]
    previous = None
    for _ in range(max_rounds):
        # One job per round: new centres from the current assignment, and how many points
        # changed cluster since the previous round's assignment.
        now = _assign(points, features, centres, "n")
        if previous is not None:
            now = _assign(now, features, previous, "p")
            changed = (F.col("_cn") != F.col("_cp")).cast("int")
        else:
            changed = F.lit(1)
        stats = now.groupBy("_cn").agg(F.sum(changed).alias("_changed"), *[F.avg(f).alias(f) for f in features]).collect()
        if previous is not None and sum(r["_changed"] for r in stats) == 0:
            break
        moved = [list(c) for c in centres]
        for row in stats:
            moved[row["_cn"]] = [float(row[f]) for f in features]
        previous, centres = centres, moved
    final = _assign(points, features, centres, "n")
    return final.withColumnRenamed("_cn", "cluster").withColumnRenamed("_dn", "distance"), centres
