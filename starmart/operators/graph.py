"""Graph algorithms on DataFrames: connected components and PageRank.

Connected components use the large-star / small-star rounds of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014): each round is a grouped minimum and a join, the
number of rounds grows with the logarithm of the component size, and no round emits all pairs of
a group.  Each round's edges are checkpointed to the session's shared checkpoint folder, which cuts
the lineage and lets a lost executor cost one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.lookup import BROADCAST_ROW_LIMIT, HOT_GROUP_SIZE, broadcast_if_small, join_hot_keys
from starmart.session import ensure_checkpoint_dir


def star_edges(members: DataFrame, node: str, group: str, hot_group_size: int = HOT_GROUP_SIZE) -> DataFrame:
    """Link every member of a group to the group's smallest node: ``(src, dst)`` with ``src > dst``.

    This connects the group with one edge per member instead of one per pair.  Roots come from
    one grouped minimum (combined before the shuffle); groups of a single node have no edges and are
    left out.  Joining members back to their root would
    send a group holding a large share of the rows to one task, so groups above
    ``hot_group_size`` rows are split off: their roots (at most rows / ``hot_group_size`` of them) are
    broadcast and their members join in place, while all other groups use an ordinary shuffle join.
    A member that is listed several times has its edge as often.
    """
    pairs = members.select(F.col(node).alias("src"), F.col(group).alias("_g")).where(
        F.col("src").isNotNull() & F.col("_g").isNotNull()
    )
    roots = pairs.groupBy("_g").agg(F.min("src").alias("dst"), F.max("src").alias("_last"), F.count(F.lit(1)).alias("_size"))
    roots = roots.where(F.col("dst") < F.col("_last")).drop("_last").persist()
    hot = roots.where(F.col("_size") > hot_group_size).select("_g", "dst")
    if hot.limit(1).count() == 0:
        linked = pairs.join(roots.select("_g", "dst"), "_g")
    else:
        cold = roots.where(F.col("_size") <= hot_group_size).select("_g", "dst")
        hot_small = broadcast_if_small(hot)
        in_hot = pairs.join(hot_small, "_g")
        in_cold = pairs.join(hot_small.select("_g"), "_g", "left_anti").join(cold, "_g")
        linked = in_hot.unionByName(in_cold)
    return linked.where(F.col("src") != F.col("dst")).select("src", "dst")


def _canonical(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).where(
        F.col("src") != F.col("dst")
    ).distinct()


def _large_star(edges: DataFrame, hot_size: int) -> DataFrame:
    # For each edge (hi, lo), point hi at the smallest node around lo (lo itself or a smaller neighbour).
    lows = edges.groupBy(F.col("src").alias("_n")).agg(F.min("dst").alias("_m"))
    joined = join_hot_keys(edges, "dst", lows, "_n", "left", hot_size)
    return joined.select("src", F.coalesce("_m", "dst").alias("dst")).distinct()


def _small_star(edges: DataFrame, hot_size: int) -> DataFrame:
    # For each node u with smaller neighbours, link u and those neighbours to the smallest of them.
    lows = edges.groupBy(F.col("src").alias("_n")).agg(F.min("dst").alias("_m"))
    joined = join_hot_keys(edges, "src", lows, "_n", "inner", hot_size)
    moved = joined.where(F.col("dst") != F.col("_m")).select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    return moved.unionByName(lows.select(F.col("_n").alias("src"), F.col("_m").alias("dst"))).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    # Converged when every node points at one root and no root points anywhere.
    per_src = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_d"))
    multi = per_src.where(F.col("_d") > 1).limit(1).count()
    if multi:
        return False
    srcs = edges.select(F.col("src").alias("_s"))
    chained = edges.join(srcs, edges["dst"] == srcs["_s"], "left_semi").limit(1).count()
    return chained == 0


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200, hot_size: int = HOT_GROUP_SIZE) -> DataFrame:
    """``node, component`` for every node: the smallest node of its component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst`` of the same type.
    Nodes with more than ``hot_size`` edges are spread over tasks.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    current = _canonical(edges).checkpoint()
    for _ in range(max_rounds):
        current = _small_star(_large_star(current, hot_size).checkpoint(), hot_size).checkpoint()
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError("connected components did not converge")
    labels = current.select(F.col("src").alias("_n"), F.col("dst").alias("component"))
    out = nodes.join(labels, nodes["node"] == labels["_n"], "left")
    return out.select("node", F.coalesce("component", "node").alias("component"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 500, checkpoint_every: int = 10, max_broadcast: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``node, score`` by PageRank over weighted directed edges ``src, dst, w``.

    rank(p) = (1 - d)/N + d * (sum over q->p of rank(q) * w(q,p) / out(q) + dangling / N), where
    ``dangling`` is the total rank of nodes without out-edges.  Iterates until the L1 change is
    below ``tol``, and raises if ``max_iter`` iterations do not get there.  Edges are hash-partitioned by
    target once.  Scores of up to ``max_broadcast`` nodes are broadcast, so each iteration joins and
    sums them without a shuffle; more nodes are joined by shuffling.  Scores are cached per iteration and
    checkpointed every ``checkpoint_every`` iterations.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("score"))
    out_w = edges.groupBy(F.col("src").alias("_s")).agg(F.sum("w").alias("_out"))
    norm = edges.join(out_w, edges["src"] == out_w["_s"]).select("src", "dst", (F.col("w") / F.col("_out")).alias("p"))
    parts = spark.sparkContext.defaultParallelism
    # Edges by target and nodes by id share one hash partitioning, so each iteration sums the
    # contributions per target and joins them to the nodes without moving either.
    norm = norm.repartition(parts, "dst").checkpoint()
    has_out = out_w.select(F.col("_s").alias("node"), F.lit(True).alias("_has_out"))
    base = nodes.join(has_out, "node", "left").select("node", F.coalesce("_has_out", F.lit(False)).alias("_has_out"))
    base = base.repartition(parts, "node").checkpoint()
    cur = base.select("node", "_has_out", F.lit(1.0 / n).alias("score")).cache()
    dangling = cur.agg(F.coalesce(F.sum(F.when(~F.col("_has_out"), F.col("score"))), F.lit(0.0))).first()[0]
    for i in range(1, max_iter + 1):
        prev = cur
        scores = prev.select("node", "score")
        contrib = norm.join(F.broadcast(scores) if n <= max_broadcast else scores, norm["src"] == prev["node"])
        contrib = contrib.groupBy("dst").agg(F.sum(F.col("score") * F.col("p")).alias("_c"))
        joined = base.join(contrib, base["node"] == contrib["dst"], "left")
        score = F.lit((1.0 - damping) / n) + F.lit(damping) * (F.coalesce("_c", F.lit(0.0)) + F.lit(dangling / n))
        cur = joined.select("node", "_has_out", score.alias("score"))
        cur = cur.checkpoint() if i % checkpoint_every == 0 else cur.cache()
        old_scores = prev.select("node", F.col("score").alias("_prev"))
        stats = cur.join(old_scores, "node").agg(
            F.coalesce(F.sum(F.when(~F.col("_has_out"), F.col("score"))), F.lit(0.0)),
            F.sum(F.abs(F.col("score") - F.col("_prev"))),
        ).first()
        prev.unpersist()
        dangling, delta = stats[0], stats[1]
        if delta is not None and delta < tol:
            break
    else:
        raise RuntimeError(f"pagerank did not converge in {max_iter} iterations")
    return cur.select("node", "score")
