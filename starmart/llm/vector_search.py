"""Exact nearest vectors by inner product, with a KD-tree for each shard of the vectors.

Vectors are dealt to shards by a hash of their id.  Each shard splits its vectors at the median of
their widest side until few are left, and keeps the tight box around each leaf.  No vector in a box
scores higher than the box's best corner, and no box has a better corner than the box around it, so
a best-first walk of the tree opens the leaves in the order of their bounds.  It stops where the
bound falls below the k-th best score.  That score is carried on: a part of the shards is searched
first, and the others start from what was found there.

Queries and shards meet in cells that hold a bounded number of each, so no task grows with the data.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.llm.tables import read_table, stored
from starmart.session import ship_by_value

ship_by_value(__name__)

NEIGHBOURS = 20
QUERY_STEP = 20
# Components are compared as whole numbers of this fraction.
FRACTION = 64
LEAF_ROWS = 256
# Most vectors in a shard, and most queries that one task searches it for.
SHARD_ROWS = 250_000
CELL_QUERIES = 50_000
# Shards number the square root of the vectors divided by this, so that neither they nor the copies of the queries grow fast.
SHARD_SPREAD = 32

FOUND = "query_id long, vec_id long, score long"


def _matrix(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    """The vectors of a list column as rows of whole numbers."""
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.floor(FRACTION * values.astype(np.float64)).reshape(-1, dims)


def _leaves(vectors: np.ndarray) -> list[np.ndarray]:
    """Rows of each leaf of the KD-tree.  Equal vectors stay in their given order."""
    leaves, open_nodes = [], [np.arange(len(vectors))]
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) <= LEAF_ROWS:
            leaves.append(rows)
            continue
        inside = vectors[rows]
        widest = int(np.argmax(inside.max(axis=0) - inside.min(axis=0)))
        ordered, middle = rows[np.argsort(inside[:, widest], kind="stable")], len(rows) // 2
        open_nodes += [ordered[middle:], ordered[:middle]]
    return leaves


def search_shard(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best vectors of one shard for each query: positions of queries, ids, scores.

    ``own`` holds the id that a query must not find, ``floor`` a score that its finds must reach.
    Equal scores go to the smaller id.
    """
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    # No sum of products, of a vector or a box's corner, exceeds this; single precision is exact below 2**24.
    highest = np.linalg.norm(np.abs(vectors).max(axis=0)) * np.linalg.norm(queries, axis=1).max()
    exact = np.float32 if highest < 2**24 else np.float64
    vectors, queries = vectors.astype(exact), queries.astype(exact)
    leaves = _leaves(vectors)
    low = np.stack([vectors[rows].min(axis=0) for rows in leaves])
    high = np.stack([vectors[rows].max(axis=0) for rows in leaves])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    smallest = np.array([ids[rows].min() for rows in leaves])
    visits = np.lexsort((np.broadcast_to(smallest, bounds.shape), -bounds), axis=1)
    none = np.iinfo(np.int64).max
    best = np.full((len(queries), k), -np.inf)
    best_ids = np.full((len(queries), k), none)
    searching = np.arange(len(queries))
    for visit in range(len(leaves)):
        leaf = visits[searching, visit]
        bound, last = bounds[searching, leaf], best[searching, -1]
        worth = (bound >= floor[searching]) & ((bound > last) | ((bound == last) & (smallest[leaf] < best_ids[searching, -1])))
        ended = bound < np.maximum(last, floor[searching])
        leaf, visiting = leaf[worth], searching[worth]
        searching = searching[~ended]
        by_leaf = np.argsort(leaf, kind="stable")
        for group in np.split(by_leaf, np.flatnonzero(np.diff(leaf[by_leaf])) + 1) if len(leaf) else []:
            rows, asking = leaves[leaf[group[0]]], visiting[group]
            scores = (queries[asking] @ vectors[rows].T).astype(np.float64)
            scores[(ids[rows] == own[asking, None]) | (scores < floor[asking, None])] = -np.inf
            better = (scores >= best[asking, -1:]).any(axis=1)
            asking, scores = asking[better], scores[better]
            all_scores = np.hstack([best[asking], scores])
            all_ids = np.hstack([best_ids[asking], np.where(np.isfinite(scores), ids[rows], none)])
            first = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            best[asking] = np.take_along_axis(all_scores, first, axis=1)
            best_ids[asking] = np.take_along_axis(all_ids, first, axis=1)
        if not len(searching):
            break
    found, place = np.nonzero(np.isfinite(best))
    return found, best_ids[found, place], best[found, place].astype(np.int64)


def _search_cell(k: int):
    def search(key: tuple, shard: pa.Table, queries: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(shard) or not len(queries):
            return pa.table([pa.array([], pa.int64())] * 3, names=names)
        dims, own = key[0].as_py(), queries.column("query_id").to_numpy()
        found, ids, scores = search_shard(
            _matrix(shard.column("embedding"), dims), shard.column("vec_id").to_numpy(), _matrix(queries.column("query"), dims), own, queries.column("floor").to_numpy(), k
        )
        return pa.table([own[found], ids, scores], names=names)

    return search


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every vector that ``is_query`` selects.

    Returns ``query_id, rank, vec_id, score``, where rank 1 is the highest score and equal scores go
    to the smaller id.  Vectors are columns ``vec_id`` and ``embedding``; components count as whole
    64ths, rounded down.  A vector never finds itself, and only vectors of equal length meet.  Rows
    without an id, without a vector, or with a component that is NULL, NaN or infinite take no part.
    Of several rows with one id, the lowest vector counts.  Scores above 2**53 are rounded.  An empty
    table gives no rows; other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = vectors.where(F.col("vec_id").isNotNull() & finite & (F.size("embedding") > 0))
    usable = stored(usable.groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.max(is_query).alias("is_query")), "vectors")
    n_vectors, n_queries = usable.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    shards = max(1, math.ceil(max(math.sqrt(n_vectors) / SHARD_SPREAD, n_vectors / SHARD_ROWS)))
    parts = max(1, math.ceil(n_queries / CELL_QUERIES))
    dims = F.size("embedding").alias("dims")
    dealt = usable.select("vec_id", "embedding", dims, F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"))
    queries = usable.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"), dims, F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(parts)).cast("int").alias("part"))

    def search(first: int, last: int, asking: DataFrame) -> DataFrame:
        """Search shards ``first`` to ``last`` - 1."""
        cell = ["dims", "shard", "part"]
        left = dealt.where(F.col("shard").between(first, last - 1)).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        right = asking.withColumn("shard", F.explode(F.sequence(F.lit(first), F.lit(last - 1))))
        return left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(_search_cell(k), FOUND)

    ahead = math.ceil(math.sqrt(shards))
    found = _best(search(0, ahead, queries.withColumn("floor", F.lit(float("-inf")))), k)
    if ahead < shards:
        found = stored(found, "nearest-so-far")
        kth = found.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("floor"))
        informed = queries.join(kth, "query_id", "left").fillna(float("-inf"), ["floor"])
        found = _best(found.drop("rank").unionByName(search(ahead, shards, informed)), k)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every twentieth one, by id."""
    return nearest_vectors(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
