"""Near-duplicate documents by SimHash fingerprints and a vantage-point tree.

A document's fingerprint has one bit per bit of the 64-bit hashes of its word shingles, set when it is
set in more than half of them.  Equal fingerprints are combined first, so copies cost one entry.

Pairs within a few bits are found exactly with a vantage-point tree.  Level ``j`` splits the
fingerprints by their Hamming distance to vantage point ``v_j``, whose first ``j`` bytes are ones.  The
triangle bound says that a partner's distance to every vantage point differs by at most the search
radius.  With these vantage points the bound is tight: the distances to ``v_j`` and ``v_{j-1}`` give the
number of ones in byte ``j``, so a partner lies in a leaf reached by moving a few ones between bytes.
Each fingerprint is stored in its own leaf and queried in those leaves only.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starmart.llm.tables import attach_by_key, read_table, stored
from starmart.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
# Rows of one shard of the tree, and pairs compared at once within it.
SHARD_ROWS = 500_000
PAIRS_AT_ONCE = 2_000_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: 0 without words; a text shorter than a shingle is one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    ones, n = np.zeros(64, np.int64), 0
    while part := list(itertools.islice(shingles, 65_536)):
        hashes = np.fromiter(map(xxh64_intdigest, part, itertools.repeat(SEED)), "<u8", len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(part)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id, fp`` for every row, the fingerprint as a signed 64-bit integer."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.int64())], ["id", "fp"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fp long")


def neighbour_moves(max_distance: int = MAX_DISTANCE) -> list[int]:
    """Differences between the leaf numbers of two fingerprints at most ``max_distance`` bits apart.

    A leaf number has one hexadecimal digit per byte, its number of ones.  Each changed bit adds one
    to a digit or takes one away.  Of each pair of opposite moves only one is needed.
    """
    steps = [sign * 16**byte for byte in range(8) for sign in (1, -1)]
    moves = {sum(c) for n in range(max_distance + 1) for c in itertools.combinations_with_replacement(steps, n)}
    return sorted(m for m in moves if m >= 0)


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from every node to the smallest node of its component, for the graph of edges ``a, b``."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = new[new]
        if np.array_equal(new, root):
            moved = root != np.arange(len(nodes))
            return nodes[moved], nodes[root[moved]]
        root = new


def _links_in_shard(shard: pd.DataFrame, max_distance: int) -> pd.DataFrame:
    # Compares every entry of a leaf with the fingerprints stored there; keeps a spanning forest.
    shard = shard.sort_values("leaf", kind="stable")
    leaf, fp, stored_here = shard["leaf"].to_numpy(), shard["fp"].to_numpy().view(np.uint64), ~shard["query"].to_numpy()
    members, member_leaf = fp[stored_here], leaf[stored_here]
    first = np.searchsorted(member_leaf, leaf, "left")
    count = np.searchsorted(member_leaf, leaf, "right") - first
    some = count > 0
    fp, first, count = fp[some], first[some], count[some]
    a, b = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    until = np.cumsum(count)
    at = 0
    while at < len(fp):
        done = until[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(until, done + PAIRS_AT_ONCE, "right")))
        n = count[at:end]
        left = np.repeat(fp[at:end], n)
        right = members[np.repeat(first[at:end] - (until[at:end] - n - done), n) + np.arange(n.sum())]
        near = (np.bitwise_count(left ^ right) <= max_distance) & (left != right)
        if near.any():
            a, b = forest(np.concatenate([a, left[near]]), np.concatenate([b, right[near]]))
        at = end
    return pd.DataFrame({"src": a.view(np.int64), "dst": b.view(np.int64)})


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``src, dst`` between distinct fingerprints of column ``fp``: edges that connect exactly those
    that a chain of pairs within ``max_distance`` bits connects, without listing every pair."""
    ones = [F.bit_count(F.shiftrightunsigned("fp", 8 * byte).bitwiseAND(F.lit(255))) for byte in range(8)]
    leaf = sum((n.cast("long") * 16**byte for byte, n in enumerate(ones)), F.lit(0).cast("long"))
    moves = neighbour_moves(max_distance)
    n_shards = max(8, -(-prints.count() * len(moves) // SHARD_ROWS))
    entries = prints.select("fp", leaf.alias("own")).select(
        "fp", F.explode(F.array(*[F.lit(m).cast("long") for m in moves])).alias("move"), "own"
    ).select("fp", (F.col("own") + F.col("move")).alias("leaf"), (F.col("move") != 0).alias("query"))
    shard = F.pmod(F.xxhash64("leaf"), F.lit(n_shards)).alias("shard")
    return entries.groupBy(shard).applyInPandas(lambda pdf: _links_in_shard(pdf, max_distance), "src long, dst long")


def near_duplicate_groups(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``<id>, fp, component_id`` for every row: the smallest id among all documents linked to it.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits, and groups
    are closed under links.  Texts without words, and NULL texts, have fingerprint 0 and are linked
    like any other.  Rows without an id get the component id of their group, NULL if no row of it
    has an id.  Rows that share an id are kept.  An empty table gives an empty result.
    """
    prints = stored(fingerprints(documents, id_column, text_column, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("rows")), "distinct-fingerprints")
    links = stored(near_links(distinct.select("fp"), max_distance).distinct(), "fingerprint-links")
    ends = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    roots = connected_components(ends, links).select(F.col("node").alias("fp"), F.col("component").alias("root"))
    rooted = stored(distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp")), "fingerprint-roots")
    components = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count(F.lit(1)).alias("prints"))
    labelled = attach_by_key(rooted.select("fp", "rows", "root"), components, "root", "prints").select("fp", "component_id", "rows")
    return attach_by_key(prints, labelled, "fp", "rows").select(F.col("id").alias(id_column), "fp", "component_id")


def keep_one_per_group(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row of ``documents`` for each group: the one with the smallest id, any other column unchanged.

    Rows are told apart by id and text, so a text stays when only its id is that of a copy, and of equal
    rows one stays.  A row without an id stays only if no row of its group has one.
    """
    row = F.struct(F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text"))
    keyed = documents.withColumn("_row", row)
    groups = stored(near_duplicate_groups(keyed, "_row", text_column, shingle_words, max_distance), "groups-of-rows")
    others = groups.where(F.col("_row") != F.col("component_id")).select("_row").distinct()
    repeated = groups.where(F.col("_row") == F.col("component_id")).groupBy("_row").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_row")
    alone = keyed.join(others.unionByName(repeated), "_row", "left_anti")
    return alone.unionByName(keyed.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])).select(*documents.columns)


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint (16 hexadecimal digits) and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
