"""A trie of the turns that conversations begin with, and what sharing them saves.

Conversations that start with the same turns share the nodes of those turns.  Each shard of
conversations keeps vertical bitmaps: for every turn at every position, the set of conversations
that have it there, as one large integer.  A depth-first walk meets a node's set with that of a next
turn, which gives the child: its conversations, their number, and those that end there.

Most nodes lie in one shard and are finished there.  Nodes found in several shards are added up by a
digest of the turns that lead to them.  What that changes in the sums over their subtrees is passed
up by doubling: each round adds what lies twice as far below, so the rounds grow with the logarithm
of the depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.llm.tables import stored
from starmart.operators.lookup import broadcast_if_small, join_hot_keys
from starmart.session import ship_by_value

ship_by_value(__name__)

# A shard ends with the conversation that reaches one of these.
SHARD_CONVERSATIONS = 4096
SHARD_TURNS = 200_000

# The turn at position 0 of every conversation.
ROOT = b"root"
NODES = (
    "node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, last_bytes long, first_end long, ends string"
)


def _turns(conversations: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Digest and length of every turn, after one row for each conversation itself."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"),
        F.lit(1).alias("kind"),
        F.col("turn").cast("long"),
        F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)).alias("digest"),
        F.octet_length(text).cast("long").alias("n_bytes"),
    )
    every = turns.select("conv_id")
    if ids is not None:
        every = every.union(ids.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long")))
    none = F.lit(0).cast("long")
    return every.distinct().select("conv_id", F.lit(0).alias("kind"), none.alias("turn"), F.lit(ROOT).alias("digest"), none.alias("n_bytes")).unionByName(turns)


def walk_shard(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """Every node of one shard as a row of ``NODES``.

    ``turns`` holds each conversation's (digest, bytes), the root first.
    """
    # Long conversations get the low bits, which keeps the sets of their turns small.
    order = sorted(range(len(ids)), key=lambda c: -len(turns[c]))
    postings: dict[tuple[int, bytes], int] = {}
    reaching = [0] * (len(turns[order[0]]) + 1)
    for bit, conv in enumerate(order):
        for position, (digest, _) in enumerate(turns[conv]):
            postings[position, digest] = postings.get((position, digest), 0) | 1 << bit
            reaching[position] |= 1 << bit

    def first(held: int) -> list[tuple[bytes, int]]:
        return turns[order[(held & -held).bit_length() - 1]]

    nodes, todo = [], [(0, ROOT, postings[0, ROOT], -1)]
    while todo:
        depth, digest, held, above = todo.pop()
        left = held & reaching[depth + 1]
        ended, ends = held & ~left, []
        while ended:
            ends.append(ids[order[(ended & -ended).bit_length() - 1]])
            ended &= ended - 1
        key = hashlib.sha256((nodes[above]["node"] if nodes else b"") + digest).digest()
        size, n = first(held)[depth][1], held.bit_count()
        place = len(nodes)
        nodes.append({"node": key, "above": above, "depth": depth, "n": n, "bytes": size, "ends": sorted(ends), "saved": (n - 1) * size, "children": 0, "leaves": 0 if left else 1})
        nodes[place]["conv"] = min(ends, default=None)
        while left:
            following = first(left)[depth + 1][0]
            child = held & postings[depth + 1, following]
            todo.append((depth + 1, following, child, place))
            nodes[place]["children"] += 1
            left &= ~child
    for node in reversed(nodes[1:]):
        parent = nodes[node["above"]]
        parent["saved"] += node["saved"]
        parent["leaves"] += node["leaves"]
        parent["conv"] = node["conv"] if parent["conv"] is None else min(parent["conv"], node["conv"])
    for node in nodes:
        parent, ends = nodes[node["above"]] if node["above"] >= 0 else {}, node["ends"]
        yield (
            node["node"], parent.get("node"), node["depth"], node["conv"], parent.get("conv"), node["n"], node["children"],
            node["leaves"], node["saved"], node["bytes"], ends[0] if ends else None, ",".join(map(str, ends)) if ends else None,
        )


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted turns into shards of whole conversations and walk each."""
    kinds = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in NODES.split(", "))])

    def nodes() -> Iterator[pa.RecordBatch]:
        rows = list(walk_shard(ids, turns))
        for start in range(0, len(rows), 20_000):
            columns = zip(*rows[start : start + 20_000])
            yield pa.record_batch([pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)

    ids, turns, n_turns = [], [], 0
    for batch in batches:
        for conv, digest, size in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "digest", "n_bytes"))):
            if not ids or conv != ids[-1]:
                if len(ids) >= SHARD_CONVERSATIONS or n_turns >= SHARD_TURNS:
                    yield from nodes()
                    ids, turns, n_turns = [], [], 0
                ids.append(conv)
                turns.append([])
            turns[-1].append((digest, size))
            n_turns += 1
    if ids:
        yield from nodes()


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node of its pieces of ``ends``, which follow each other in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, piece in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if key == node:
                digest.update(b"," + piece.encode())
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(piece.encode())
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done)], names=["_node", "ends_sha256"])
    if node is not None:
        yield pa.record_batch([pa.array([node]), pa.array([digest.hexdigest()])], names=["_node", "ends_sha256"])


def _look_up(rows: DataFrame, key: str, values: DataFrame, values_key: str) -> DataFrame:
    """Left join of one value per key; the root and other popular nodes never gather in one task."""
    return join_hot_keys(rows, key, broadcast_if_small(values), values_key, "left")


def _add_subtrees(nodes: DataFrame, sums: list[str]) -> DataFrame:
    """Replace each of ``sums`` by its total over the node and all nodes below it."""
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    reach = nodes.select("node", F.col("parent").alias("above"), *sums)
    for _ in range(deepest.bit_length()):
        below = reach.where(F.col("above").isNotNull()).groupBy(F.col("above").alias("_at")).agg(*[F.sum(c).alias(f"_{c}") for c in sums])
        added = _look_up(reach, "node", below, "_at").select("node", "above", *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in sums])
        further = reach.select(F.col("node").alias("_node"), F.col("above").alias("_further"))
        reach = stored(_look_up(added, "above", further, "_node").select("node", F.col("_further").alias("above"), *sums), "subtree-sums")
    return nodes.drop(*sums).join(reach.drop("above"), "node")


def prefix_trie(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Every node of the trie over ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node stands for the turns from the start that its conversations have in common: role and text,
    NULL counting as empty.  Turns are in order of ``turn``, NULL first; turns with one number are in a
    fixed order.  ``ids`` may name further conversations, which have no turns and end at the root.

    Returns per node ``conv_id`` (its smallest conversation), ``depth``, ``parent_conv_id`` (NULL for the
    root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in its subtree, itself included),
    ``saved_tokens`` (over its subtree, the bytes of each node's last text times its conversations but one)
    and ``ends_sha256`` (digest of the ascending, comma-separated ids that end at the node).  Rows without a
    ``conv_id`` are left out, other columns are ignored, and an empty table has no nodes.

    A conversation's turns meet in one task, a popular conversation's copies do not.
    """
    turns = _turns(conversations, ids).repartitionByRange("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "digest")
    in_shards = F.count(F.lit(1)).over(Window.partitionBy("node"))
    nodes = stored(stored(turns.select("conv_id", "digest", "n_bytes").mapInArrow(_walk, NODES), "shard-nodes").withColumn("shards", in_shards), "trie-nodes")
    local, shared = nodes.where("shards = 1"), nodes.where("shards > 1")

    # A shared node was counted once a shard in every sum above it: these are the corrections.
    once = F.col("shards") - 1
    childless = F.count_if(F.col("n_children") == 0)
    merged = shared.groupBy("node", "parent", "depth", "last_bytes", "shards").agg(
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        (F.when(F.sum("n_children") == 0, 1).otherwise(0) - childless).alias("more_leaves"),
    )
    merged = stored(merged.withColumn("more_saved", once * F.col("last_bytes")), "shared-nodes")
    merged = _add_subtrees(merged, ["more_leaves", "more_saved"])
    twice = merged.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("_parent")).agg(F.sum(once).alias("_twice"))
    pieces = shared.where(F.col("ends").isNotNull()).select("node", "first_end", "ends").repartition("node").sortWithinPartitions("node", "first_end")
    ends = pieces.select("node", "ends").mapInArrow(_digest_ends, "_node binary, ends_sha256 string")
    merged = merged.join(twice, F.col("node") == F.col("_parent"), "left").join(ends, F.col("node") == F.col("_node"), "left").select(
        "node", "parent", "depth", "conv_id", F.lit(None).cast("long").alias("parent_conv_id"), "n_convs",
        (F.col("n_children") - F.coalesce("_twice", F.lit(0))).alias("n_children"),
        (F.col("n_leaves") + F.col("more_leaves")).alias("n_leaves"),
        (F.col("saved_tokens") + F.col("more_saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
    merged = stored(merged, "merged-nodes")
    every = local.withColumn("ends_sha256", F.sha2(F.coalesce("ends", F.lit("")), 256)).select(*merged.columns).unionByName(merged)
    parents = merged.select(F.col("node").alias("_node"), F.col("conv_id").alias("_conv_id"))
    return _look_up(every, "parent", parents, "_node").select(
        "conv_id", "depth", F.coalesce("_conv_id", "parent_conv_id").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256",
    )
