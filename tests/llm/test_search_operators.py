"""Searches and the conversation trie against plain versions, over small rows made here."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart.llm import prefix_trie, ranked_search, vector_search
from starmart.llm.tables import stored

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(docs, items, k=10):
    counts = [(doc, Counter(terms_of(text))) for doc, text in docs]
    held = Counter(term for _, c in counts for term in c)
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    rows = []
    for item in sorted({i for i, _ in items}):
        wanted = {term for i, text in items if i == item for term in terms_of(text)}
        scored = []
        for doc, count in counts:
            damping = 10 + 90 * sum(count.values()) * n_docs // n_terms if n_terms else 0
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 8 * damping))
                for t in wanted & count.keys()
            )
            if score > 0:
                scored.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return rows


@pytest.mark.parametrize("segment_bytes", [300, 8_000_000])
def test_ranking_equals_plain_version(spark, documents, monkeypatch, segment_bytes):
    monkeypatch.setattr(ranked_search, "SEGMENT_BYTES", segment_bytes)
    monkeypatch.setattr(ranked_search, "BLOCK", 4)
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(60)] + ["Éa", "éa", "東京", "İx", "a1", "A1"]
    texts = [" ".join(rng.choice(words, rng.integers(1, 40), p=np.arange(66, 0, -1) / 2211)) for _ in range(300)]
    texts += [None, "", "-- ..", "w1", "w1", "w1,W1;w1\x00w1", "w2 " * 70_000, "東京" + "w3" * 3] + [texts[0]] * 40
    items = [(1, texts[0]), (2, "W1 w59"), (2, "東京 éa"), (3, "unheard"), (4, None), (5, "w2 w2"), (6, " ".join(words))]
    docs = documents(texts)
    got = ranked_search.search_index(ranked_search.build_index(docs.repartition(3)), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == plain_ranking(enumerate(texts), items)


def test_ranking_of_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    for docs, asked in ((documents([]), items), (documents([None, ""]), items), (documents(["a b"]), items.limit(0))):
        assert ranked_search.search_index(ranked_search.build_index(docs), asked).collect() == []


def test_large_rows_are_stored_a_few_at_a_time(spark):
    rows = spark.range(20, numPartitions=1).withColumn("value", F.expr("array_join(transform(sequence(1, 30000), i -> sha2(string(i + 30000 * id), 512)), '')"))
    kept = stored(rows, "large-rows", large_rows=True)
    files = [pq.ParquetFile(path.removeprefix("file://")).metadata for path in kept.inputFiles()]
    assert sum(f.num_rows for f in files) == 20
    assert max(f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)) <= 6


def test_weak_lists_are_not_decompressed():
    """With a high score to beat, only the rare term's list is read in full."""
    texts = ["common rare rare rare"] + ["common other words"] * 999
    segment = {name: np.array(value) if isinstance(value, (list, np.ndarray)) else value for name, value in ranked_search._segment(
        pa.record_batch([pa.array(range(1000)), pa.array(texts)], names=["doc_id", "text"])).items()}
    lists = ranked_search._Lists(segment, lambda n: 10 + 30 * n)
    chosen = np.array([list(segment["terms"]).index(t) for t in ("common", "rare")])
    docs, _ = ranked_search._candidates(lists, chosen, np.array([1, 7000]), 1_000_000)
    assert docs.tolist() == [0]
    assert len(lists.blocks) == 2  # one block of each list, of nine


def plain_neighbours(rows, k):
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows}
    found = []
    for query in whole:
        if query % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query and len(v) == len(whole[query]))
            found += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return found


@pytest.mark.parametrize("scale", [1.0, 1e5])
def test_neighbours_equal_plain_version(spark, monkeypatch, scale):
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 8)
    monkeypatch.setattr(vector_search, "SHARD_SPREAD", 4)
    monkeypatch.setattr(vector_search, "CELL_QUERIES", 10)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 6))
    rows = [(i, (scale * (centres[i % 5] + rng.normal(size=6) / 9)).tolist()) for i in range(700)]
    rows += [(i, rows[3][1]) for i in range(700, 1000)] + [(1000, [0.0] * 6), (1020, [1.0, -0.5]), (1021, [0.5, 0.5])]
    odd = [(1040, None), (1060, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (1080, [float("nan")] * 6), (1100, [float("inf")] * 6), (None, [1.0] * 6), (1120, [])]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows + odd + rows[:50]], "vec_id long, embedding array<double>, score int")
    got = vector_search.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, 7)
    assert sorted(map(tuple, got.collect())) == sorted(plain_neighbours(rows, 7))
    assert vector_search.nearest_vectors(vectors.limit(0), F.col("vec_id") % 20 == 0).collect() == []


def plain_trie(rows, ids):
    turns = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: tuple(t[2:] for t in sorted(held)) for conv, held in turns.items()}
    members, children = defaultdict(list), defaultdict(set)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
    return Counter(
        (min(held), len(node), min(members[node[:-1]]) if node else None, len(held), len(children[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in sorted(held) if paths[c] == node).encode()).hexdigest())
        for node, held in members.items()
    )


@pytest.mark.parametrize("shard", [3, 4096])
def test_trie_equals_plain_version(spark, monkeypatch, shard):
    """Made-up conversations; small shards make most nodes meet from several of them."""
    monkeypatch.setattr(prefix_trie, "SHARD_CONVERSATIONS", shard)
    rng = np.random.default_rng(8)
    rows = [(conv, turn, ["user", "assistant"][turn % 2], "héllo"[: rng.integers(1, 4)]) for conv in range(60) for turn in range(rng.integers(1, 7))]
    rows += [(conv, turn, "user", f"long {turn}") for conv in range(90, 99) for turn in range(70)]
    rows += [(70, None, None, None), (70, 1, "user", None), (71, None, "", ""), (71, 1, "user", ""), (72, 5, "a:b", "c"), (73, 5, "a", "b:c"), (None, 1, "user", "lost")]
    rows += [(74, 1, "user", "twice")] * 2
    conversations = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, depth int")
    ids = [80, 81, 0]
    got = prefix_trie.prefix_trie(conversations, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert Counter(map(tuple, got.collect())) == plain_trie(rows, ids)


def test_trie_of_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(none).collect() == []
