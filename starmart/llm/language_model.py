"""Language-model scores of documents from the n-gram counts of all other documents.

Documents are dealt into blocks.  Each block sends every n-gram it holds once, by hash, to the shard of
the count table that owns it, and the shards send the corpus-wide counts back, so that a frequent
n-gram costs one entry per block.  The counts then meet the block's texts again, and every word is
scored by stupid backoff: its frequency after the longest context that other documents share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from starmart.llm.tables import read_table, stored

ORDER = 3
BACKOFF = 0.4
# Count given to words that no other document has.
UNSEEN = 0.5
# Even 10^13 different n-grams share a hash of this size with another less than once in 5,000 times.
HASH_BITS = 56
# Bytes of text in one block, and n-grams in one shard of the count table.
BLOCK_BYTES = 5_000_000
SHARD_KEYS = 1_000_000


def ngram_hashes(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For n = 1 to ``order``: a hash of the n words that end at each word, and each word's text.

    Words are split at ASCII white space.  Where a text has fewer than n words before, the hash is that of
    the words there are, and so never equals an n-gram's.
    """
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = words.flatten()
    is_word = pc.not_equal(flat, "")  # white space at either end leaves an empty string
    coded = flat.filter(is_word).dictionary_encode()
    hashes = np.fromiter((xxh64_intdigest(w) for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    current = hashes[coded.indices.to_numpy()]
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())[is_word.to_numpy(zero_copy_only=False)]
    out = [current]
    for n in range(1, order):
        longer = current.copy()
        inside = np.flatnonzero(text[n:] == text[:-n]) + n if len(text) > n else np.zeros(0, np.int64)
        longer[inside] = (out[-1][inside - 1] * np.uint64(0x9E3779B97F4A7C15)) ^ (current[inside] + np.uint64(n))
        longer ^= longer >> np.uint64(29)
        out.append(longer * np.uint64(0xBF58476D1CE4E5B9))
    return [h >> np.uint64(64 - HASH_BITS) for h in out], text


def pack(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, byte by byte, so that the small high bytes compress away."""
    return np.ascontiguousarray(np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def block_keys(table: pa.Table, lengths: range, shards: int) -> pa.Table:
    """The distinct n-grams of a block that have these lengths, with their counts, one row per length and shard."""
    rows, found = [], ngram_hashes(table.column("text").combine_chunks(), lengths[-1])[0]
    for n in lengths:
        hashes = found[n - 1]
        keys, counts = np.unique(hashes, return_counts=True)
        edges = np.searchsorted(keys, np.array([(s << HASH_BITS) // shards for s in range(shards)], np.uint64)).tolist() + [len(keys)]
        rows += [
            {"block": table.column("block")[0].as_py(), "n": n, "shard": s, "keys": pack(keys[a:b]), "counts": counts[a:b].astype(np.int32).tobytes()}
            for s, (a, b) in enumerate(zip(edges, edges[1:])) if b > a
        ]
    return pa.Table.from_pylist(rows, pa.schema([("block", pa.int64()), ("n", pa.int32()), ("shard", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())]))


def shard_totals(table: pa.Table) -> pa.Table:
    """Corpus-wide counts of the n-grams in each row of one shard, in the row's order."""
    keys = [unpack(k.as_py()) for k in table.column("keys")]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([np.frombuffer(c.as_py(), np.int32) for c in table.column("counts")])
    totals = np.bincount(place, counts, len(distinct)).astype(np.int64)[place]
    ends = np.cumsum([len(k) for k in keys])[:-1]
    # Four byte planes: most counts are small.
    planes = [np.ascontiguousarray(t.view(np.uint8).reshape(-1, 8).T).tobytes() for t in np.split(totals, ends)]
    return table.select(["block", "n", "shard"]).append_column("totals", pa.array(planes, pa.binary()))


def score_block(texts: pa.Table, totals: pa.Table, order: int, corpus_words: int) -> pa.Table:
    """``doc, n_words, log_score`` for each text of a block."""
    hashes, text = ngram_hashes(texts.column("text").combine_chunks(), order)
    by_length: dict[int, list] = {}
    for row in sorted(totals.to_pylist(), key=lambda r: r["shard"]):
        planes = np.frombuffer(row["totals"], np.uint8).reshape(8, -1)
        by_length.setdefault(row["n"], []).append(np.ascontiguousarray(planes.T).view(np.int64).ravel())
    n_words = np.bincount(text, minlength=len(texts))
    others, score = (corpus_words - n_words)[text], None
    context = np.maximum(others, 1).astype(float)
    for n, keys in enumerate(hashes, 1):
        distinct, place = np.unique(keys, return_inverse=True)
        total = np.concatenate(by_length.get(n, [np.zeros(0, np.int64)]))
        _, own, own_count = np.unique(text * np.int64(len(distinct) + 1) + place, return_inverse=True, return_counts=True)
        elsewhere = (total[place] - own_count[own]).astype(float) if len(keys) else np.zeros(0)
        if n == 1:
            score = np.log(np.maximum(elsewhere, UNSEEN) / context)
        else:
            whole = np.append(np.zeros(n - 1, bool), text[n - 1 :] == text[: len(text) - n + 1])[: len(text)]
            seen = whole & (elsewhere > 0)
            score = np.where(seen, np.log(np.maximum(elsewhere, 1) / np.maximum(context, 1)), score + np.log(BACKOFF) * whole)
        context = np.append([1.0], elsewhere[:-1])[: len(elsewhere)]  # of the words before the next one
    sums = np.bincount(text, score, len(texts)) if len(text) else np.zeros(len(texts))
    return pa.table({"doc": texts.column("doc"), "n_words": pa.array(n_words, pa.int64()), "log_score": pa.array(sums, pa.float64())})


def score_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", order: int = ORDER) -> DataFrame:
    """``<id>, n_words, log_score, mean_log_score`` for every row of ``documents``.

    ``log_score`` sums the natural logarithm of each word's stupid-backoff score.  The document's own
    n-grams are taken off the counts, so a text is never judged by itself; its copies do count.  Texts
    without words, and NULL texts, score 0 with a NULL mean.  Repeated rows are scored one by one.
    """
    texts = documents.select(F.col(id_column).alias("doc"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, shards = max(1, -(-size // BLOCK_BYTES)), max(8, -(-size * order // (6 * SHARD_KEYS)))
    texts = texts.withColumn("block", F.pmod(F.xxhash64("doc", "text"), F.lit(blocks)))

    def count(lengths: range) -> DataFrame:
        keys = texts.groupBy("block").applyInArrow(lambda t: block_keys(t, lengths, shards), "block long, n int, shard long, keys binary, counts binary")
        totals = keys.groupBy("n", "shard").applyInArrow(shard_totals, "block long, n int, shard long, totals binary")
        return stored(totals, "ngram-counts")

    # About half of all n-grams have the full length.  Counted by themselves, they never lie on disk with the others.
    totals = count(range(order, order + 1))
    if order > 1:
        totals = totals.unionByName(count(range(1, order)))
    words = texts.agg(F.sum(F.size(F.array_remove(F.split("text", r"\s+"), "")))).first()[0] or 0
    schema = T.StructType([T.StructField("doc", texts.schema["doc"].dataType), T.StructField("n_words", T.LongType()), T.StructField("log_score", T.DoubleType())])
    scored = texts.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(lambda t, c: score_block(t, c, order, words), schema)
    return scored.select(F.col("doc").alias(id_column), "n_words", "log_score", (F.col("log_score") / F.nullif("n_words", F.lit(0))).alias("mean_log_score"))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document scored by the n-grams of all others."""
    return score_documents(read_table(spark, source_dir, "documents"))
