"""Passages that documents repeat, found with a distributed suffix array.

Every document is cut into pieces so that equal strings of ``LENGTH`` bytes start in pieces with equal
keys: a start's key is the smallest hash among the byte windows within the string that begins there.
Strings with different keys cannot be equal, so the suffixes of each shard of keys are sorted on their
own.  A piece whose key occurs once has no partner, and equal pieces are sorted once, as the
earliest of them.  Where that leaves a key one piece, there is nothing to compare it with.

A shard's suffixes are sorted by a difference-cover algorithm: triples at two of every three positions
are sorted and named, the string of names is sorted in the same way, and the remaining suffixes are
merged in.  Neighbours in the suffix array are then compared over ``LENGTH`` bytes.

A passage that very many documents share gives one key more pieces than a shard should hold.  The
strings of such a key meet by hash instead, one by one, so that they spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from starmart.llm.tables import read_table, stored

LENGTH = 100
# Bytes hashed together; a string holds LENGTH - GRAM + 1 of these windows.
GRAM = 32
# Bytes of text handled at once, and bytes of pieces in one shard; a key may have an eighth of those.
BYTES_AT_ONCE = 1_000_000
SHARD_BYTES = 2_000_000


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every window of ``GRAM`` bytes (a power of two)."""
    h, size, factor = text.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while size < GRAM:
        h = h[:-size] * np.uint64(factor) + h[size:]
        size, factor = 2 * size, factor * factor % 2**64
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    from_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_right[:n], from_left[width - 1 : width - 1 + n])


def cut_into_pieces(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of starts with one key: text number, key, first start, number of starts, and 2 if a string
    may repeat within the run, else 1."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    none = np.zeros(0, np.int64)
    if sizes.sum() < LENGTH:
        return none, none, none, none, none
    grams = gram_hashes(np.frombuffer(b"".join(texts), np.uint8))
    keys = sliding_minimum(grams, LENGTH - GRAM + 1)
    row = np.repeat(np.arange(len(texts)), sizes)[: len(keys)]
    begin = np.cumsum(sizes) - sizes
    inside = np.flatnonzero(np.arange(len(keys)) + LENGTH <= (begin + sizes)[row])
    if not len(inside):
        return none, none, none, none, none
    keys, row, leaving = keys[inside], row[inside], grams[inside]
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])])
    first = np.flatnonzero(new)
    # The smallest hash leaves the string and yet stays the smallest: its bytes occur again.
    again = np.append((leaving[:-1] == keys[:-1]) & ~new[1:], False)
    copies = 1 + np.logical_or.reduceat(again, first)
    return row[first], keys[first].view(np.int64), inside[first] - begin[row[first]], np.diff(np.append(first, len(keys))), copies


def _groups(sizes: np.ndarray, most: int) -> Iterator[slice]:
    until, at = np.cumsum(sizes), 0
    while at < len(sizes):
        end = max(at + 1, int(np.searchsorted(until, (until[at - 1] if at else 0) + most, "right")))
        yield slice(at, end)
        at = end


def _piece_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # From (doc, mark, text): the pieces of each text, without their bytes.
    for batch in batches:
        texts = [t.encode() for t in batch.column("text").to_pylist()]
        for part in _groups(np.fromiter(map(len, texts), np.int64, len(texts)), BYTES_AT_ONCE):
            some = texts[part]
            row, key, start, count, copies = cut_into_pieces(some)
            ends = (start + count + LENGTH - 1).tolist()
            digest = [xxh64_intdigest(some[r][s:e]) for r, s, e in zip(row.tolist(), start.tolist(), ends)]
            at = pa.array(row + part.start)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key, pa.int64()), pa.array(np.array(digest, np.uint64).view(np.int64)), batch.column("doc").take(at),
                 batch.column("mark").take(at), pa.array(start, pa.int32()), pa.array(count, pa.int32()),
                 pa.array(copies, pa.int8())],
                ["key", "digest", "doc", "mark", "start", "n", "copies"],
            )


def name_triples(s: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, int]:
    """The rank of the triple at each position ``at`` of ``s`` among the distinct triples, and their number."""
    a, b, c = s[at], s[at + 1], s[at + 2]
    bits = max(1, int(s.max()).bit_length())
    if 3 * bits > 64:
        pair = np.unique(a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64), return_inverse=True)[1]
        packed = pair.astype(np.uint64) << np.uint64(32) | c.astype(np.uint64)
    else:
        packed = (a.astype(np.uint64) << np.uint64(2 * bits)) | (b.astype(np.uint64) << np.uint64(bits)) | c.astype(np.uint64)
    distinct, names = np.unique(packed, return_inverse=True)
    return names.astype(np.int64), len(distinct)


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Positions of ``s`` (positive integers) in the order of the suffixes that start there."""
    n = len(s)
    padded = np.concatenate([s.astype(np.int64), np.zeros(3, np.int64)])
    # The sample: positions 1 and 2 of every three; one more triple closes the first half.
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    names, distinct = name_triples(padded, sample) if len(sample) else (np.zeros(0, np.int64), 0)
    if distinct < len(sample):
        order = suffix_array(names + 1)
        names[order] = np.arange(len(sample))
    else:
        order = np.empty(len(sample), np.int64)
        order[names] = np.arange(len(sample))
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = names + 1
    by_sample = sample[order]
    by_sample = by_sample[by_sample < n]
    rest = np.arange(0, n, 3)
    wide = np.int64(len(sample) + 2)
    rest = rest[np.argsort(padded[rest] * wide + rank[rest + 1], kind="stable")]
    # Merge: count the sampled suffixes before each remaining one, separately for both kinds.
    one, two = by_sample[by_sample % 3 == 1], by_sample[by_sample % 3 == 2]
    before = np.searchsorted(padded[one] * wide + rank[one + 1], padded[rest] * wide + rank[rest + 1])
    symbols = int(s.max(initial=0)) + 1
    two_pairs, rest_pairs = (padded[at] * np.int64(symbols) + padded[at + 1] for at in (two, rest))
    if symbols * symbols * int(wide) >= 2**63:  # too large to pack: number the pairs first
        numbers = np.unique(np.concatenate([two_pairs, rest_pairs]), return_inverse=True)[1]
        two_pairs, rest_pairs = numbers[: len(two)], numbers[len(two) :]
    before = before + np.searchsorted(two_pairs * wide + rank[two + 2], rest_pairs * wide + rank[rest + 2])
    out = np.full(n, -1, np.int64)
    out[before + np.arange(len(rest))] = rest
    out[out < 0] = by_sample
    return out


def first_starts(pieces: list[bytes]) -> np.ndarray:
    """For all starts of all pieces, one after another: whether no earlier start has the same string."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    text = np.frombuffer(b"".join(pieces), np.uint8)
    is_start = np.arange(len(text)) + LENGTH <= np.repeat(np.cumsum(sizes), sizes)
    order = suffix_array(text.astype(np.int64) + 1)
    order = order[is_start[order]]
    same = np.ones(max(0, len(order) - 1), bool)
    for offset in range(LENGTH):
        at = np.flatnonzero(same)
        same[at] = text[order[at] + offset] == text[order[at + 1] + offset]
    groups = np.flatnonzero(np.concatenate([[True], ~same]))
    first = np.zeros(len(text), bool)
    first[np.minimum.reduceat(order, groups)] = True
    return first[is_start]


def _first_runs(shard: pd.DataFrame) -> pd.DataFrame:
    # Of one shard's distinct pieces, the runs of starts whose string starts nowhere earlier.
    shard = shard.sort_values(["doc", "mark", "start"], na_position="last")
    first = first_starts(list(shard["piece"]))
    count = shard["n"].to_numpy()
    row = np.repeat(np.arange(len(shard)), count)
    start = shard["start"].to_numpy()[row] + np.arange(len(row)) - (np.cumsum(count) - count)[row]
    at = np.flatnonzero(first)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(row[at]) != 0)]))
    runs = shard[["doc", "mark"]].iloc[row[at[new]]].reset_index(drop=True)
    runs["start"], runs["n"] = start[at[new]].astype(np.int32), np.diff(np.concatenate([new, [len(at)]])).astype(np.int32)
    return runs


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # From (text, runs): the bytes of the runs that are needed to sort their suffixes.
    for batch in batches:
        for part in _groups(np.full(len(batch), 1), 200):
            rows = []
            for doc, mark, text, runs in zip(*(batch.column(c)[part].to_pylist() for c in ("doc", "mark", "text", "runs"))):
                raw = text.encode()
                rows += [(r["key"], doc, mark, r["start"], r["n"], raw[r["start"] : r["start"] + r["n"] + LENGTH - 1]) for r in runs]
            columns = zip(*rows) if rows else [[]] * 6
            types = [pa.int64(), batch.schema.field("doc").type, pa.int64(), pa.int32(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["key", "doc", "mark", "start", "n", "piece"])


def _string_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # From pieces: every start in them, with a hash of the string that begins there.
    for batch in batches:
        if not len(batch):
            continue
        count = batch.column("n").to_numpy().astype(np.int64)
        row = np.repeat(np.arange(len(count)), count)
        within = np.arange(len(row)) - (np.cumsum(count) - count)[row]
        grams = gram_hashes(np.frombuffer(b"".join(batch.column("piece").to_pylist()), np.uint8))
        at, string = np.arange(len(row)) + row * (LENGTH - 1), np.zeros(len(row), np.uint64)
        for offset in [*range(0, LENGTH - GRAM, GRAM), LENGTH - GRAM]:  # windows that cover the string
            string = (string ^ grams[at + offset]) * np.uint64(0x9E3779B97F4A7C15)
            string ^= string >> np.uint64(29)
        start = batch.column("start").to_numpy()[row] + within
        taken = [batch.column(c).take(pa.array(row)) for c in ("key", "doc", "mark")]
        yield pa.RecordBatch.from_arrays([*taken, pa.array(start, pa.int32()), pa.array(string.view(np.int64))], ["key", "doc", "mark", "start", "string"])


def repeated_bounds(runs: np.ndarray) -> list[int]:
    """Start and stop of every span that repeated strings cover, from rows ``start, n, is_first``.

    Starts of candidate runs that no run of first starts holds are starts of repeated strings.
    """
    size = int((runs[:, 0] + runs[:, 1]).max()) + 1
    held = []
    for kind in (0, 1):
        some = runs[runs[:, 2] == kind]
        change = np.bincount(some[:, 0], minlength=size) - np.bincount(some[:, 0] + some[:, 1], minlength=size)
        held.append(np.cumsum(change) > 0)
    starts = np.flatnonzero(held[0] & ~held[1])
    if not len(starts):
        return []
    gaps = np.flatnonzero(np.diff(starts) > LENGTH)
    begin, end = starts[np.concatenate([[0], gaps + 1])], starts[np.concatenate([gaps, [len(starts) - 1]])] + LENGTH
    return np.stack([begin, end], axis=1).ravel().tolist()


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _bounds(runs: pd.Series) -> pd.Series:
    return pd.Series([repeated_bounds(np.asarray(r, np.int64).reshape(-1, 3)) for r in runs])


@F.pandas_udf(T.BinaryType())
def _cut(text: pd.Series, bounds: pd.Series) -> pd.Series:
    def kept(text: str, bounds: np.ndarray | None) -> bytes:
        raw = text.encode()
        if bounds is None:
            return raw
        edges = [0, *bounds, len(raw)]
        return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))

    return pd.Series([kept(t, b) for t, b in zip(text, bounds)])


def repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``_doc, _mark, repeat_bounds`` for each document that repeats something.

    ``_mark`` is a hash of the text.  See :func:`cut_repeats` for what counts as repeated.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).alias("doc"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    texts = texts.where(F.octet_length("text") >= LENGTH).select("doc", F.xxhash64("text").alias("mark"), "text")
    doc_type = texts.schema["doc"].dataType.simpleString()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # One shuffle by key serves both the count and the rows, as both read every column of it; a document has
    # few pieces of one key.
    pieces = texts.mapInArrow(_piece_rows, f"key long, digest long, doc {doc_type}, mark long, start int, n int, copies byte").repartition(parts, "key")
    size = F.sum(F.col("n") + LENGTH)
    whole = F.max(F.hash("digest", "doc", "mark", "start")).isNotNull()
    differ = (F.min("digest") != F.max("digest")) | (F.max("copies") > 1)
    shared = pieces.groupBy("key").agg(F.sum("copies").alias("c"), (size > SHARD_BYTES // 8).alias("hot"), differ.alias("differ"), whole.alias("whole"))
    shared = shared.where("c > 1 AND whole").select("key", "hot", "differ")
    candidates = stored(pieces.join(shared.hint("shuffle_hash"), "key"), "repeat-candidates").drop("copies")

    place = lambda *more: F.min(F.struct(F.col("doc").isNull().alias("last"), "doc", "mark", "start", *more)).alias("p")
    earliest = candidates.groupBy("key", "digest", "hot", "differ").agg(place("n")).select("key", "hot", "differ", "p.doc", "p.mark", "p.start", "p.n")
    alone, earliest = earliest.where("not differ"), earliest.where("differ")
    sizes = dict(earliest.groupBy("hot").agg(size).collect())

    def with_bytes(some: DataFrame, rows: Callable, schema: str) -> DataFrame:
        runs = some.groupBy(F.col("doc").alias("_doc"), F.col("mark").alias("_mark")).agg(F.collect_list(F.struct("key", "start", "n")).alias("runs"))
        with_runs = texts.join(runs, texts["doc"].eqNullSafe(runs["_doc"]) & (texts["mark"] == runs["_mark"])).drop("_doc", "_mark")
        return with_runs.mapInArrow(rows, f"key long, doc {doc_type}, mark long, start int, {schema}")

    cut = with_bytes(earliest.where("not hot"), _cut_out, "n int, piece binary")
    shard = F.pmod(F.xxhash64("key"), F.lit(max(parts, -(-sizes.get(False, 0) // SHARD_BYTES)))).alias("shard")
    firsts = cut.groupBy(shard).applyInPandas(_first_runs, f"doc {doc_type}, mark long, start int, n int")
    firsts = firsts.unionByName(alone.select("doc", "mark", "start", "n"))
    if True in sizes:
        strings = with_bytes(earliest.where("hot"), lambda batches: _string_rows(_cut_out(batches)), "string long")
        single = strings.groupBy("key", "string").agg(place()).select("p.doc", "p.mark", "p.start", F.lit(1).alias("n"))
        firsts = firsts.unionByName(single)
    firsts = stored(firsts, "first-starts")

    run = lambda kind: F.array(F.col("start"), F.col("n"), F.lit(kind)).alias("run")
    both = candidates.select("doc", "mark", run(0)).unionByName(firsts.select("doc", "mark", run(1)))
    by_doc = both.groupBy(F.col("doc").alias("_doc"), F.col("mark").alias("_mark")).agg(F.flatten(F.collect_list("run")).alias("runs"))
    return by_doc.select("_doc", "_mark", _bounds("runs").alias("repeat_bounds")).where(F.size("repeat_bounds") > 0)


def cut_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with ``repeat_bounds`` and ``kept_bytes`` added.

    A byte is removed when a string of ``LENGTH`` bytes that covers it also starts earlier: in a
    document with a smaller id, or earlier in the same one.  Strings are judged on the input and never
    cross documents.  ``repeat_bounds`` lists start and stop of each removed span in turn, NULL if there
    is none; ``kept_bytes`` holds the rest of the UTF-8 text.

    A NULL text is empty.  Rows equal in id and text count as one document and are cut alike; rows
    without an id come after all others.  An empty table gives an empty result.
    """
    found = stored(repeats(documents, id_column, text_column), "repeats")
    text = F.coalesce(F.col(text_column), F.lit(""))
    same = documents[id_column].eqNullSafe(found["_doc"]) & (F.xxhash64(text) == found["_mark"])
    joined = documents.join(found, same, "left").drop("_doc", "_mark")
    return joined.withColumn("kept_bytes", _cut(text, F.col("repeat_bounds")))


def unrepeated_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with repeated passages cut out of the texts; other columns and all rows are kept.

    Bytes of a character that a cut has split are dropped with it.
    """
    columns = [F.col(c) if c != text_column else _as_text("kept_bytes").alias(text_column) for c in documents.columns]
    return cut_repeats(documents, id_column, text_column).select(*columns)


@F.pandas_udf(T.StringType())
def _as_text(raw: pd.Series) -> pd.Series:
    return pd.Series([r.decode(errors="ignore") for r in raw])


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    cut = cut_repeats(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    edges = F.coalesce("repeat_bounds", F.array().cast("array<int>"))
    signed = F.transform(edges, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x).cast("long"))
    return cut.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate(signed, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        (F.size(edges) / 2).cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
