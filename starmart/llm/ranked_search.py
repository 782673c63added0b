"""Ranked lexical search over an inverted index, by Block-Max MaxScore.

The index is a table of segments.  A segment holds some thousand documents, and for each of their
terms a list of postings in compressed blocks with the highest count and the shortest document of
each.  Counts and lengths are stored, not scores, so a segment never depends on other documents.

A search carries the k-th best score of each item from segment to segment.  Lists whose highest
scores together stay below it cannot lift a document by themselves: only the other, essential lists
are read in full.  For documents found there, the non-essential lists are looked up from the
strongest down, and a document is given up, before the block is decompressed, when the best that
the block and the remaining lists could add is too little.  Each task returns its best documents,
and Spark merges them.

A term's weight falls with the documents that hold it, and its count in a document is dampened by
the document's length.  All but the weight is whole-number arithmetic, so scores are the same
everywhere.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.llm.tables import read_table, stored
from starmart.llm.words import slices
from starmart.session import ship_by_value

ship_by_value("starmart.llm.words")
ship_by_value(__name__)

RESULTS = 10
BLOCK = 128
# Most bytes of text in a segment, unless a single text is longer.
SEGMENT_BYTES = 8_000_000
# Bytes of item text that one search takes to the executors.
ITEM_BYTES = 4_000_000
LENGTH_SHARE = 90
NO_ID = -(2**63)

SEGMENT = (
    "doc_ids array<long>, lengths array<int>, terms array<string>, doc_counts array<int>, first_doc array<int>, "
    "most_often array<int>, shortest array<int>, place array<int>, narrow binary, wide binary"
)

# Bytes that belong to terms: digits, letters, and all of any character beyond ASCII.
IN_TERM = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


def split_terms(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """All terms of the texts in order, with A to Z in lower case, and each term's text by position."""
    lower = pc.ascii_lower(pc.fill_null(texts, ""))
    ends = np.cumsum(pc.binary_length(lower).to_numpy())
    raw = np.frombuffer(b"".join(lower.cast(pa.binary()).to_pylist()), np.uint8)
    inside = IN_TERM[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    starts_of_texts = np.concatenate([[0], ends[:-1]])
    at_start = starts_of_texts[starts_of_texts < len(raw)].astype(np.int64)
    begins[at_start] |= inside[at_start]
    starts = np.flatnonzero(begins)
    offsets = np.concatenate([np.cumsum(inside)[starts] - 1, [inside.sum()]])
    terms = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(raw[inside]))
    return terms, np.searchsorted(ends, starts, "right")


def _segment(batch: pa.RecordBatch) -> dict:
    terms, docs = split_terms(batch.column("text"))
    coded = terms.dictionary_encode()
    vocabulary, n_docs = coded.dictionary, len(batch)
    postings, often = np.unique(coded.indices.to_numpy().astype(np.int64) * n_docs + docs, return_counts=True)
    term, doc = np.divmod(postings, n_docs)
    doc_counts = np.bincount(term, minlength=len(vocabulary))
    # Postings lie in order of term and document; a block ends after BLOCK of them or with its term.
    nth = np.arange(len(term)) - np.repeat(np.cumsum(doc_counts) - doc_counts, doc_counts)
    first = np.flatnonzero(nth % BLOCK == 0)
    gap = np.diff(doc, prepend=0)
    gap[first] = 0
    lengths = np.bincount(docs, minlength=n_docs)
    pairs = np.stack([gap, often], axis=1)
    sizes = np.diff(first, append=len(term))
    fits = np.maximum.reduceat(pairs.max(axis=1), first) < 256 if len(first) else np.zeros(0, bool)
    in_narrow = np.repeat(fits, sizes)
    # Where a block's pairs start among the narrow ones, or among the wide ones as -1, -2 and so on.
    place = np.where(fits, np.cumsum(sizes * fits) - sizes * fits, -1 - (np.cumsum(sizes * ~fits) - sizes * ~fits))
    return {
        "doc_ids": pc.fill_null(batch.column("doc_id"), NO_ID).to_numpy(),
        "lengths": lengths,
        "terms": vocabulary.to_pylist(),
        "doc_counts": doc_counts,
        "first_doc": doc[first],
        "most_often": np.maximum.reduceat(often, first) if len(first) else [],
        "shortest": np.minimum.reduceat(lengths[doc], first) if len(first) else [],
        "place": place,
        "narrow": pairs[in_narrow].astype(np.uint8).tobytes(),
        "wide": pairs[~in_narrow].astype(np.uint32).tobytes(),
    }


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = {"array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()), "array<string>": pa.list_(pa.string()), "binary": pa.binary()}
    schema = pa.schema([(name, types[kind]) for name, kind in (column.split() for column in SEGMENT.split(", "))])
    for batch in batches:
        for part in slices(batch, SEGMENT_BYTES):
            yield pa.RecordBatch.from_pylist([_segment(part)], schema=schema)


def build_index(docs: DataFrame) -> DataFrame:
    """Index segments over every whole text of ``docs`` (``doc_id``, ``text``), for :func:`search_index`.

    A NULL or empty text has no terms and is never found.  Store the result when it serves several
    searches; its rows hold megabytes, so see ``tables.stored``.  One pass over the documents, without a shuffle.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_segments, SEGMENT)


def _damped(often: np.ndarray, damping: np.ndarray) -> np.ndarray:
    return (1_000_000_000 * often) // (1000 * often + 8 * damping)


class _Lists:
    """The posting lists of one segment, decompressed block by block when they are read."""

    def __init__(self, segment: dict, damping: Callable[[np.ndarray], np.ndarray]):
        self.segment, self.blocks = segment, {}
        self.damping = damping(segment["lengths"].astype(np.int64))
        counts = segment["doc_counts"]
        self.from_block = np.concatenate([[0], np.cumsum(-(-counts // BLOCK))])
        self.sizes = np.full(len(segment["place"]), BLOCK)
        self.sizes[self.from_block[1:] - 1] = (counts - 1) % BLOCK + 1
        self.highest = _damped(segment["most_often"].astype(np.int64), damping(segment["shortest"].astype(np.int64)))

    def read(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and the unweighted score of each."""
        if block not in self.blocks:
            at, size = int(self.segment["place"][block]), int(self.sizes[block])
            kind, name, at = (np.uint8, "narrow", at) if at >= 0 else (np.uint32, "wide", -1 - at)
            pairs = np.frombuffer(self.segment[name], kind, 2 * size, 2 * at * np.dtype(kind).itemsize).reshape(-1, 2).astype(np.int64)
            docs = self.segment["first_doc"][block] + np.cumsum(pairs[:, 0])
            self.blocks[block] = docs, _damped(pairs[:, 1], self.damping[docs])
        return self.blocks[block]


def _candidates(lists: _Lists, chosen: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a segment that score ``least`` or more for one item, and their scores."""
    spans = [(lists.from_block[i], lists.from_block[i + 1]) for i in chosen]
    bounds = weights * np.array([lists.highest[a:b].max() for a, b in spans])
    order = np.argsort(bounds, kind="stable")
    together = np.concatenate([[0], np.cumsum(bounds[order])])
    essential = int(np.searchsorted(together[1:], least))
    scores = np.zeros(len(lists.damping), np.int64)
    for i in order[essential:]:
        for block in range(*spans[i]):
            docs, score = lists.read(block)
            scores[docs] += weights[i] * score
    docs = np.flatnonzero(scores + together[essential] >= least) if essential < len(order) else np.zeros(0, np.int64)
    for rest in range(essential - 1, -1, -1):
        i = order[rest]
        start, end = spans[i]
        block = start - 1 + np.searchsorted(lists.segment["first_doc"][start:end], docs, "right")
        could_add = np.where(block >= start, weights[i] * lists.highest[block], 0)
        worth = scores[docs] + could_add + together[rest] >= least
        docs, block = docs[worth], block[worth]
        for b in np.unique(block[block >= start]):
            held, score = lists.read(int(b))
            asked = docs[block == b]
            at = np.minimum(np.searchsorted(held, asked), len(held) - 1)
            scores[asked] += np.where(held[at] == asked, weights[i] * score[at], 0)
    docs = docs[scores[docs] >= least]
    return docs, scores[docs]


def _search(items: list[tuple[int | None, np.ndarray]], terms: list[str], weights: np.ndarray, k: int, damping: Callable[[np.ndarray], np.ndarray]):
    """A task's search: ``items`` are ids with positions in ``terms``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = pa.array(terms, pa.string())
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
        for batch in batches:
            for row in range(len(batch)):
                segment = {}
                for name in batch.schema.names:
                    value = batch.column(name)[row]
                    segment[name] = value.as_py() if name in ("narrow", "wide") else value.values if name == "terms" else value.values.to_numpy()
                found_at = pc.fill_null(pc.index_in(asked, value_set=segment["terms"]), -1).to_numpy()
                lists = _Lists(segment, damping)
                for n, (_, wanted) in enumerate(items):
                    held = wanted[found_at[wanted] >= 0]
                    if not len(held):
                        continue
                    scores, ids = best[n]
                    docs, new = _candidates(lists, found_at[held], weights[held], max(1, int(scores[-1])) if len(scores) == k else 1)
                    if len(docs):
                        scores, ids = np.concatenate([scores, new]), np.concatenate([ids, segment["doc_ids"][docs]])
                        first = np.lexsort((ids, -scores))[:k]
                        best[n] = scores[first], ids[first]
        for (item, _), (scores, ids) in zip(items, best):
            if len(ids):
                yield pa.record_batch([pa.array([item] * len(ids), pa.int64()), ids, scores], names=["item_id", "doc_id", "score"])

    return search


def _count_terms(terms: list[str]):
    """Per segment, the documents that hold each of ``terms``, by position."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, total = pa.array(terms, pa.string()), np.zeros(len(terms), np.int64)
        for batch in batches:
            for held, counts in zip(batch.column("terms"), batch.column("doc_counts")):
                at = pc.fill_null(pc.index_in(asked, value_set=held.values), -1).to_numpy()
                total[at >= 0] += counts.values.to_numpy()[at[at >= 0]]
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some, pa.int64()), total[some]], names=["term", "docs"])

    return count


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """Items with their text, in blocks of bounded size; texts of one id are joined."""
    block, size = [], 0
    for item in items.groupBy(F.col("item_id").cast("long")).agg(F.concat_ws(" ", F.collect_list("text"))).toLocalIterator():
        block.append(tuple(item))
        size += len(item[1])
        if size > ITEM_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def search_index(index: DataFrame, items: DataFrame, k: int = RESULTS) -> DataFrame:
    """The ``k`` best documents of an index for each item (``item_id``, ``text``).

    Returns ``item_id, rank, doc_id, score`` with rank 1 for the highest score; equal scores go to the
    smaller ``doc_id``.  Documents without any of an item's terms are not returned, so an item has
    fewer rows when fewer match, and none when it has no terms.  Items with one id count as one item.
    Items reach the executors in blocks of bounded size; documents never leave them but for the results.
    """
    spark = index.sparkSession
    lengths = F.filter("lengths", lambda n: n > 0)
    with_terms, all_terms = index.select(
        F.size(lengths).alias("n"), F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n).alias("l")
    ).agg(F.sum("n"), F.sum("l")).first()
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    if not all_terms:
        return found.select("item_id", F.lit(1).alias("rank"), "doc_id", "score")

    def damping(n: np.ndarray) -> np.ndarray:
        return 100 - LENGTH_SHARE + (LENGTH_SHARE * n * with_terms) // all_terms

    for block in _item_blocks(items):
        split, item_of = split_terms(pa.array([text for _, text in block], pa.string()))
        coded = split.dictionary_encode()
        terms, positions = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        wanted = [(item, np.unique(positions[item_of == n])) for n, (item, _) in enumerate(block)]
        held = index.select("terms", "doc_counts").mapInArrow(_count_terms(terms), "term long, docs long").groupBy("term").agg(F.sum("docs"))
        counts = np.zeros(len(terms), np.int64)
        for term, docs in held.collect():
            counts[term] = docs
        weights = np.array([math.floor(1000 * math.log((2 * with_terms + 2) / (2 * int(df) + 1))) for df in counts], np.int64)
        found = found.unionByName(index.mapInArrow(_search(wanted, terms, weights, k, damping), found.schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten ``documents`` that match each ``benchmark`` item best."""
    index = stored(build_index(read_table(spark, source_dir, "documents")), "search-index", large_rows=True)
    return search_index(index, read_table(spark, source_dir, "benchmark"))
