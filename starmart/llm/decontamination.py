"""Documents that hold benchmark items, verbatim or reworded.

Only words of the benchmark matter to a match, so they are the vocabulary.  Passages of all documents
become TF-IDF vectors over it and are projected on a latent space, found by randomised singular value
decomposition.  A passage close to an item by cosine is a candidate, and so is one that has a run of
words in common with it, however short the item is beside the words around it.  The candidate's words are
then compared with the item's in order, by longest common subsequence, and a reworded item must also keep
its answer.  In scripts written without spaces every character counts as a word.

The latent space comes from the random projection that randomised singular value decomposition starts
with: its directions are the singular vectors of the projected passages, not of the passages themselves,
which did not separate items as well.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.llm.tables import read_table, stored
from starmart.llm.words import number_words, slices, split_words

# A passage is two neighbouring blocks of this many words; passages overlap by one block.
BLOCK = 16
# Dimensions of the latent space.
RANK = 64
MIN_COSINE = 0.45
# Words in a row that make a passage a candidate by themselves.
RUN = 8
# Shares of an item's words found in order: as a copy, or as a rewording that keeps the answer.
COPY_SHARE = 0.7
REWORDED_SHARE = 0.55
ANSWER_SHARE = 0.8
# Words at the end of an item that are taken as its answer, when it has no shorter last sentence.
ANSWER_WORDS = 8
# Items searched for at once, and blocks summed at once.
ITEMS_AT_ONCE = 5_000
BLOCKS_AT_ONCE = 1_024
# A character of a script without spaces, and the full-width marks that end its sentences.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
WIDE_ENDS = "[。！？]"


def spaced(texts: pa.StringArray) -> pa.StringArray:
    """The texts with spaces around every character of scripts that use none, and plain full stops there."""
    found = pc.fill_null(pc.match_substring_regex(texts, UNSPACED), False)
    if not found.true_count:
        return texts
    changed = pc.replace_substring_regex(pc.replace_substring_regex(texts.filter(found), WIDE_ENDS, ". "), UNSPACED, r" \1 ")
    return pc.replace_with_mask(texts, found, changed)


def word_numbers(texts: pa.StringArray, vocabulary: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's place in ``vocabulary``, its length for other words, and where each text starts."""
    words, offsets = split_words(spaced(texts))
    return number_words(words, vocabulary), offsets


def passages(numbers: np.ndarray, offsets: np.ndarray, word_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The summed word vectors of every passage, its text's number and its first word's place there."""
    blocks = -(-np.diff(offsets) // BLOCK)
    row = np.repeat(np.arange(len(blocks)), blocks)
    start = (np.arange(len(row)) - (np.cumsum(blocks) - blocks)[row]) * BLOCK
    if not len(row):
        return np.zeros((0, word_vectors.shape[1]), np.float32), row, start
    # Word by word over many blocks at once; what lies past a text's end is the last, zero, vector.
    first, stop = offsets[row] + start, offsets[row + 1]
    numbers = np.append(numbers, len(word_vectors) - 1)
    sums = np.zeros((len(row), word_vectors.shape[1]), word_vectors.dtype)
    for at in range(0, len(row), BLOCKS_AT_ONCE):
        some = slice(at, at + BLOCKS_AT_ONCE)
        for word in range(BLOCK):
            place = first[some] + word
            sums[some] += word_vectors[numbers[np.where(place < stop[some], place, -1)]]
    follows = np.append(row[1:] == row[:-1], False)
    both = sums.copy()
    both[:-1][follows[:-1]] += sums[1:][follows[:-1]]
    wanted = follows | (start == 0)  # a last block is already in the passage before it
    return both[wanted], row[wanted], start[wanted]


def common_in_order(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, with one machine word operation for many cells."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for y in b:
        if hits := places.get(y, 0) & row:
            row = (row + hits | row - hits) & full
    return len(a) - row.bit_count()


def run_hashes(numbers: np.ndarray) -> np.ndarray:
    """A hash of every ``RUN`` neighbouring word numbers."""
    hashes = np.zeros(max(0, len(numbers) - RUN + 1), np.uint64)
    for k in range(RUN if len(hashes) else 0):
        hashes = (hashes ^ numbers[k : k + len(hashes)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    return hashes


class Items:
    """Benchmark items as word numbers, with the part of each that is its answer."""

    def __init__(self, ids: list, texts: list[str]) -> None:
        texts = spaced(pa.array(texts, pa.string()))
        words, _ = split_words(texts)
        self.vocabulary = pa.array(sorted(set(words.to_pylist()) - {""}), pa.string())
        self.ids = ids
        self.numbers, self.offsets = word_numbers(texts, self.vocabulary)
        self.words = [[n for n in self.numbers[a:b].tolist() if n < len(self.vocabulary)] for a, b in zip(self.offsets, self.offsets[1:])]
        last = [([""] + [s for s in re.split("[.!?]", text) if s.strip()])[-1].split() for text in texts.to_pylist()]
        self.answers = [w[-min(len(s) or ANSWER_WORDS, ANSWER_WORDS) :] for w, s in zip(self.words, last)]

        runs, at = run_hashes(self.numbers), np.arange(max(0, len(self.numbers) - RUN + 1))
        item = np.searchsorted(self.offsets, at, "right") - 1
        inside = at + RUN <= self.offsets[item + 1]
        order = np.argsort(runs[inside], kind="stable")
        self.runs, self.run_item, self.run_place = runs[inside][order], item[inside][order], (at - self.offsets[item])[inside][order]

    def shared_runs(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs that words have in common with items: their place, the item, and their place in it."""
        hashes = run_hashes(numbers)
        at = np.flatnonzero(np.isin(hashes, self.runs))
        first, end = (np.searchsorted(self.runs, hashes[at], side) for side in ("left", "right"))
        count = end - first
        run = np.repeat(end - np.cumsum(count), count) + np.arange(count.sum())
        return np.repeat(at, count), self.run_item[run], self.run_place[run]

    def check(self, item: int, text: np.ndarray, start: int) -> float | None:
        """Share of the item's words found in order around a passage, or None if it is no match."""
        words = self.words[item]
        reach = max(0, len(words) - BLOCK)
        near = text[max(0, start - reach) : start + 2 * BLOCK + reach].tolist()
        if len(set(near).intersection(words)) < REWORDED_SHARE * len(set(words)):
            return None
        share = common_in_order(words, near) / len(words)
        if share >= COPY_SHARE:
            return share
        answer = self.answers[item]
        kept = share >= REWORDED_SHARE and common_in_order(answer, near) >= ANSWER_SHARE * len(answer)
        return share if kept else None


def rarity(frequency: np.ndarray, n_texts: int) -> np.ndarray:
    """Inverse document frequency of words that occur in ``frequency`` of ``n_texts`` texts."""
    return np.log((1 + n_texts) / (1 + frequency)) + 1e-3


def word_weights(texts: DataFrame, items: Items) -> np.ndarray:
    """The squared weight of every vocabulary word.

    A word weighs as much as it is rare among the texts or among the items, whichever is more: an item
    copied into many texts makes its words frequent there, but not among the items.
    """
    vocabulary, size = items.vocabulary, len(items.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size + 1, np.int64)  # the last place counts texts
        for batch in batches:
            for part in slices(batch):
                numbers, offsets = word_numbers(part.column("text"), vocabulary)
                text = np.repeat(np.arange(len(part), dtype=np.int64), np.diff(offsets))
                pairs = np.unique((text * (size + 1) + numbers)[numbers < size])
                found += np.bincount(pairs % (size + 1), minlength=size + 1)
                found[size] += len(part)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), pa.array(found)], ["word", "n"])

    frequency = np.zeros(size + 1)
    for word, n in texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        frequency[word] = n
    n_texts = int(frequency[size])
    in_items = np.bincount([n for words in items.words for n in set(words)], minlength=size)
    return np.maximum(rarity(frequency[:size], n_texts), rarity(in_items, len(items.words))) ** 2


def latent_space(texts: DataFrame, items: Items, weights: np.ndarray) -> np.ndarray:
    """The latent coordinates of every vocabulary word; a passage's are the sum over its words.

    Randomised singular value decomposition in one pass: the passages' matrix is multiplied by a random
    matrix of ``RANK`` columns, and the singular vectors of that sketch follow from its Gram matrix,
    which parallel tasks sum.  Each direction is scaled by its singular value, so that common words do
    not make all passages alike.  Fitted on the items and on every passage of ``texts``.
    """
    vocabulary, size = items.vocabulary, len(items.vocabulary)
    sketch = np.random.default_rng(7).standard_normal((size, RANK)) * weights[:, None]
    sketch = np.vstack([sketch, np.zeros(RANK)]).astype(np.float32)  # other words add nothing

    def gram(numbers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        rows = _unit(passages(numbers, offsets, sketch)[0]).astype(np.float64)
        return rows.T @ rows

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((RANK, RANK))
        for batch in batches:
            for part in slices(batch):
                total += gram(*word_numbers(part.column("text"), vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(RANK * RANK)), pa.array(total.ravel())], ["cell", "value"])

    total = gram(items.numbers, items.offsets)
    for cell, value in texts.mapInArrow(partial, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect():
        total[divmod(cell, RANK)] += value
    squares, directions = np.linalg.eigh(total)
    # The mean is added so that directions with hardly any passages do not drown the others in noise.
    return (sketch @ (directions / np.sqrt(squares + squares.mean()))).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def find_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """``<id>, <item id>, share``: which documents hold which items, one row per pair.

    ``share`` is the part of the item's words found in order.  NULL and empty texts hold nothing;
    items without words are never found; rows equal to others give equal results once; empty tables hold
    nothing and find nothing.  The items are
    the queries: they are taken in blocks of ``ITEMS_AT_ONCE``, each compared with every document.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text")).where(F.length("text") > 0)
    wanted = benchmark.select(F.col(item_id_column).alias("item"), F.col(item_text_column).alias("text")).where(F.col("text").rlike(r"[\p{L}\p{N}]"))
    wanted = wanted.distinct()
    blocks = math.ceil(wanted.count() / ITEMS_AT_ONCE)
    doc_type, item_type = texts.schema["doc"].dataType, wanted.schema["item"].dataType
    schema = f"doc {doc_type.simpleString()}, item {item_type.simpleString()}, share double"
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        if rows:
            items = Items([r["item"] for r in rows], [r["text"] for r in rows])
            found = found.unionByName(_search(texts, items, schema))
    return found.groupBy("doc", "item").agg(F.max("share").alias("share")).select(
        F.col("doc").alias(id_column), F.col("item").alias(item_id_column), "share"
    )


def _search(texts: DataFrame, items: Items, schema: str) -> DataFrame:
    weights = word_weights(texts.select("text"), items)
    word_vectors = latent_space(texts.select("text"), items, weights)
    sums, item_of, _ = passages(items.numbers, items.offsets, word_vectors)
    targets = _unit(sums).T.copy()
    vocabulary, arrow_schema = items.vocabulary, to_arrow_schema(StructType.fromDDL(schema))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                numbers, offsets = word_numbers(part.column("text"), vocabulary)
                vectors, row, start = passages(numbers, offsets, word_vectors)
                hits: dict[tuple[int, int], float] = {}

                def compare(text: int, item: int, start: int) -> None:
                    if (text, item) not in hits:
                        share = items.check(item, numbers[offsets[text] : offsets[text + 1]], start)
                        if share is not None:
                            hits[text, item] = share

                for at in range(0, len(vectors), 4_096):
                    near = _unit(vectors[at : at + 4_096]) @ targets
                    for p, target in zip(*np.nonzero(near >= MIN_COSINE)):
                        compare(int(row[at + p]), int(item_of[target]), int(start[at + p]))
                for p, item, place in zip(*items.shared_runs(numbers)):
                    text = int(np.searchsorted(offsets, p, "right")) - 1
                    compare(text, int(item), max(0, int(p - offsets[text] - place)))
                docs = part.column("doc").take(pa.array([r for r, _ in hits], pa.int64()))
                yield pa.RecordBatch.from_pylist(
                    [{"doc": d, "item": items.ids[i], "share": s} for d, (_, i), s in zip(docs.to_pylist(), hits, hits.values())], arrow_schema
                )

    return texts.mapInArrow(search, schema)


def drop_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item; rows without an id are kept."""
    leaks = stored(find_leaks(documents, benchmark, id_column, text_column).select(F.col(id_column).alias("_leak")).distinct(), "leaks")
    return documents.join(leaks, documents[id_column] == leaks["_leak"], "left_anti")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of it found."""
    return find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
