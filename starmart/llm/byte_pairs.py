"""Byte-level byte-pair encoding in padded numpy matrices, and decoding.

Texts are split into pieces by a pattern.  Pieces that a task has not met before are sorted into
matrices by length, one piece per row.  In each round every row merges its leftmost pair of lowest
rank; the pair's rank comes from a hash table, the matrix closes up by one column, and rows without
a pair to merge leave it.  Pieces met before are looked up.
"""

from __future__ import annotations

import base64
import functools
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.int32(2**31 - 1)
# Cells of one matrix, characters of text handled at once, and segments a task remembers.
MATRIX_CELLS = 1_000_000
CHARS_AT_ONCE = 4_000_000
KNOWN_SEGMENTS = 400_000


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The rank file's bytes: one base64 token and its rank a line, about a megabyte.

    Spark reads the file, so it can lie in any store; a bare path that exists locally is taken as local.
    """
    if "://" not in path and os.path.exists(path):
        path = f"file://{os.path.abspath(path)}"
    rows = spark.read.format("binaryFile").load(path).select("content").collect()
    return bytes(rows[0][0])


class Vocabulary:
    """Tokens by rank, and a hash table from pairs of tokens to the rank of the token they form."""

    def __init__(self, rank_lines: bytes) -> None:
        self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_lines.splitlines()) if t}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.byte_rank = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (self.ranks[t[:i]] << 32 | self.ranks[t[i:]], rank)
            for t, rank in self.ranks.items() for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks
        ]
        keys, values = np.array(pairs, np.uint64).reshape(-1, 2).T
        self.bits = max(4, int(len(pairs) * 4).bit_length())
        self.keys = np.full(2**self.bits, 2**64 - 1, np.uint64)
        self.values = np.full(2**self.bits, NO_RANK, np.int32)
        slot, self.probes = self._slots(keys), 0
        while len(keys):  # each free slot takes one of the pairs that want it, the others move on
            free = self.keys[slot] == 2**64 - 1
            self.keys[slot[free]], self.values[slot[free]] = keys[free], values[free]
            lost = self.keys[slot] != keys
            keys, values, slot = keys[lost], values[lost], (slot[lost] + 1) & (2**self.bits - 1)
            self.probes += 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token each pair forms, ``NO_RANK`` where there is none or a side is padding."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        slot = self._slots(keys)
        found = self.keys[slot] == keys
        out = np.where(found, self.values[slot], NO_RANK)
        open_ = np.flatnonzero(~found & (self.keys[slot] != 2**64 - 1))
        for _ in range(self.probes):
            if not len(open_):
                break
            slot[open_] = (slot[open_] + 1) & (2**self.bits - 1)
            at = self.keys[slot[open_]]
            hit = at == keys[open_]
            out[open_[hit]] = self.values[slot[open_[hit]]]
            open_ = open_[~hit & (at != 2**64 - 1)]
        return out

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of all pieces in one array, and where in it each piece starts and how many it has."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        start, count = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        order = np.argsort(lengths, kind="stable")
        order = order[lengths[order] > 0]
        parts, at, total = [np.zeros(0, np.int32)], 0, 0
        while at < len(order):  # a matrix holds pieces of similar length, longer ones in fewer rows
            width = 2 * int(lengths[order[at]])
            end = min(int(np.searchsorted(lengths[order], width, "right")), at + max(1, MATRIX_CELLS // width))
            rows = order[at:end]
            for ended, sizes, ids in self._merge_matrix([pieces[r] for r in rows], lengths[rows]):
                start[rows[ended]] = total + np.cumsum(sizes) - sizes
                count[rows[ended]] = sizes
                parts.append(ids)
                total += len(ids)
            at = end
        return np.concatenate(parts), start, count

    def _merge_matrix(self, pieces: list[bytes], size: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        # Yields rows that have nothing left to merge: their numbers, how many ids each has, and the ids.
        rows = np.arange(len(pieces))
        filled = np.arange(size.max()) < size[:, None]
        ids = np.full(filled.shape, -1, np.int32)
        ids[filled] = self.byte_rank[np.frombuffer(b"".join(pieces), np.uint8)]
        # Padding has number -1, which no pair in the table has; the last column never has a pair.
        ranks = np.full(ids.shape, NO_RANK)
        ranks[:, :-1] = self.pair_ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(rows), -1)
        while True:
            each = np.arange(len(rows))
            column = ranks.argmin(axis=1)
            best = ranks[each, column]
            ended = best == NO_RANK
            if ended.any():
                done = ids[ended]
                yield rows[ended], size[ended], done[np.arange(done.shape[1]) < size[ended][:, None]]
                going = ~ended
                rows, ids, ranks, size, column, best = rows[going], ids[going], ranks[going], size[going], column[going], best[going]
                if not len(rows):
                    return
                each = each[: len(rows)]
            ids[each, column + 1] = best
            keep = np.ones(ids.shape, bool)
            keep[each, column] = False
            ids, ranks, size = ids[keep].reshape(len(rows), -1), ranks[keep].reshape(len(rows), -1), size - 1
            for shift in (-1, 0):  # the new token's pairs with its neighbours
                has = (column + shift >= 0) & (column + shift + 1 < ids.shape[1])
                r, c = each[has], column[has] + shift
                ranks[r, c] = self.pair_ranks(ids[r, c], ids[r, c + 1])


@functools.lru_cache(maxsize=2)
def vocabulary(rank_lines: bytes) -> Vocabulary:
    """The vocabulary, built once per Python worker."""
    return Vocabulary(rank_lines)


def gather(values: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + count]`` one after another."""
    until = np.cumsum(count)
    return values[np.repeat(start - until + count, count) + np.arange(until[-1] if len(until) else 0)]


class Encoder:
    """Encodes texts, remembering the ids of segments it has met.

    No match of the pattern crosses from another character to a space.  A text whose words are parted
    by single spaces is therefore cut before each of them, and each distinct segment is encoded only
    once.  Any other text is one segment.
    """

    def __init__(self, vocab: Vocabulary, pattern: str) -> None:
        self.vocab, self.pattern = vocab, regex.compile(pattern)
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.start, self.count, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def learn(self, spaced: list[str], alone: list[str]) -> None:
        """Encode new segments: ``spaced`` ones start with a space and end without one, so that the
        pattern can split them as one text; ``alone`` are split one by one."""
        pieces = self.pattern.findall("".join(spaced))
        cuts = np.cumsum(np.fromiter(map(len, spaced), np.int64, len(spaced)))
        ends = np.searchsorted(np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces))), cuts) + 1
        own = [self.pattern.findall(s) for s in alone]
        ends = np.concatenate([[0], ends, len(pieces) + np.cumsum(np.fromiter(map(len, own), np.int64, len(own)))])
        pieces.extend(itertools.chain.from_iterable(own))
        number = dict(zip(dict.fromkeys(pieces), itertools.count()))
        raw = [p.encode() for p in number]
        whole = np.fromiter((self.vocab.ranks.get(p, -1) for p in raw), np.int64, len(raw))
        ids, start, count = self.vocab.merge([b"" if w >= 0 else p for p, w in zip(raw, whole.tolist())])
        is_token = whole >= 0  # a piece that is a token stays whole
        start[is_token], count[is_token] = len(ids) + np.arange(is_token.sum()), 1
        ids = np.concatenate([ids, whole[is_token].astype(np.int32)])
        order = np.fromiter(map(number.__getitem__, pieces), np.int64, len(pieces))
        until = np.concatenate([[0], np.cumsum(count[order])])[ends]
        self.start = np.concatenate([self.start, len(self.ids) + until[:-1]])
        self.count = np.concatenate([self.count, np.diff(until)])
        self.ids = np.concatenate([self.ids, gather(ids, start[order], count[order])])
        self.number.update(zip(itertools.chain(spaced, alone), itertools.count(len(self.number))))

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """One list of ids per text; no text may be NULL."""
        if len(self.number) > KNOWN_SEGMENTS:
            self.forget()
        words = pc.split_pattern(texts, " ")
        offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        code, distinct = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        # A word followed by a cut must end in something other than white space.
        loose = pc.match_substring_regex(coded.dictionary, r"(?:^|[\s\x{1c}-\x{1f}\x{85}\p{Z}])$").to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(texts)), np.diff(offsets))
        odd = np.zeros(len(texts), bool)
        odd[row[loose[code]]] = True
        odd_texts = texts.filter(pa.array(odd)).to_pylist()
        first = offsets[:-1][~odd]
        first_words = [distinct[c] for c in code[first].tolist()]
        inner = ~odd[row]
        inner[first] = False
        used = np.unique(code[inner])
        spaced = [" " + distinct[c] for c in used.tolist()]
        alone = dict.fromkeys(itertools.chain(odd_texts, first_words))
        self.learn([s for s in spaced if s not in self.number], [s for s in alone if s not in self.number])
        number = np.zeros(len(distinct), np.int64)
        number[used] = np.fromiter(map(self.number.__getitem__, spaced), np.int64, len(spaced))
        order = number[code]
        order[first] = np.fromiter(map(self.number.__getitem__, first_words), np.int64, len(first_words))
        kept = inner
        kept[first] = True
        kept[offsets[:-1][odd]] = True  # an odd text is one segment, in the place of its first word
        order[offsets[:-1][odd]] = np.fromiter(map(self.number.__getitem__, odd_texts), np.int64, len(odd_texts))
        count = np.where(kept, self.count[order], 0)
        ends = np.concatenate([[0], np.cumsum(count)])[offsets]
        ids = gather(self.ids, self.start[order], count)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))


def _in_parts(batch: pa.RecordBatch, sizes: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    # Slices of a batch of about ``most`` units each, one row at least.
    until, at = np.cumsum(sizes), 0
    while at < len(sizes):
        end = max(at + 1, int(np.searchsorted(until, (until[at - 1] if at else 0) + most, "right")))
        yield batch.slice(at, end - at)
        at = end


def encode(documents: DataFrame, rank_lines: bytes, text_column: str = "text", pattern: str = PATTERN, ids_column: str = "token_ids") -> DataFrame:
    """``documents`` with the text column replaced by ``ids_column``, an array of token ids.

    Each match of ``pattern`` is encoded by itself; special tokens are ordinary text.  NULL and empty
    texts have no ids.  All other columns and all rows are kept as they are.
    """
    others = [c for c in documents.columns if c != text_column]
    rows = documents.select(*others, F.coalesce(F.col(text_column), F.lit("")).alias(text_column))
    schema = documents.select(*others).withColumn(ids_column, F.array().cast("array<int>")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary(rank_lines), pattern)
        for batch in batches:
            sizes = pc.binary_length(batch.column(text_column)).to_numpy()
            for part in _in_parts(batch, sizes, CHARS_AT_ONCE):
                ids = encoder.encode(part.column(text_column))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), ids], [*others, ids_column])

    return rows.mapInArrow(run, schema)


def decode(encoded: DataFrame, rank_lines: bytes, ids_column: str = "token_ids", bytes_column: str = "decoded") -> DataFrame:
    """``encoded`` with ``bytes_column`` added: the bytes its ids stand for, none for NULL."""
    schema = encoded.withColumn(bytes_column, F.lit(b"")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = vocabulary(rank_lines).tokens
        length = np.fromiter(map(len, tokens), np.int64)
        start, letters = np.cumsum(length) - length, np.frombuffer(b"".join(tokens), np.uint8)
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch.column(ids_column)), 0).to_numpy()
            for part in _in_parts(batch, sizes, CHARS_AT_ONCE):
                ids = part.column(ids_column).flatten().to_numpy()
                row_ends = np.cumsum(pc.fill_null(pc.list_value_length(part.column(ids_column)), 0).to_numpy())
                offsets = np.concatenate([[0], np.cumsum(length[ids])])[np.concatenate([[0], row_ends])]
                found = gather(letters, start[ids], length[ids])
                decoded = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(found)])
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], [*part.schema.names, bytes_column])

    return encoded.mapInArrow(run, schema)


def token_digests(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the text decoded from them."""
    ranks = read_ranks(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return decode(encode(documents, ranks), ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
