"""Toxicity scores by a small recurrent network, trained in numpy.

A word enters the network as how much it, and the character sequences at its start, raise the odds of a
toxic text among the labelled ones, so that unseen forms of a known stem are recognised.  Gated
recurrent units read each window of words in both directions, attention pools their states, and a text
is as toxic as its worst window.  Windows overlap by half and cover every text to its end.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.tables import read_table, stored
from starmart.llm.words import slices, split_words

# The network is fitted on at most this many different labelled texts, chosen by hash.
TRAIN_DOCUMENTS = 4_000
# They come from this many labelled ids at most, so that only these texts are read; some are copies.
LABELLED_IDS = 8_000
WINDOW, STRIDE = 24, 12
STEMS = (3, 4, 5, 6)
INPUTS = 1 + len(STEMS)
HIDDEN = 8
EPOCHS, BATCH, RATE = 8, 256, 0.02
WINDOWS_AT_ONCE = 1_024
KNOWN_WORDS = 300_000


def features_of(word: str) -> list[str]:
    """The word itself, then its first characters at each length in ``STEMS``."""
    return ["=" + word, *(word[:n] if len(word) >= n else "" for n in STEMS)]


def count_features(texts: list[set[str]], toxic: np.ndarray, features: dict[str, list[str]]) -> tuple[Counter, Counter, int, int]:
    """How many texts have each feature and how many of those are toxic, with the texts' own numbers."""
    with_it, toxic_with_it = Counter(), Counter()
    for words, label in zip(texts, toxic):
        present = set(itertools.chain.from_iterable(map(features.__getitem__, words)))
        with_it.update(present)
        if label:
            toxic_with_it.update(present)
    return with_it, toxic_with_it, len(texts), int(toxic.sum())


def log_odds(*counts: tuple) -> dict[str, float]:
    """Log odds ratio of a toxic text for every feature, shrunk towards none for rare features."""
    with_it, toxic_with_it = Counter(), Counter()
    for all_texts, toxic_texts, _, _ in counts:
        with_it.update(all_texts)
        toxic_with_it.update(toxic_texts)
    rate = (sum(c[3] for c in counts) + 0.5) / (sum(c[2] for c in counts) + 1)
    logit = lambda p: math.log(p / (1 - p))
    return {f: logit((toxic_with_it[f] + 4 * rate) / (n + 4)) - logit(rate) for f, n in with_it.items() if f and n >= 3}


def word_inputs(words: list[str], odds: dict[str, float]) -> np.ndarray:
    return np.array([[odds.get(f, 0.0) for f in features_of(w)] for w in words], np.float32).reshape(-1, INPUTS)


def windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of every window, -1 past a text's end, and each window's text."""
    size = np.diff(offsets)
    count = np.where(size > 0, 1 + np.maximum(0, -(-(size - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(size)), count)
    start = offsets[text] + (np.arange(len(text)) - (np.cumsum(count) - count)[text]) * STRIDE
    at = start[:, None] + np.arange(WINDOW)
    return np.where(at < offsets[text + 1][:, None], at, -1), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Bidirectional gated recurrent units with attention pooling and one output."""

    def __init__(self, seed: int = 7) -> None:
        rng, h = np.random.default_rng(seed), HIDDEN
        make = lambda *shape: (rng.standard_normal(shape) / math.sqrt(shape[0])).astype(np.float32)
        self.weights = {"attend": make(2 * h), "out": make(2 * h), "bias": np.zeros(1, np.float32)}
        for side in "fb":
            self.weights |= {"x" + side: make(INPUTS, 3 * h), "h" + side: make(h, 3 * h), "c" + side: np.zeros(3 * h, np.float32)}

    def _read(self, inputs: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        # States after each step; what the gates were is kept for training.
        w, h = self.weights, np.zeros((len(inputs), HIDDEN), np.float32)
        states, kept = np.empty((*inputs.shape[:2], HIDDEN), np.float32), []
        given = inputs @ w["x" + side] + w["c" + side]
        for t in range(inputs.shape[1]) if side == "f" else range(inputs.shape[1] - 1, -1, -1):
            own = h @ w["h" + side]
            gates = _sigmoid(given[:, t, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[:, t, 2 * HIDDEN :] + reset * own[:, 2 * HIDDEN :])
            kept.append((t, h, update, reset, new, own[:, 2 * HIDDEN :]))
            h = update * h + (1 - update) * new
            states[:, t] = h
        return states, kept

    def forward(self, inputs: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, tuple]:
        forth, kept_f = self._read(inputs, "f")
        back, kept_b = self._read(inputs, "b")
        states = np.concatenate([forth, back], axis=2)
        score = np.where(mask, states @ self.weights["attend"], -1e9)
        share = np.exp(score - score.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        pooled = (share[:, :, None] * states).sum(axis=1)
        return pooled @ self.weights["out"] + self.weights["bias"], (states, share, pooled, kept_f, kept_b)

    def gradients(self, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy, by backpropagation through time."""
        w, (logit, (states, share, pooled, kept_f, kept_b)) = self.weights, self.forward(inputs, mask)
        d_logit = (_sigmoid(logit) - labels) / len(labels)
        out = {"out": pooled.T @ d_logit, "bias": d_logit.sum(keepdims=True)}
        d_pooled = d_logit[:, None] * w["out"]
        d_share = np.einsum("nth,nh->nt", states, d_pooled)
        d_score = share * (d_share - (share * d_share).sum(axis=1, keepdims=True))
        out["attend"] = np.einsum("nth,nt->h", states, d_score)
        d_states = share[:, :, None] * d_pooled[:, None] + d_score[:, :, None] * w["attend"]
        for side, kept, part in (("f", kept_f, slice(0, HIDDEN)), ("b", kept_b, slice(HIDDEN, None))):
            d_h = np.zeros((len(inputs), HIDDEN), np.float32)
            grad = {k: np.zeros_like(w[k + side]) for k in "xhc"}
            for t, before, update, reset, new, own in reversed(kept):
                d_h = d_h + d_states[:, t, part]
                d_new = d_h * (1 - update) * (1 - new**2)
                d_update = d_h * (before - new) * update * (1 - update)
                d_reset = d_new * own * reset * (1 - reset)
                d_given = np.concatenate([d_update, d_reset, d_new], axis=1)
                d_own = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
                grad["x"] += inputs[:, t].T @ d_given
                grad["c"] += d_given.sum(axis=0)
                grad["h"] += before.T @ d_own
                d_h = d_h * update + d_own @ w["h" + side].T
            out |= {k + side: g for k, g in grad.items()}
        return out

    def train(self, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS) -> None:
        """Adam over shuffled batches."""
        rng, step = np.random.default_rng(11), 0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for at in range(0, len(order), BATCH):
                some, step = order[at : at + BATCH], step + 1
                for k, g in self.gradients(inputs[some], mask[some], labels[some]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g**2
                    change = (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
                    self.weights[k] = (self.weights[k] - RATE * change).astype(np.float32)


class Scorer:
    """Scores texts; holds the features' odds, the network and the text-level intercept and slope."""

    def __init__(self, texts: list[str], toxic: np.ndarray) -> None:
        self.network, self.level = Network(), (0.0, 1.0)
        words, offsets = split_words(pa.array(texts, pa.string()))
        coded = words.dictionary_encode()
        words, distinct, code = words.to_pylist(), coded.dictionary.to_pylist(), coded.indices.to_numpy()
        per_text = [set(words[a:b]) for a, b in zip(offsets, offsets[1:])]
        features, half = {w: features_of(w) for w in distinct}, np.arange(len(texts)) % 2
        counts = [count_features([p for p, h in zip(per_text, half) if h == side], toxic[half == side], features) for side in (0, 1)]
        self.odds = log_odds(*counts)
        if len(set(toxic.tolist())) < 2:  # nothing to tell apart: every text gets the labels' rate
            rate = (toxic.sum() + 0.5) / (len(toxic) + 1)
            self.level = (math.log(rate / (1 - rate)), 0.0)
            return
        # The network learns on inputs from the other half of the texts, as it will meet new texts.
        inputs = np.zeros((len(words) + 1, INPUTS), np.float32)
        for side in (0, 1):
            odds = log_odds(counts[1 - side])
            here = np.flatnonzero(np.repeat(half, np.diff(offsets)) == side)
            inputs[here] = word_inputs(distinct, odds)[code[here]]
        at, text = windows(offsets)
        # A toxic text teaches by its most suspicious window, a clean one by that and another.
        suspicion = inputs.max(axis=1)[at].max(axis=1)
        order = np.lexsort((-suspicion, text))
        first = order[np.unique(text[order], return_index=True)[1]]
        others = np.random.default_rng(5).permutation(np.flatnonzero(toxic[text] == 0))[: len(texts)]
        chosen = np.concatenate([first, others])
        self.network.train(inputs[at[chosen]], at[chosen] >= 0, toxic[text[chosen]].astype(np.float32))
        worst = self._worst(inputs, at, text, len(texts))
        self.level = fit_level(worst, toxic)

    def _worst(self, inputs: np.ndarray, at: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
        worst = np.full(n_texts, -np.inf)
        for some in range(0, len(at), WINDOWS_AT_ONCE):
            part = at[some : some + WINDOWS_AT_ONCE]
            np.maximum.at(worst, text[some : some + WINDOWS_AT_ONCE], self.network.forward(inputs[part], part >= 0)[0])
        return np.where(np.isfinite(worst), worst, -10.0)  # texts without words

    def score(self, texts: pa.Array, known: dict[str, int], table: list[np.ndarray]) -> np.ndarray:
        """Probability that each text is toxic.  ``known`` and ``table`` remember words' inputs."""
        words, offsets = split_words(texts)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(known) > KNOWN_WORDS:
            known.clear()
            table.clear()
        if new := [w for w in distinct if w not in known]:
            known.update(zip(new, range(len(known), len(known) + len(new))))
            table[:] = [np.concatenate([*table, word_inputs(new, self.odds)])]
        of_word = table[0][[known[w] for w in distinct]] if distinct else np.zeros((0, INPUTS), np.float32)
        inputs = np.concatenate([of_word[coded.indices.to_numpy()], np.zeros((1, INPUTS), np.float32)])
        at, text = windows(offsets)
        return _sigmoid(self.level[0] + self.level[1] * self._worst(inputs, at, text, len(texts)))


def fit_level(worst: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic regression of the labels on the worst windows."""
    x, level = np.stack([np.ones(len(worst)), np.clip(worst, -10, 10)], axis=1), np.array([0.0, 1.0])
    for _ in range(25):
        p = _sigmoid(x @ level)
        slope = x.T @ (toxic - p) - 0.1 * (level - [0, 1])
        level = level + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
    return float(level[0]), float(max(level[1], 0.0))


def score_toxicity(documents: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``<id>, score`` for every row of ``documents``: the probability that it is toxic.

    ``labelled`` has columns ``text`` and ``toxic`` (0 or 1); at most ``TRAIN_DOCUMENTS`` different rows
    of it train the scorer, rows without a text or label do not.  NULL and empty texts get the score of a text
    without toxic words.  With labels of one kind only, or none, all scores are alike.
    """
    usable = labelled.where(F.col("text").isNotNull() & F.col("toxic").isin(0, 1)).select("text", "toxic")
    different = usable.select(F.xxhash64("text"), "toxic").distinct().count()
    share = min(1.0, TRAIN_DOCUMENTS / max(1, different))
    chosen = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) <= int(share * 1_000_003)).distinct()
    rows = chosen.orderBy(F.xxhash64("text"), "toxic").limit(TRAIN_DOCUMENTS).collect()
    scorer = Scorer([r["text"] for r in rows], np.array([r["toxic"] for r in rows], np.int64))
    texts = documents.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        table: list[np.ndarray] = []
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(scorer.score(part.column("text"), known, table), pa.float64())], ["doc", "score"])

    schema = T.StructType([texts.schema["doc"], T.StructField("score", T.DoubleType())])
    return texts.mapInArrow(run, schema).withColumnRenamed("doc", id_column)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity; a fifth of the documents, by hash of the id, never trains the scorer."""
    documents, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    known = labels.where(~held_out & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    asked = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(LABELLED_IDS))
    scores = score_toxicity(documents, stored(documents.select("doc_id", "text").join(asked, "doc_id"), "labelled-texts"))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
