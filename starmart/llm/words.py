"""Words of many texts at once, in Arrow arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTES_AT_ONCE = 2_000_000
PUNCTUATION = ".,;:!?\"'()[]{}<>|*#$%&-_/\\"


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Lower-case words without punctuation around them, and where each text's words start."""
    words = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    offsets = words.offsets.to_numpy()
    return pc.utf8_trim(words.flatten(), characters=PUNCTUATION), offsets - offsets[0]


def number_words(words: pa.StringArray, vocabulary: pa.StringArray) -> np.ndarray:
    """Each word's place in ``vocabulary``, and its length for other words."""
    return pc.fill_null(pc.index_in(words, value_set=vocabulary), len(vocabulary)).to_numpy()


def slices(batch: pa.RecordBatch, most: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``most`` bytes in its ``text`` column each, and at least one row."""
    until, at = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()), 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(until, (until[at - 1] if at else 0) + most, "right")))
        yield batch.slice(at, end - at)
        at = end
