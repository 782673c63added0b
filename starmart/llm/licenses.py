"""Licence notices within documents, by Dice coefficient over word bigrams.

Every stretch of a text, of any length, could be a notice.  A template is pruned where the text has too
few of its bigrams for any stretch to reach the threshold; the exact coefficient is computed for the
stretches that remain.  Notices of related licences differ in a word or two, so a stretch must also name
the same licence and version as the template.
"""

from __future__ import annotations

import bisect
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.llm.tables import read_table
from starmart.llm.words import number_words, slices, split_words

MIN_DICE = 0.8

# Whole texts of short licences.
AS_IS = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT '
    "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT "
    "HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT "
    "LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY "
    "THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF "
    "THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
REDISTRIBUTION = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
BSD = (
    f"{REDISTRIBUTION}: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)
NO_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission."
)
MIT = (
    'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the '
    '"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
    "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
    "following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
    'Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
    "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY "
    "CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE "
    "OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
    'copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH '
    "REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
    "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF "
    "CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)
# The GNU licences with the dates in their headings.
GNU = (
    ("GPL", "GNU General Public License", {"2.0": "June 1991", "3.0": "29 June 2007"}),
    ("LGPL", "GNU Lesser General Public License", {"2.1": "February 1999", "3.0": "29 June 2007"}),
    ("AGPL", "GNU Affero General Public License", {"3.0": "19 November 2007"}),
)
CREATIVE_COMMONS = ("BY", "BY-NC", "BY-SA", "BY-ND", "BY-NC-SA", "BY-NC-ND")
CREATIVE_COMMONS_REGIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}


def gnu_notices() -> Iterator[tuple[str, str]]:
    for name, title, versions in GNU:
        redistribute = f"you can redistribute it and/or modify it under the terms of the {title} as published by the Free Software Foundation"
        yield name, f"This work is licensed under the {title}"
        yield name, redistribute
        for version, date in versions.items():
            number = version.removesuffix(".0")
            yield f"{name}-{version}", f"This work is licensed under the {title}, version {number}"
            yield f"{name}-{version}", f"{title} Version {number}, {date} Copyright (C) Free Software Foundation, Inc."
            yield f"{name}-{version}-or-later", f"{redistribute}, either version {number} of the License, or (at your option) any later version"


def creative_commons_notices() -> Iterator[tuple[str, str]]:
    for short, (version, region) in itertools.product(CREATIVE_COMMONS, CREATIVE_COMMONS_REGIONS.items()):
        words = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives" if version == "4.0" else "NoDerivs"}
        title = "-".join(words[part] for part in short.split("-"))
        yield f"CC-{short}-{version}", f"Licensed under CC {short} {version}"
        yield f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {title} {version} {region} License"


# Licence identifiers and the wording of their notices.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", MIT),
    ("BSD", REDISTRIBUTION),
    ("BSD-2-Clause", f"{BSD} {AS_IS}"),
    ("BSD-3-Clause", f"{BSD} {NO_ENDORSEMENT} {AS_IS}"),
    ("ISC", ISC),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    *gnu_notices(),
    *creative_commons_notices(),
)
# Words that name a licence among its relatives; version numbers do, too.
NAMING = re.compile(r"endorse|gnu|general|public|lesser|library|affero|apache|mozilla|attribution.*|by-.*|noncommercial|sharealike|noderiv.*")
VERSION = re.compile(r"v?(\d+(?:\.\d+)+)")


def naming_words(words: list[str]) -> tuple[list[int], list[str]]:
    """Places and values of the words that tell related licences apart; version 2.0 equals version 2."""
    places, names = [], []
    for at, word in enumerate(words):
        version = VERSION.fullmatch(word)
        if version or (word.isdecimal() and at and words[at - 1] in ("version", "v")):
            word = (version[1] if version else word).removesuffix(".0")
        elif not NAMING.fullmatch(word):
            continue
        places.append(at)
        names.append(word)
    return places, names


class Templates:
    """Templates as sets of word bigrams, numbered over the words of all templates."""

    def __init__(self, templates: tuple[tuple[str, str], ...]) -> None:
        self.licenses = [name for name, _ in templates]
        texts = pa.array([text for _, text in templates], pa.string())
        words, offsets = split_words(texts)
        self.vocabulary = pa.array(sorted(set(words.to_pylist()) - {""}), pa.string())
        numbers = number_words(words, self.vocabulary)
        bounds = list(zip(offsets, offsets[1:]))
        self.bigrams = [set(bigrams_of(numbers[a:b]).tolist()) for a, b in bounds]
        self.names = [set(naming_words(words[a:b].to_pylist())[1]) for a, b in bounds]
        # A stretch has at least the bigrams it shares, so it must share this many to reach the threshold.
        self.least = np.array([next(c for c in range(1, len(b) + 1) if 2 * c / (c + len(b)) >= MIN_DICE) for b in self.bigrams])
        self.all_bigrams = np.array(sorted(set().union(*self.bigrams)))
        self.holds = np.array([[b in bigrams for b in self.all_bigrams.tolist()] for bigrams in self.bigrams])

    def scan(self, texts: pa.StringArray) -> Iterator[list[dict]]:
        """The licences found in each text."""
        words, offsets = split_words(texts)
        numbers = number_words(words, self.vocabulary)
        pairs = bigrams_of(numbers)
        which = np.minimum(np.searchsorted(self.all_bigrams, pairs), len(self.all_bigrams) - 1)
        shared = self.all_bigrams[which] == pairs
        for start, end in zip(offsets, offsets[1:]):
            inside = slice(start, max(start, end - 1))
            present = np.unique(which[inside][shared[inside]])
            likely = np.flatnonzero(self.holds[:, present].sum(axis=1) >= self.least) if len(present) >= self.least.min() else []
            yield self.find(numbers[start:end], words[start:end], likely) if len(likely) else []

    def find(self, numbers: np.ndarray, words: pa.StringArray, likely: np.ndarray) -> list[dict]:
        """The best stretch for each licence in one text: its coefficient and its first and last word."""
        # Words that no template has differ from each other, too.
        others = len(self.vocabulary) + words.dictionary_encode().indices.to_numpy()
        text = bigrams_of(np.where(numbers < len(self.vocabulary), numbers, others)).tolist()
        places, names = naming_words(words.to_pylist())
        found = []
        for template in likely:
            bigrams, wanted = self.bigrams[template], self.names[template]
            for dice, first, last in stretches(text, bigrams, [at for at, b in enumerate(text) if b in bigrams]):
                if wanted == set(names[bisect.bisect_left(places, first) : bisect.bisect_right(places, last)]):
                    found.append((-len(bigrams), -dice, first, last, self.licenses[template]))
        best: dict[str, dict] = {}
        taken: dict[int, str] = {}  # the licence that each bigram's place belongs to
        for _, equals in itertools.groupby(sorted(found), key=lambda f: f[:2]):
            free = [f for f in equals if all(taken.get(at, f[4]) == f[4] for at in range(f[2], f[3]))]
            for _, dice, first, last, name in free:
                best.setdefault(name, {"license": name, "dice": -dice, "first_word": first, "last_word": last})
                taken.update(dict.fromkeys(range(first, last), name))
        return [best[name] for name in sorted(best)]


def bigrams_of(numbers: np.ndarray) -> np.ndarray:
    return numbers[:-1].astype(np.int64) << 32 | numbers[1:]


def stretches(text: list[int], template: set[int], starts: list[int]) -> Iterator[tuple[float, int, int]]:
    """Coefficient, first and last word of the stretches of a text's bigrams that reach the threshold.

    Only stretches that start and end with a shared bigram are tried, as other ends lower the
    coefficient.  Where the first bigram comes again, a later start gives the same set of bigrams.
    """
    size = len(template)
    for start in starts:
        seen, shared = set(), 0
        for at in range(start, len(text)):
            bigram = text[at]
            if bigram in seen:
                if bigram == text[start]:
                    break
                continue
            seen.add(bigram)
            if bigram in template:
                shared += 1
                dice = 2 * shared / (len(seen) + size)
                if dice >= MIN_DICE:
                    yield dice, start, at + 1
            elif 2 * size / (2 * size + len(seen) - shared) < MIN_DICE:
                break  # too many other bigrams, even if the whole template followed


def find_licenses(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """``<id>, licenses`` for every row: an array of licence, Dice coefficient, first and last word.

    Texts are compared in lower case without punctuation around words.  Each licence is listed once, by
    its longest template that fits and there at the closest place, the first among equals.  Where notices
    of several licences overlap, the longer template counts, then the closer one; a notice equally close
    to several lists them all.  A notice of a licence or version without a template is not taken for a
    related one.  NULL and empty texts have no licences and an empty table gives an empty one; repeated
    rows, and rows without an id, are scanned one by one.
    """
    texts = documents.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    found = F.array().cast("array<struct<license:string,dice:double,first_word:int,last_word:int>>")
    schema = texts.select("doc", found.alias("licenses")).schema
    known, arrow_schema = Templates(templates), to_arrow_schema(schema)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = list(known.scan(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(found, arrow_schema.field("licenses").type)], ["doc", "licenses"])

    return texts.mapInArrow(scan, schema).withColumnRenamed("doc", id_column)


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence notices in every document."""
    return find_licenses(read_table(spark, source_dir, "documents"))
