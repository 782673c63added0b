"""Operators that read each text by itself, against plain versions of what they compute."""

import hashlib
import os
import random
import re
from collections import Counter

import pyarrow as pa
import tiktoken
import xxhash

from starmart.llm import byte_pairs, licenses, quality_rules, simhash, url_rules
from tests.conftest import duck

# Made-up texts: none, blank, one word, repeats, symbols, other scripts, and a very long one.
ODD = [None, "", " \n\t ", "word", "a b", "a b c a b c", "a\na\n\nb\na", "#$% x | <y>", "é漢字 x　y z", "THE Cat the cat", "ab " * 30_000]


def _random_texts(n, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choices("ab Cé \n\t#.'1漢 \x1c", k=rng.randint(0, 200))) for _ in range(n)]


def _measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_measures_and_verdicts(documents):
    texts = ODD + _random_texts(60) + [" ".join(map(str, range(60)))]
    got = {r["doc_id"]: r for r in quality_rules.judge_documents(documents(texts)).collect()}
    for i, text in enumerate(texts):
        want = _measures(text)
        assert tuple(got[i][m] for m in quality_rules.MEASURES) == want, repr(text)[:80]
        assert got[i]["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert got[i]["kept"] == (not got[i]["base_failed"])
    kept = quality_rules.keep_good_documents(documents(texts))
    assert kept.columns == documents(texts).columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in got if got[i]["kept"]}


def test_junk_host_takes_its_documents_along(spark):
    good = " ".join(map(str, range(80)))
    rows = [(i, "short", "junk") for i in range(500)] + [(1000, good, "junk"), (1001, good, None)]
    rows += [(2000 + i, good, f"host{i % 20}") for i in range(400)]
    got = {r["doc_id"]: r["kept"] for r in quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not got[1000] and got[1001] and all(got[2000 + i] for i in range(400))


def test_empty_tables(documents):
    none = documents(["x"]).where("false")
    ranks = open(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE), "rb").read()
    assert quality_rules.judge_documents(none).count() == 0
    assert simhash.near_duplicate_groups(none).count() == 0
    assert licenses.find_licenses(none).count() == 0
    assert byte_pairs.encode(none, ranks).count() == 0


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(documents):
    rng = random.Random(3)
    base = [" ".join(rng.choices("abcdefghij", k=120)) for _ in range(25)]
    near = [t[:-1] + rng.choice("xyz") for t in base for _ in range(4)]
    texts = [t for t in ODD if len(t or "") < 1000] + base + near + base
    prints, parent = [_fingerprint(t) for t in texts], list(range(len(texts)))
    root = lambda i: i if parent[i] == i else root(parent[i])
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    got = {r["doc_id"]: (r["fp"] % 2**64, r["component_id"]) for r in simhash.near_duplicate_groups(documents(texts)).collect()}
    assert got == {i: (prints[i], root(i)) for i in range(len(texts))}
    kept = {r["doc_id"] for r in simhash.keep_one_per_group(documents(texts)).collect()}
    assert kept == {root(i) for i in range(len(texts))}


def test_no_text_is_lost_with_the_id_of_a_copy(spark):
    # Made-up rows that share ids, or have none.
    x, y, z = ("one two three four", "five six seven eight nine", "ten eleven twelve")
    rows = [(3, x), (5, x), (5, y), (7, z), (7, z), (None, x), (None, "only here"), (None, "only here")]
    table = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, id int")
    kept = simhash.keep_one_per_group(table)
    assert kept.columns == ["doc_id", "text", "id"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(3, x, 1), (5, y, 1), (7, z, 1), (None, "only here", 1)], key=str)


def test_byte_pairs_match_the_reference_tokenizer_and_decode(spark, documents):
    ranks = byte_pairs.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))
    known = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.vocabulary(ranks).ranks, special_tokens={})
    texts = ODD + _random_texts(300, seed=5) + ["<|endoftext|> it's  fine", "a" * 3000]
    encoded = byte_pairs.encode(documents(texts), ranks)
    assert encoded.columns == ["doc_id", "source", "key", "score", "token_ids"]
    for row in byte_pairs.decode(encoded, ranks).collect():
        text = texts[row["doc_id"]] or ""
        assert row["token_ids"] == known.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_licenses_are_found_and_nothing_else(documents):
    # Made-up texts around real notice wording.
    texts = ["foo bar\nReleased under the MIT License.\nbaz", "LICENSED under the apache license, version 2.0!", "the license of the version under", None, "", "a license"]
    got = {r["doc_id"]: [x["license"] for x in r["licenses"]] for r in licenses.find_licenses(documents(texts)).collect()}
    assert got == {0: ["MIT"], 1: ["Apache-2.0"], 2: [], 3: [], 4: [], 5: []}


def test_shorter_and_longer_license_notices(documents):
    # Made-up texts around real notice wording: cut short, with words put in, and torn apart by other words.
    texts = [
        "Licensed under the GNU General Public License, version 3", "foo under the MIT License bar",
        "This work is hereby licensed under the GNU General Public License, version 3",
        "Licensed under the one two three four five six Apache License, Version 2.0", "licensed under the " * 500 + "MIT License",
    ]
    got = {r["doc_id"]: {x["license"]: (round(x["dice"], 3), x["first_word"], x["last_word"]) for x in r["licenses"]} for r in licenses.find_licenses(documents(texts)).collect()}
    assert got[0]["GPL-3.0"] == (0.842, 0, 8) and got[1] == {"MIT": (0.857, 1, 4)}
    assert got[2]["GPL-3.0"] == (0.87, 0, 12) and got[3] == {} and got[4] == {"MIT": (1.0, 1497, 1501)}


def test_license_versions_are_told_apart(documents):
    # Made-up texts around real notice wording.
    notice = "This work is licensed under the GNU General Public License, version "
    texts = [notice + "3", notice + "2", notice + "3. Some words between. " + notice + "2", notice, notice + "2 " + "Released under the MIT License"]
    got = {r["doc_id"]: [x["license"] for x in r["licenses"]] for r in licenses.find_licenses(documents(texts)).collect()}
    assert got == {0: ["GPL-3.0"], 1: ["GPL-2.0"], 2: ["GPL-2.0", "GPL-3.0"], 3: ["GPL"], 4: ["GPL-2.0", "MIT"]}


def test_related_licenses_are_not_taken_for_each_other(documents):
    # Made-up texts around real notice wording; the last four name licences or versions without a template.
    work = "Some text. This work is licensed under "
    wanted = {
        work + "the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
        work + "the GNU Affero General Public License, version 3.": ["AGPL-3.0"],
        work + "a Creative Commons Attribution-NonCommercial 4.0 International License.": ["CC-BY-NC-4.0"],
        work + "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.": ["CC-BY-NC-ND-4.0"],
        work + "a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        work + "a Creative Commons Attribution 3.0 Unported License.": ["CC-BY-3.0"],
        "Licensed under the Apache License, Version 1.1": ["Apache-1.1"],
        "Licensed under CC BY-NC-SA 4.0 and more": ["CC-BY-NC-SA-4.0"],
        f"Copyright 2020 A. Nobody\n{licenses.BSD}\n{licenses.AS_IS}": ["BSD-2-Clause"],
        f"{licenses.BSD}\n{licenses.NO_ENDORSEMENT}\n{licenses.AS_IS}": ["BSD-3-Clause"],
        f"MIT License. Copyright 2020 A. Nobody\n{licenses.MIT}": ["MIT"],
        "Licensed under the Apache License, Version 3.7": [],
        "Licensed under CC BY 1.0": [],
        work + "the GNU Free Documentation License, version 3": [],
        work + "a Creative Commons Attribution-NonCommercial-Sampling 4.0 International License.": [],
    }
    rows = licenses.find_licenses(documents(list(wanted))).orderBy("doc_id").collect()
    assert {text: [x["license"] for x in r["licenses"]] for text, r in zip(wanted, rows)} == wanted


def test_license_coefficient_equals_that_of_the_best_of_all_stretches():
    template = "licensed under the apache license version 2.0"
    known, rng = licenses.Templates((("A", template),)), random.Random(4)
    pairs = lambda words: set(zip(words, words[1:]))
    naming = lambda words: {w for w in words if w in ("apache", "2.0", "1.1")}
    found = 0
    for _ in range(300):
        words = template.split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(["the", "under", "foo", "1.1", "2.0", "version"])
            words.insert(rng.randrange(len(words)), rng.choice(["licensed", "under", "the", "bar"]))
        every = [words[a:b] for a in range(len(words)) for b in range(a + 2, len(words) + 1)]
        named = [pairs(s) for s in every if naming(s) == {"apache", "2.0"}]
        best = max((2 * len(s & pairs(template.split())) / (len(s) + 6) for s in named), default=0)
        got = [x["dice"] for x in next(known.scan(pa.array([" ".join(words)])))]
        assert got == ([best] if best >= licenses.MIN_DICE else []), words
        found += len(got)
    assert 30 < found < 270


def test_url_rules(spark, sf_small):
    urls = [
        (1, "https://a.EXAMPLE.net/en/x?q=1", "example.net/en/", "allow"), (2, "http://example.net/de/", "net/", "block"),
        (3, "http://badexample.com/de/", None, "allow"), (4, "http://x.example.com/de/?a", "example.com/de/", "block"),
        (5, None, None, "allow"), (6, "no address", None, "allow"), (7, "http://net", None, "allow"), (None, "ftp://q.net/", "net/", "block"),
    ]
    pages = spark.createDataFrame([(i, u, "other") for i, u, _, _ in urls], "page_id long, url string, rule string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, url_rules.rule_table(spark, url_rules.RULES)).collect()}
    assert got == {i: (r, v) for i, _, r, v in urls}
    assert url_rules.judge_urls(pages, url_rules.rule_table(spark, url_rules.RULES).where("false")).where("verdict = 'block'").count() == 0
    rows = Counter(map(tuple, url_rules.page_verdicts(spark, sf_small).collect()))
    assert rows == Counter(duck(sf_small).execute(url_rules.PAGE_VERDICTS_SQL).fetchall())


def test_token_digests(spark, sf_small):
    row = byte_pairs.token_digests(spark, sf_small).orderBy("doc_id").first()
    text = spark.read.parquet(f"{sf_small}/documents.parquet").where(f"doc_id = {row['doc_id']}").first()["text"]
    assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
