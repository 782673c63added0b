"""Operators that compare texts with each other, against plain versions or held-out accuracy."""

import json
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import decontamination, language_model, suffix_array, tool_calls, toxicity


def test_suffix_array_sorts_all_suffixes():
    rng = random.Random(2)
    for _ in range(300):
        symbols = rng.choice([1, 2, 3, 26])
        s = [rng.randint(1, symbols) for _ in range(rng.randint(1, 60))]
        assert suffix_array.suffix_array(np.array(s)).tolist() == sorted(range(len(s)), key=lambda i: s[i:])


def _cut(texts):
    seen, kept = set(), []
    for text in texts:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(raw[i : i + 100])
        kept.append(bytes(b for b, g in zip(raw, gone) if not g))
    return kept


def test_repeated_passages_match_brute_force(documents):
    rng = random.Random(4)
    make = lambda n: "".join(rng.choices("abcdefg hé", k=n))
    passage = make(150)
    texts = [None, "", make(99), make(500), "a" * 700, "ab" * 300, "a" * 120]
    texts += [make(rng.randint(0, 90)) + passage[rng.randint(0, 40) :] + make(50) for _ in range(12)]
    texts += [texts[3], texts[3][:300] + "X" + texts[3][300:], texts[9], make(80) + make(30)]
    got = {r["doc_id"]: bytes(r["kept_bytes"]) for r in suffix_array.cut_repeats(documents(texts)).collect()}
    assert [got[i] for i in range(len(texts))] == _cut(texts)
    assert suffix_array.cut_repeats(documents(texts).where("false")).count() == 0


def test_passage_in_many_documents_is_split_among_tasks(documents, monkeypatch):
    rng = random.Random(14)
    make = lambda n: "".join(rng.choices("abcdefgh", k=n))
    passage, sort_suffixes = make(150), suffix_array._first_runs

    def bounded(shard):
        if shard["piece"].map(len).sum() > 20_000:
            raise ValueError("too much for one task")
        return sort_suffixes(shard)

    monkeypatch.setattr(suffix_array, "SHARD_BYTES", 10_000)
    monkeypatch.setattr(suffix_array, "_first_runs", bounded)
    texts = [make(80) + passage + make(80) for _ in range(300)] + [make(300)]
    texts += [texts[5][40:] + make(20), texts[300][:200], None]
    got = {r["doc_id"]: bytes(r["kept_bytes"]) for r in suffix_array.cut_repeats(documents(texts)).collect()}
    assert [got[i] for i in range(len(texts))] == _cut(texts)


def test_copies_of_one_passage_are_not_sorted(documents, monkeypatch):
    def refuse(shard):
        raise AssertionError("nothing differs, so there is nothing to sort")

    monkeypatch.setattr(suffix_array, "_first_runs", refuse)
    text = "".join(random.Random(11).choices("abcdefghij", k=400))
    got = {r["doc_id"]: bytes(r["kept_bytes"]) for r in suffix_array.cut_repeats(documents([text] * 3)).collect()}
    assert got == {0: text.encode(), 1: b"", 2: b""}


def _scores(texts, order=3):
    words = [(t or "").split() for t in texts]
    grams = lambda w: Counter(tuple(w[i : i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1))
    everyone, total = sum(map(grams, words), Counter()), sum(map(len, words))
    for w in words:
        own, score = grams(w), 0.0
        count = lambda g: everyone[g] - own[g]
        for i in range(len(w)):
            for n in range(min(order, i + 1), 0, -1):
                g = tuple(w[i - n + 1 : i + 1])
                if n == 1:
                    score += math.log(max(count(g), 0.5) / max(total - len(w), 1))
                elif count(g):
                    score += math.log(count(g) / count(g[:-1]))
                    break
                else:
                    score += math.log(0.4)
        yield score


def test_language_model_scores_match_plain_counts(documents, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 2_000)  # several blocks even for this table
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["the", "of", "cat", "dog", "é", "x"], k=rng.randint(0, 60))) for _ in range(80)] + [None, "", " \n", "lonely", "the the"]
    rows = {r["doc_id"]: r for r in language_model.score_documents(documents(texts)).collect()}
    for i, want in enumerate(_scores(texts)):
        assert math.isclose(rows[i]["log_score"], want, abs_tol=1e-6), texts[i]
    assert rows[80]["mean_log_score"] is None and len(rows) == len(texts)
    assert language_model.score_documents(documents(["x"]).where("false")).count() == 0


def test_longest_ngrams_are_counted_by_themselves(documents, monkeypatch):
    tables, store = [], language_model.stored
    monkeypatch.setattr(language_model, "stored", lambda *args: tables.append(store(*args)) or tables[-1])
    language_model.score_documents(documents(["the cat is a cat", "the cat is here"]))
    assert sorted(sorted({r["n"] for r in t.collect()}) for t in tables) == [[1, 2], [3]]


def test_latent_space_is_fitted_on_every_passage(spark):
    items = decontamination.Items([1], ["red green blue yellow"])

    def size(n):
        texts = spark.range(n).select(F.concat(F.element_at(F.split(F.lit("red green blue yellow"), " "), (F.col("id") % 4 + 1).cast("int")), F.lit(" x"), "id").alias("text"))
        return np.linalg.norm(decontamination.latent_space(texts, items, np.ones(4)))

    # Coordinates are divided by singular values, whose squares grow with the passages.
    assert size(8_000) / size(16_000) == pytest.approx(math.sqrt(2), rel=0.01)


def test_benchmark_leaks_copies_and_rewordings(spark, documents):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(4000)]
    make = lambda n: " ".join(rng.choices(words, k=n))
    items = [make(40) for _ in range(30)]
    reworded = items[1].split()
    reworded[3:30:6] = ["new"] * len(reworded[3:30:6])
    texts = [make(200) + " " + items[0].upper() + ". " + make(100), make(50) + " " + " ".join(reworded), make(300), None, "", items[2], make(5)]
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(documents(texts), benchmark).collect()}
    assert found == {(0, 0), (1, 1), (5, 2)}
    kept = decontamination.drop_leaks(documents(texts), benchmark)
    assert {r["doc_id"] for r in kept.collect()} == {2, 3, 4, 6} and kept.columns == documents(texts).columns


def test_benchmark_item_copied_into_a_third_of_the_documents(spark, documents):
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(3000)]
    make = lambda n: " ".join(rng.choices(words, k=n))
    items = [make(12)] + [make(40) for _ in range(100)]
    texts = [make(60) + (" " + items[0] if i % 3 == 0 else "") + " " + make(60) for i in range(600)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(documents(texts), benchmark).collect()}
    assert found == {(i, 0) for i in range(0, 600, 3)}


def test_benchmark_items_in_other_scripts(spark, documents):
    items = ["Какая река самая длинная в Европе? Самая длинная река Европы это Волга", "Ποιο είναι το ψηλότερο βουνό της Ελλάδας; Ο Όλυμπος", "___ --- !"]
    texts = ["Введение. " + items[0] + ". Конец", "Απάντηση: " + items[1], "Просто другой текст о погоде", "___ --- !"]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(documents(texts), benchmark).collect()} == {(0, 0), (1, 1)}


def test_benchmark_items_in_scripts_without_spaces(spark, documents):
    # Made-up exam questions with their answers, and other text of the same script around them.
    items = ["中国最长的河流是哪一条？中国最长的河流是长江。", "日本で一番高い山は何ですか。日本で一番高い山は富士山です。", "แม่น้ำที่ยาวที่สุดในประเทศไทยคือแม่น้ำอะไร คำตอบคือแม่น้ำชี"]
    around = ["今天的天气非常好，我们决定去公园散步，然后在附近的小店里喝茶聊天。", "昨日は友達と一緒に映画を見てから、駅の近くで晩ご飯を食べました。", "เมื่อวานนี้เราไปตลาดเพื่อซื้อผักและผลไม้สำหรับทำอาหารเย็น"]
    texts = [a * 4 + item + a * 3 for a, item in zip(around, items)] + [a * 5 for a in around] + ["Intro. " + items[0], None]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(documents(texts), benchmark).collect()}
    assert found == {(0, 0), (1, 1), (2, 2), (6, 0)}


def test_recall_of_reworded_benchmark_items(spark, documents):
    rng = random.Random(14)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(4000)]
    make = lambda n: rng.choices(words, k=n)
    items = [make(40) for _ in range(60)]
    texts = []
    for i, item in enumerate(items):  # a tenth, a fifth or three tenths of the words replaced, the answer kept
        changed = list(item)
        for at in rng.sample(range(32), 4 * (1 + i % 3)):
            changed[at] = rng.choice(words)
        texts.append(" ".join(make(90) + changed + make(70)))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    clean = [" ".join(make(200)) for _ in range(60)]
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(documents(texts + clean), benchmark).collect()}
    assert all(doc == item for doc, item in found) and len(found) >= 0.95 * len(items)
    empty = documents(texts).where("false")
    assert decontamination.find_leaks(empty, benchmark).count() == 0 == decontamination.find_leaks(documents(clean), benchmark.where("false")).count()


def test_toxicity_on_texts_the_scorer_has_not_seen(spark):
    # Made-up stems stand for insults; endings vary, so that new forms appear among the held-out texts.
    rng = random.Random(9)
    plain = ["".join(rng.choices("aeioulnrst", k=5)) for _ in range(300)]
    rows = []
    for i in range(900):
        words, toxic = rng.choices(plain, k=rng.randint(5, 150)), int(rng.random() < 0.3)
        for _ in range(2 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["zorbak", "quvex"]) + "".join(rng.choices("aeiou", k=2)))
        rows.append((i, " ".join(words), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(table.where("doc_id >= 700"), table.where("doc_id < 700")).collect()}
    right = sum((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows[700:])
    assert right >= 0.95 * len(scores)
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "x")], "doc_id long, text string")
    assert all(0 <= r["score"] < 0.5 for r in toxicity.score_toxicity(odd, table.where("toxic = 0")).collect())


def test_toxicity_learns_from_each_labelled_text_once(spark, monkeypatch):
    learnt = []

    class Recorded(toxicity.Scorer):
        def __init__(self, texts, toxic):
            learnt.append(sorted(texts))
            super().__init__(texts, toxic)

    monkeypatch.setattr(toxicity, "Scorer", Recorded)
    monkeypatch.setattr(toxicity, "TRAIN_DOCUMENTS", 120)
    table = spark.createDataFrame([(i, f"text {max(0, i - 200)}", 0) for i in range(301)], "doc_id long, text string, toxic int")
    toxicity.score_toxicity(table, table)
    assert learnt.pop() == sorted(f"text {i}" for i in range(101))
    monkeypatch.setattr(toxicity, "TRAIN_DOCUMENTS", 50)
    toxicity.score_toxicity(table, table)
    assert 25 <= len(learnt[0]) <= 50


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up calls: a chain, a circle, an unknown tool, bad arguments, and identifiers used again.
    calls = [
        (1, "a", "find", '{"n": 1, "q": "x"}', None), (1, "b", "find", '{"q": 5}', "a"), (1, "c", "find", '{"q":"z","y":{"b":1,"a":2}}', "b"),
        (2, "d", "find", "{", "e"), (2, "e", "none", "{}", "d"), (3, None, "find", "{}", None), (4, "a", "find", '{"q": "later"}', None), (5, "f", None, None, "gone"),
        (4, "b", "find", '{"q": "own"}', "c"), (None, "a", "find", '{"q": "x"}', None), (None, "b", "find", '{"q": "x"}', "a"),
        (6, "a", "find", '{"q": "one"}', None), (6, "a", "find", '{"q": "two"}', None), (6, "a", "find", '{"q": "two"}', None), (6, "b", "find", '{"q": "x"}', "a"),
        (1, None, "find", '{"q": "last"}', "b"), (2, None, "find", '{"q": "stuck"}', "d"), (3, None, "find", '{"q": "lost"}', "gone"),
    ]
    made = spark.createDataFrame(calls, "conv_id long, call_id string, name string, arguments string, after string")
    answers = [(1, "a", "ok"), (1, "b", None), (1, "c", "fine"), (1, None, "x"), (4, "a", "other"), (None, "a", "none"), (6, "a", "six"), (6, "b", "y"), (6, "b", "z")]
    results = spark.createDataFrame(answers, "conv_id long, call_id string, content string")
    schemas = spark.createDataFrame([("find", "q", "string", True), ("find", "n", "integer", False)], "name string, parameter string, type string, required boolean")
    rows = tool_calls.link_tool_calls(made, results, schemas).collect()
    got = {(r["conv_id"], r["call_id"]): r for r in rows if r["call_id"]}
    unnamed = {(r["conv_id"], json.loads(r["json"])["arguments"].get("q")): (r["step"], r["errors"]) for r in rows if not r["call_id"]}
    assert unnamed == {
        (1, "last"): (2, ["no id", "no result"]), (2, "stuck"): (None, ["circular order", "no id", "no result"]),
        (3, "lost"): (0, ["no id", "no result"]), (3, None): (0, ["no id", "no result", "missing: q"]),
    }
    assert {k: r["step"] for k, r in got.items()} == {
        (1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (2, "d"): None, (2, "e"): None, (4, "a"): 0, (4, "b"): 0, (5, "f"): 0, (None, "a"): 0, (None, "b"): 1, (6, "a"): 0, (6, "b"): 1,
    }
    first = got[1, "a"]
    assert first["errors"] == [] and first["json"] == '{"arguments":{"n":1,"q":"x"},"id":"a","name":"find","result":"ok"}'
    assert got[1, "b"]["errors"] == ["not string: q"] and got[1, "c"]["errors"] == ["unknown: y"]
    assert '"y":{"a":2,"b":1}' in got[1, "c"]["json"]
    assert "circular order" in got[2, "d"]["errors"] and "unreadable arguments" in got[2, "d"]["errors"] and "unknown tool" in got[2, "e"]["errors"]
    assert '"later"' in got[4, "a"]["json"] and '"result":"other"' in got[4, "a"]["json"] and got[4, "b"]["errors"] == ["no result"]
    assert '"result":"none"' in got[None, "a"]["json"]
    shared = [r for r in rows if (r["conv_id"], r["call_id"]) == (6, "a")]
    assert sorted(r["json"][19:22] for r in shared) == ["one", "two"] and all(r["errors"] == ["id of several calls"] for r in shared)
    assert got[6, "b"]["errors"] == ["several results"] and len(rows) == 17
    assert tool_calls.link_tool_calls(made.where("false"), results, schemas).count() == 0
    assert all("unknown tool" in r["errors"] for r in tool_calls.link_tool_calls(made, results, schemas.where("false")).collect())


def test_pipeline_on_small_tables(spark, sf_small):
    out = corpus_pipeline.run(spark, sf_small)
    total = spark.read.parquet(f"{sf_small}/documents.parquet").count()
    assert 0.5 * total < out.count() < total and "token_ids" in out.columns
