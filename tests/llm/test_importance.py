"""Importance draws against a plain statement of the same rules."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from tidewater.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text):
    words = WORD.findall((text or "").encode().lower().decode())
    return len(words), [*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))]


def test_draw_equals_a_plain_computation(spark, docs):
    target = spark.createDataFrame([("w1a w2b w3c the quick brown fox",), (None,), ("",), ("W1A w5 don't",)], "text string")
    rows = docs.select("doc_id", "text").collect()
    given = [(r["doc_id"], *runs(r["text"])) for r in rows]
    wanted = Counter(crc32(x.encode()) % 500 for r in target.collect() for x in runs(r["text"])[1])
    source = Counter(crc32(x.encode()) % 500 for _, _, own in given for x in own)
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (source.total() + 500) / ((source[b] + 1) * (wanted.total() + 500))))
    expected = []
    for doc_id, n, own in given:
        weight = sum(gain(crc32(x.encode()) % 500) for x in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        expected.append((doc_id, n, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    found = importance.importance_draw(docs, target, percent=40, buckets=500).collect()
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:5]) for r in found)
    order = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    drawn = sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == [*range(1, 40 * len(order) // 100 + 1)]
    assert [(r["doc_id"], r["score"]) for r in drawn] == [(r[0], r[4]) for r in order[: len(drawn)]]
    texts = importance.drawn_documents(docs, spark.createDataFrame(found))
    assert {r["doc_id"] for r in texts.collect()} == {r["doc_id"] for r in drawn if r["doc_id"] is not None}


def test_long_texts_are_split_whole(monkeypatch):
    text = " ".join(f"word{n % 97}" for n in range(3000)) + "x" * 5000 + " end"
    whole = importance.word_runs(text, 10_000)
    monkeypatch.setattr(importance, "SPAN", 1000)
    assert importance.word_runs(text, 10_000)[0] == whole[0] == 3001
    assert Counter(importance.word_runs(text, 10_000)[1].tolist()) == Counter(whole[1].tolist())


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert importance.importance_draw(none, docs).count() == 0
    assert importance.importance_draw(docs, none).count() == docs.count()
