"""Ranked search against a brute-force version."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from ledgerline.llm import lexical_search
from ledgerline.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k=10):
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    total = sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    result = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counts:
            m = 100 - 75 + (75 * c.total() * len(counts)) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holding[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 8 * m))
                for t in terms(text)
                if c[t]
            )
            scored.append((-score, doc_id))
        result += [(item_id, n, d, -s) for n, (s, d) in enumerate(sorted(x for x in scored if x[0])[:k], 1)]
    return result


def check(spark, docs, items):
    frame = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, item_id string")
    queries = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, score int")
    found = [tuple(r) for r in search_documents(frame.repartition(3), queries).collect()]
    assert sorted(found) == sorted(brute_force(docs, items))
    return found


def some_texts(rng, count, longest):
    words = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "naïve", "x1", "世界", "a b", "\x85"]
    chances = [1 / (i + 1) for i in range(len(words))]
    join = [" ", "-", "\n", "_", ". "]
    return ["".join(w + rng.choice(join) for w in rng.choices(words, chances, k=rng.randint(0, longest))) for _ in range(count)]


def test_equals_brute_force(spark):
    rng = random.Random(3)
    texts = some_texts(rng, 800, 60) + [None, "", " .,", "W0 w0 W0", "w5 " * 30_000] + ["w3 w40 w41"] * 300  # many ties
    items = list(enumerate(some_texts(rng, 25, 25) + [None, "", "unknown", "w3 w3 w41", "W40"]))
    assert len(check(spark, list(enumerate(texts)), items)) > 200


def test_items_in_several_slices(spark, monkeypatch):
    monkeypatch.setattr(lexical_search.item_slices, "__defaults__", (40,))
    rng = random.Random(4)
    check(spark, list(enumerate(some_texts(rng, 100, 30))), list(enumerate(some_texts(rng, 12, 25))))


def test_empty_tables(spark):
    assert check(spark, [], [(1, "a b")]) == []
    assert check(spark, [(1, "a b")], []) == []


def test_documents_without_a_number_come_last(spark):
    docs = spark.createDataFrame([(None, "a b"), (2**60 + 1, "a b"), (5, "a b"), (6, "c")], "doc_id long, text string")
    found = search_documents(docs, spark.createDataFrame([(1, "a")], "item_id long, text string")).orderBy("rank").collect()
    assert [r.doc_id for r in found] == [5, 2**60 + 1, None]
