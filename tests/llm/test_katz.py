"""Counts and base scores against plain Python; probabilities sum to one; held-out texts beat the word model."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.katz import document_scores, fit_katz, score_katz


def test_probabilities_sum_to_one_after_every_word(spark):
    rng = random.Random(8)
    words = ["a"] * 12 + ["b"] * 6 + ["c", "d", "e", "f", "g"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 12))) for _ in range(60)] + ["x y"] * 9
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = fit_katz(docs)
    lower = {r.word: r.probability for r in model.words.collect()}
    assert sum(lower.values()) + model.unknown == pytest.approx(1)
    seen: dict[int, dict[int, float]] = {}
    for r in model.pairs.collect():
        seen.setdefault(r.previous, {})[r.word] = r.probability
    for context in model.contexts.collect():
        after = seen[context.previous]
        rest = model.unknown + sum(p for w, p in lower.items() if w not in after)
        assert sum(after.values()) + context.backoff * rest == pytest.approx(1)
        assert context.backoff > 0


def test_base_scores_equal_plain_python(spark):
    texts = ["A b a", "b  B\tc", None, "", "É é", "new words", "a " * 20_000, "b  B\tc"]
    rows = [(i if i < 7 else 1, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    train = docs.where("doc_id <> 5")
    lowered = {i: (t or "").replace("A", "a").replace("B", "b").split() + ["</s>"] for i, t, _ in rows}
    counts = Counter(w for i, t, _ in rows if i != 5 for w in lowered[i])
    total, size = sum(counts.values()), len(counts)
    found = score_katz(docs, fit_katz(train)).collect()
    assert len(found) == len(rows)
    for r in found:
        tokens = lowered[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (size + 1))) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    nothing = score_katz(docs, fit_katz(docs.limit(0))).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 for r in nothing)
    assert score_katz(docs.limit(0), fit_katz(train)).count() == 0


def test_held_out_texts_are_likelier_than_by_words_alone(spark, data_dir):
    sums = document_scores(spark, f"{data_dir}/sf0.01").where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > sums[1]
