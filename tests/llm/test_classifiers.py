"""Language and toxicity models: held-out accuracy, and odd rows."""

from __future__ import annotations

from ledgerline.llm.language_codes import codewords, document_languages, fit_languages, identify
from ledgerline.llm.toxicity import document_toxicity, fit_toxicity, score_toxicity

ODD = [(1, None, None), (2, "", None), (3, "123 #!", "en"), (4, "word " * 30_000, "en"), (4, "word " * 30_000, "en")]


def test_languages_held_out(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = document_languages(spark, f"{data_dir}/sf0.01")
    assert found.count() == docs.count()
    held_out = found.where("held_out").join(docs, "doc_id")
    assert held_out.where("lang_pred = lang").count() > 0.95 * held_out.count()


def test_languages_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, lang string").selectExpr("*", "'clash' AS score_", "1 AS lang_id")
    found = [(r.doc_id, r.lang_pred) for r in identify(docs, fit_languages(docs)).collect()]
    assert sorted(found) == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en")]
    assert {r.lang_pred for r in identify(docs, fit_languages(docs.limit(0))).collect()} == {"und"}


def test_codewords_lie_apart():
    for n in (2, 4, 5, 12, 40):
        code = codewords(n)
        assert min((code[i] != code[j]).sum() for i in range(n) for j in range(i)) >= (1 if n == 2 else 2)


def test_toxicity_held_out(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scored = document_toxicity(spark, folder).where("held_out")
    judged = scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    caught = [r.predicted for r in judged if r.toxic == 1]
    accused = [r.predicted for r in judged if r.toxic == 0]
    assert sum(caught) > 0.9 * len(caught) and sum(accused) < 0.05 * len(accused)


def test_toxicity_of_odd_rows(spark):
    rows = [(i, f"mild{i} words" if i % 2 else f"vile{i} nasty words", i % 2 ^ 1) for i in range(40)]
    labelled = spark.createDataFrame([*rows, (41, None, 1), (42, "", 0), (43, "x", None)], "doc_id long, text string, toxic int")
    docs = spark.createDataFrame([*ODD, (5, "so nasty", "en")], "doc_id long, text string, lang string")
    found = sorted((r.doc_id, r.predicted) for r in score_toxicity(docs, fit_toxicity(labelled, labelled)).collect())
    assert found == [(1, 0), (2, 0), (3, 0), (4, 0), (4, 0), (5, 1)]
    unfitted = score_toxicity(docs, fit_toxicity(labelled, labelled.where("toxic = 0"))).collect()
    assert all(r.score == 0 for r in unfitted)
