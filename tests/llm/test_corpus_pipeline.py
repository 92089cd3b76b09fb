"""The whole pipeline on a small table with odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_clean_documents_once(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    docs = docs.union(docs.limit(3))
    columns, left = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir).cache()
        assert docs.columns == columns
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and left[-1] > left[0] / 2
    assert docs.select("doc_id").distinct().count() == docs.count()
    pieces = corpus_pipeline.packing(spark, docs, data_dir)
    assert pieces.select("doc_id").distinct().count() == docs.count()
    empty = docs.limit(0)
    assert all(stage(spark, empty, data_dir).count() == 0 for _, stage in corpus_pipeline.STAGES)


def test_documents_without_a_number_stay(spark):
    texts = [" ".join(f"text{i}word{j}" for j in range(60)) for i in range(3)]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (7, texts[1]), (8, texts[2]), (None, "too short")]
    docs = spark.createDataFrame([(i, t, "en", "shop", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for stage in (corpus_pipeline.quality, corpus_pipeline.exact_dedup, corpus_pipeline.near_dedup):
        docs = stage(spark, docs, "").cache()
    assert sorted(r.text for r in docs.collect()) == texts


def test_boilerplate_lines_are_removed(spark):
    own = [[" ".join(f"own{i}line{k}word{j}" for j in range(30)) for k in range(2)] for i in range(30)]
    rows = [(i, f"Home | Shop\n{a}\n\nAll  about us\n{b}", "en", None if i % 2 else "shop", 0) for i, (a, b) in enumerate(own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.quality(spark, docs, "").collect()}
    assert found == {i: (f"{a}\n\n{b}", len(a) + len(b) + 2) for i, (a, b) in enumerate(own)}
