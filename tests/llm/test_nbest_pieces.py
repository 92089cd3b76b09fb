"""Segmentations against all paths of small lattices, and exact round trips."""

from __future__ import annotations

import os
import random
import unicodedata

import pytest

from ledgerline.llm.nbest_pieces import SPACE, PieceLattice, decode_pieces, document_segmentations, segment_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def lattice():
    with open(MODEL, "rb") as file:
        return PieceLattice(file.read(), best=5)


def all_scores(lattice, text):
    if not text:
        return [0.0]
    scores = []
    for stop in range(1, len(text) + 1):
        found = lattice.pieces.get(text[:stop]) or (lattice.unknown(text[0]) if stop == 1 else None)
        if found:
            scores += [found[0] + rest for rest in all_scores(lattice, text[stop:])]
    return scores


def test_best_scores_equal_all_paths(lattice):
    rng = random.Random(2)
    texts = ["".join(rng.choice(["the", "a", "in", " ", "é", "\U0001f9ff", "s"]) for _ in range(rng.randint(0, 6))) for _ in range(80)]
    for text in texts:
        normal = SPACE + text.replace(" ", SPACE) if text else ""
        expected = sorted(all_scores(lattice, normal), reverse=True)[:5]
        found = lattice.segment(text)
        assert [score for score, _ in found] == pytest.approx(expected), text
        assert len({ids for _, ids in found}) == len(found)


def test_round_trip_of_odd_texts(spark):
    texts = [None, "", " ", "  two  spaces ", "tab\tand\nline", "世界 \U0001f9ff!", "a" * 5000, "x y " * 3000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(1, "", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    decoded = decode_pieces(segment_texts(docs, MODEL, best=3), MODEL).collect()
    assert sorted(segment_texts(docs, MODEL, best=3, decode=True).collect()) == sorted(decoded)
    assert {r.doc_id for r in decoded} == set(range(len(texts)))
    assert all(r.decoded == (texts[r.doc_id] or "") for r in decoded)
    assert sum(r.rank == 1 for r in decoded) == len(rows)
    assert segment_texts(docs.limit(0), MODEL).count() == 0


def test_all_documents_decode_to_themselves(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = document_segmentations(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert found.where("octet_length(ids) <> 4 * n_pieces").isEmpty()
    texts = {r.doc_id: unicodedata.normalize("NFKC", r.text or "") for r in docs.collect()}
    best = found.where("rank = 1").collect()
    assert {r.doc_id: unicodedata.normalize("NFKC", r.decoded) for r in best} == texts
