"""Packed sequences give back every document's ids, and hold little padding."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from ledgerline.llm.packing import pack_documents, plan_patterns

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_id_is_packed_once(spark):
    rng = random.Random(6)
    words = ["the", "Naïve!", "x1", "don't", "<|endoftext|>", "\n", "\t", "世界", "stop.", "  "]
    texts = [None, "", " ", "word " * 9000] + [" ".join(rng.choices(words, k=rng.randint(0, 900))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    rows = pack_documents(docs.union(docs.where("doc_id = 5")), VOCABULARY).collect()
    tokenizer, pieces, sequences = Tokenizer.from_file(VOCABULARY), defaultdict(set), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].add((r.start, r.length, r.ids_crc32, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for start, length, crc, total in sorted(pieces[i]):
            assert (start, crc, total) == (at, zlib.crc32(ids[at : at + length].tobytes()), len(ids))
            at += length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 4096
    assert sum(r.length for r in rows) > 0.9 * 4096 * len(sequences)
    assert pack_documents(docs.limit(0), VOCABULARY).count() == 0


def test_plan_holds_exactly_the_demand():
    rng = np.random.default_rng(1)
    for _ in range(20):
        demand = rng.integers(0, 200, 64) * (rng.random(64) < 0.5)
        plan = plan_patterns(demand)
        assert (sum((times * pattern for pattern, times in plan), np.zeros(64, int)) == demand).all()
        assert all((pattern * np.arange(1, 65)).sum() <= 64 for pattern, _ in plan)
        # Pieces of over half a sequence cannot share one, so only short pieces are sure to fill sequences.
        short = np.where(np.arange(1, 65) <= 20, demand, 0)
        assert sum(times for _, times in plan_patterns(short)) <= 1.02 * (short * np.arange(1, 65)).sum() / 64 + 20
