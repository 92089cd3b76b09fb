"""Token counts against the tokenizers library."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

from ledgerline.llm.merge_counts import count_tokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_the_library(spark):
    rng = random.Random(7)
    texts = [None, "", " ", "a\n\n b\t\tc ", "x <|endoftext|> y  <|endoftext|>\n", "世界 été!!", "a" * 4000, "it's so. " * 4000]
    texts += ["".join(rng.choices("ab '\n\t.é1 \x85<", k=rng.randint(0, 60))) for _ in range(2000)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_bytes string")
    library = Tokenizer.from_file(VOCABULARY)
    expected = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    rows = count_tokens(docs, VOCABULARY).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == expected
    assert all(r.n_bytes == len((texts[r.doc_id] or "").encode()) and r.over_limit == (r.n_tokens > 512) for r in rows)
    assert count_tokens(docs.limit(0), VOCABULARY).count() == 0
