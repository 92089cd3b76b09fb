"""Quality counts against plain Python, and boilerplate against copies."""

from __future__ import annotations

import random
import re
from collections import Counter

from ledgerline.llm.quality_rules import document_quality, judge_quality

SCHEMA = "doc_id long, text string, source string, n_words string"


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def test_counts_equal_plain_python(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "one", "é ñ #a|b\x0b<c>", "a " * 3000, "x\ny\nx\n\nx ", "\\n [a] 'q'"]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "d\t", "ß* "]) for _ in range(rng.randint(0, 90))) for _ in range(150)]
    texts += [" ".join(str(rng.randint(0, 3)) for _ in range(rng.randint(5, 60))) for _ in range(150)]
    rows = [(i, t, None if i % 3 else "s", "clash") for i, t in enumerate(texts)]
    found = {r.doc_id: tuple(r)[1:7] for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: counts(t) for i, t in enumerate(texts)}


def test_depleted_pages_go_but_copies_stay(spark):
    menu = [" ".join(f"menu{k}word{j}" for j in range(8)) for k in range(12)]
    story = "\n".join(" ".join(f"story{k}word{j}" for j in range(10)) for k in range(6))
    rng = random.Random(1)
    rows = [(i, "\n".join(rng.sample(menu, 6)), "shop", "") for i in range(100)]  # menus alone, always shuffled
    rows += [(100 + i, story, "shop", "") for i in range(100)]  # copies of one document
    own = [" ".join(f"own{i}word{j}" for j in range(40)) for i in range(50)]
    rows += [(200 + i, f"{menu[0]}\n{text}\n{menu[1]}", "shop", "") for i, text in enumerate(own)]
    rows += [rows[-1]] * 2
    kept = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not any(kept[i] for i in range(100))
    assert all(kept[i] for i in range(100, 250))


def test_menu_in_fixed_order_is_boilerplate(spark):
    menu = "\n".join(" ".join(f"menu{k}word{j}" for j in range(8)) for k in range(12))
    rows = [(i, f"{menu}\n" + " ".join(f"own{i}word{j}" for j in range(10 if i % 2 else 90)), "shop", "") for i in range(60)]
    found = {r.doc_id: (r.kept, r.boilerplate_words) for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: (i % 2 == 0, 96) for i in range(60)}


def test_all_documents_and_empty_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    result = document_quality(spark, folder)
    assert result.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert judge_quality(spark.createDataFrame([], SCHEMA)).count() == 0
