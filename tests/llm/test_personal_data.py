"""Certain spans against plain regular expressions, and added spans on made-up contacts.

All names, numbers and addresses here are made up for the test.
"""

from __future__ import annotations

import random
import re

from ledgerline.llm.personal_data import KINDS, certain_spans, document_personal_data, find_personal_data, luhn

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def plain_spans(text):
    found = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = [
                True,
                all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else True,
                16 <= len(digits) <= 19 and luhn(digits),
                8 <= len(digits) <= 15,
            ]
            if good[kind]:
                found.append((kind, *m.span()))
    return found


def test_luhn():
    assert luhn("4111111111111111") and luhn("79927398713") and not luhn("4111111111111112") and not luhn("79927398710")


def test_certain_spans_equal_plain_patterns():
    rng = random.Random(9)
    parts = ["a", "b@", "@", ".", "c.de", "x@y.zz", "_", "é", " ", "\n", "-", "+", "+1 (555) 010-2030", "(", "1", "25", "10.0.0.7"]
    parts += ["256", "4111 1111 1111 1111", "5500-0000-0000-0004", "0", "007", "."]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert certain_spans(text) == plain_spans(text), text


def test_very_long_texts_take_linear_time():
    for text in ["a" * 300_000, "1" * 300_000, "1." * 150_000, "+1" * 150_000, "@" * 300_000, "a@b" * 100_000, "+" + "1(" * 100_000]:
        assert not [s for s in certain_spans(text) if s[0] in (0, 3)]


def test_weak_labels_add_what_the_patterns_miss(spark):
    rng = random.Random(2)

    def digits(n):
        return "".join(rng.choices("0123456789", k=n))

    rows, private, harmless = [], [], []
    for i in range(600):
        kind = i % 6
        number = f"({digits(3)}) 555-{digits(4)}"
        texts = [
            f"You can call me any day, phone +1 {number} after six",
            f"mail to user{i}@mail.example.com for more",
            f"my phone {number} is always on",
            f"order {digits(8)} was sent on 2021-03-04, see page 12",
            f"in the years 2019-2021 we sold {digits(2)} of them",
            f"please mail jane{i} (at) example (dot) com today",
        ]
        rows.append((i, texts[kind], "clash"))
        (private if kind in (2, 5) else harmless).append(i)
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, certain string")).collect()}
    assert all(found[i].certain for i in range(600) if i % 6 < 2)
    assert sum(len(found[i].added) == 1 for i in private) > 0.95 * len(private)
    assert not any(found[i].added for i in harmless)


def test_digest_columns_and_odd_rows(spark, tmp_path):
    texts = [None, "", "é +1 555 010 2030, a@b.cc 10.0.0.7 a@b.cc", "x" * 100_000 + " a@b.cc", "nothing"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(4, "nothing"), (None, "a@b.cc")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = document_personal_data(spark, str(tmp_path))
    assert found.columns == ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    by_id = {r.doc_id: r for r in found.collect()}
    assert found.count() == 7 and tuple(by_id[2])[1:5] == (2, 1, 0, 1)
    assert by_id[2].spans == "email:19:25,email:35:41,ip:26:34,phone:2:17"
    assert by_id[0].spans == by_id[1].spans == by_id[4].spans == "" and by_id[None].spans == "email:0:6"
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
