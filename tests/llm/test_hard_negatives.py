"""Mined hard negatives against a brute-force version."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from ledgerline.llm import hard_negatives
from ledgerline.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, codes string"


def usable(row):
    return None not in row[:3] and all(x is not None and math.isfinite(x) for x in row[1])


def brute_force(rows, step):
    codes = {i: ([math.floor(256 * x) for x in v], label) for i, v, label, _ in filter(usable, rows)}
    found = set()
    for anchor in (i for i in codes if i % step == 0):
        scored = []
        for i, (code, label) in codes.items():
            if i != anchor:
                scored.append((-sum(a * b for a, b in zip(codes[anchor][0], code)), i, label == codes[anchor][1]))
        scored.sort()
        for score, positive, _ in [s for s in scored if s[2]][:5]:
            window = [s for s in scored if not s[2] and 80 * score >= 100 * s[0] >= 100 * score]
            for rank, (negative_score, negative, _) in enumerate(window[:5], 1):
                found.add((anchor, positive, rank, negative, -score, -negative_score))
    return found


def check(spark, rows, step=10):
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % step == 0)
    rows_found = [tuple(r) for r in found.collect()]
    assert len(rows_found) == len(set(rows_found))
    assert set(rows_found) == brute_force(rows, step)
    return rows_found


def some_rows(seed, count, width=6):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.4) for _ in range(width)] for _ in range(4)]
    rows = []
    for i in range(count):
        label = rng.randrange(4)
        near = centres[label if rng.random() < 0.8 else rng.randrange(4)]
        rows.append((i, [c + rng.gauss(0, 0.2) for c in near], label, "clash"))
    return rows


def test_equals_brute_force_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_CELLS", 600)
    assert len(check(spark, some_rows(1, 700))) > 500


def test_ties_copies_and_odd_rows(spark):
    rows = some_rows(2, 200)
    rows += [(1000 + i, [0.5] * 6, i % 3, "") for i in range(300)]  # one very common vector
    rows += [(2000, [0.0] * 6, 1, ""), (2001, None, 1, ""), (2002, [0.1, None], 1, ""), (2003, [0.1] * 6, None, "")]
    rows += [(2010, [float("nan")] * 6, 1, ""), (2020, [float("inf")] * 6, 1, ""), (None, [0.1] * 6, 1, "")]
    rows += [(2030, [], 2, ""), (2040, [0.4, 0.3], 2, ""), (2050, [-3e5] * 6, 3, ""), (2060, [-3e5] * 6, 2, ""), rows[0], rows[10]]
    check(spark, rows)


def test_empty_table(spark):
    assert check(spark, []) == []
