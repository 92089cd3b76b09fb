"""Exact copies: groups against plain Python, also when all keys collide."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.exact_copies import build_index, directory, mark_copies

TEXTS = [None, "", "Abc", "aBC", "Ébc", "ébc", "abc ", "x" * 50_000, "X" * 50_000, "abc", "ß", "İ", "i̇"]
UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.mark.parametrize("key_bits", [62, 1])
def test_groups_equal_plain_python(spark, key_bits):
    rows = [(i, TEXTS[i % len(TEXTS)] if i < 60 else f"text {i}", "clash") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[(text or "").translate(UPPER_TO_LOWER)].append(i)
    expected = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }
    index = build_index(docs, capacity=16, key_bits=key_bits)
    assert {tuple(r) for r in mark_copies(docs, index).collect()} == expected
    lengths = [r.n for r in index.chains.selectExpr("size(chain) AS n").collect()]
    assert sum(lengths) == len(groups)
    assert (max(lengths) > 1) == (key_bits == 1)


def test_documents_are_found_through_directory_and_chain(spark):
    docs = spark.createDataFrame([(i, f"text {i % 90}") for i in range(100)], "doc_id long, text string")
    index = build_index(docs, capacity=8)
    assert index.directory.select("depth", "bucket").distinct().count() > 1
    lost = index.directory.orderBy("prefix").first().prefix
    without_prefix = replace(index, directory=index.directory.where(f"prefix <> {lost}"))
    assert 0 < mark_copies(docs, without_prefix).count() < 100
    other_texts = F.transform("chain", lambda entry: entry.withField("text_sha256", F.lit("other")))
    assert mark_copies(docs, replace(index, chains=index.chains.withColumn("chain", other_texts))).count() == 0


def test_buckets_split_until_they_fit(spark):
    entries = spark.range(4000).selectExpr("id % 1000 AS key")  # keys use the lower quarter of 12 bits
    buckets, bits = directory(entries, capacity=100, key_bits=12)
    sizes = (
        entries.selectExpr(f"shiftright(key, {12 - bits}) AS prefix").join(buckets, "prefix").groupBy("depth", "bucket").count()
    )
    assert sizes.agg({"count": "max"}).first()[0] <= 100
    assert sizes.agg({"count": "sum"}).first()[0] == 4000


def test_uneven_keys_split_further(spark):
    entries = spark.range(1000).selectExpr("id AS key")  # all in the lowest part of 30 bits
    buckets, bits = directory(entries, capacity=100, key_bits=30)
    sizes = entries.selectExpr(f"shiftright(key, {30 - bits}) AS prefix").join(buckets, "prefix").groupBy("depth", "bucket").count()
    assert bits > 20 and sizes.agg({"count": "max"}).first()[0] <= 100


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert mark_copies(docs, build_index(docs)).count() == 0
