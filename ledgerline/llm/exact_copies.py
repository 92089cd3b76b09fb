"""Exact copies through an extendible-hash index on shared files.

The index has one entry for each different text, found by comparing whole
texts among those with the same key. A directory maps key prefixes to buckets:
where a bucket holds more entries than it may, its prefix grows by one bit,
which splits it in two. Owner tasks take ranges of keys, chain the entries whose
keys collide, and write them to the shared folder. Every document then finds
its entry there: its key's prefix leads to a bucket, its key to a chain, and its
digest to an entry of that chain.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import documents, materialise

KEY_BITS = 62
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """Lower-case A-Z only; null counts as empty. Texts of one byte a character take the faster ``lower``."""
    plain = F.length(text) == F.octet_length(text)
    return F.coalesce(F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER)), F.lit(""))


@dataclass
class TextIndex:
    """The stored index: a directory of key prefixes, and the chains of each bucket."""

    directory: DataFrame  # prefix, depth, bucket
    chains: DataFrame  # depth, bucket, key, chain of (text_sha256, keep_id, group_size)
    prefix_bits: int
    key_bits: int


def key_of(text: Column, key_bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(text), 64 - key_bits)


def directory(entries: DataFrame, capacity: int, key_bits: int) -> tuple[DataFrame, int]:
    """Bucket and its depth for each key prefix of the returned number of bits.

    Prefixes double from two bits below the expected depth until no bucket
    holds more than ``capacity`` entries. Only entries with equal keys can
    share an overfull bucket. The usual case takes one pass, as hashed keys fit
    within six bits above the expected depth.
    """
    expected = max(0, math.ceil(math.log2(max(1, entries.count() / capacity))))
    finest = min(key_bits, expected + 6)
    while True:
        buckets = materialise(split_buckets(entries, capacity, key_bits, max(0, expected - 2), finest), "text-directory")
        if finest == key_bits or buckets.where(F.col("size") > capacity).isEmpty():
            return buckets.drop("size"), finest
        finest = min(key_bits, finest + 6)


def split_buckets(entries: DataFrame, capacity: int, key_bits: int, coarsest: int, finest: int) -> DataFrame:
    """prefix, depth, bucket and its size: the first depth at which the bucket of a prefix fits, or the finest."""
    prefixes = entries.groupBy(F.shiftright("key", key_bits - finest).alias("prefix")).count()
    depths = F.explode(F.sequence(F.lit(min(coarsest, finest)), F.lit(finest))).alias("depth")
    splits = prefixes.select("prefix", "count", depths).withColumn(
        "bucket", F.expr(f"shiftright(prefix, {finest} - depth)")
    )
    sizes = splits.groupBy("depth", "bucket").agg(F.sum("count").alias("size"))
    fitting = splits.join(sizes, ["depth", "bucket"]).where((F.col("size") <= capacity) | (F.col("depth") == finest))
    chosen = fitting.groupBy("prefix").agg(F.min(F.struct("depth", "bucket", "size")).alias("first"))
    return chosen.select("prefix", "first.depth", "first.bucket", "first.size")


def build_index(docs: DataFrame, capacity: int = 4096, key_bits: int = KEY_BITS) -> TextIndex:
    """Write the index of all different texts, and return it as read back.

    A chain lists the different texts with one key: their digest, largest doc_id
    and number of rows. With 62-bit keys nearly every chain has one entry.
    """
    text = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    keyed = text.withColumn("key", key_of(F.col("text"), key_bits))
    grouped = keyed.groupBy("key", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    entries = materialise(
        grouped.select("key", "keep_id", "group_size", F.sha2("text", 256).alias("text_sha256")), "text-entries"
    )
    buckets, bits = directory(entries, capacity, key_bits)
    placed = entries.withColumn("prefix", F.shiftright("key", key_bits - bits)).join(buckets, "prefix")
    owned = placed.repartitionByRange("key").groupBy("key").agg(
        F.first("depth").alias("depth"),
        F.first("bucket").alias("bucket"),
        F.sort_array(F.collect_list(F.struct("text_sha256", "keep_id", "group_size"))).alias("chain"),
    )
    return TextIndex(buckets, materialise(owned, "text-chains"), bits, key_bits)


def mark_copies(docs: DataFrame, index: TextIndex) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 for every row of ``docs`` whose text is in the index.

    Of rows with equal text the largest doc_id stays. If that row itself is
    repeated, all its repetitions are marked as kept.
    """
    text = normalised(F.col("text"))
    keyed = docs.select("doc_id", key_of(text, index.key_bits).alias("key"), F.sha2(text, 256).alias("text_sha256"))
    prefix = F.shiftright("key", index.key_bits - index.prefix_bits)
    placed = keyed.withColumn("prefix", prefix).join(index.directory, "prefix")
    chained = placed.join(index.chains, ["depth", "bucket", "key"])
    own = F.filter("chain", lambda entry: entry["text_sha256"] == F.col("text_sha256"))
    found = chained.select("doc_id", "text_sha256", F.explode(own).alias("entry"))
    return found.select(
        "doc_id",
        "entry.keep_id",
        "entry.group_size",
        (F.col("doc_id") == F.col("entry.keep_id")).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for every document, by exact text."""
    docs = documents(spark, folder)
    return mark_copies(docs, build_index(docs))
