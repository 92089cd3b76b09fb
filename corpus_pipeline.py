"""Turn a table of documents into packed training sequences.

Each stage takes (spark, docs, tables_folder) and returns the documents it
keeps, with the columns of ``documents``; the last returns packed pieces. Rows
repeated under one doc_id pass the first two stages together, and one of them
passes the third. Rows without a doc_id are told apart by their text, and are
judged like others. An empty table stays empty.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import documents, materialise
from ledgerline.llm.exact_copies import build_index, mark_copies
from ledgerline.llm.language_codes import UNDETERMINED, fit_languages, identify
from ledgerline.llm.near_copies import classify_near_copies
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.quality_rules import boilerplate, judge_quality, remove_boilerplate


# The doc_id, or else a number from the text, above usual ones.
ROW_ID = "coalesce(doc_id, shiftrightunsigned(xxhash64(text), 1) | 4611686018427387904)"


def kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows that ``judge`` keeps. Its verdicts are stored first: a filter on them would repeat their expressions."""
    verdicts = materialise(judge(docs.withColumn("doc_id", F.expr(ROW_ID))).select("doc_id", "kept"), "verdicts")
    passed = verdicts.where("kept").select(F.col("doc_id").alias("passed_id"))
    return docs.join(passed, F.expr(ROW_ID) == F.col("passed_id"), "left_semi")


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, and the boilerplate lines of the others."""
    common = materialise(boilerplate(docs), "boilerplate-lines")
    rest = remove_boilerplate(kept(docs, lambda rows: judge_quality(rows, common=common)), common)
    return rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told, learning from the table's own lang column."""
    found = identify(docs, fit_languages(docs))
    return found.where(f"lang_pred <> '{UNDETERMINED}' AND NOT ambiguous").select(*docs.columns)


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of all documents with equal text."""
    first = kept(docs, lambda rows: mark_copies(rows, build_index(rows)))
    return first.withColumn("row_id", F.expr(ROW_ID)).dropDuplicates(["row_id"]).drop("row_id")


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return kept(docs, classify_near_copies)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of all documents into sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality),
    ("language identification", language),
    ("exact deduplication", exact_dedup),
    ("near deduplication", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
