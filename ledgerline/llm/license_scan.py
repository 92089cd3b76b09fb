"""Find documents that are a known licence text.

A text is brought into a canonical form: lower case, only words with one space
between them, and one spelling of words that licence matching treats as equal.
The digest of the whole form is then looked up among those of the known
licences. A second form leaves out copyright notices and the title line, which
differ from copy to copy. They are told by their lines; the first form does not
depend on line breaks at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import documents
from ledgerline.llm.license_texts import LICENSES

# Spellings that count as equal, each with the form that is kept.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "authorised": "authorized",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "initialise": "initialize",
    "licence": "license",
    "merchantibility": "merchantability",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "per cent": "percent",
    "recognised": "recognized",
    "sub license": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}
# A mark counts as a notice only with a year, a placeholder or a second mark after it: clauses start with "(c)" too.
NOTICE_LINE = r"(?m)^\W*(?:copyright\s*(?:\(c\)|©|[<\[\d]|by\b)|(?:\(c\)|©)\s*(?:copyright|[<\[]?(?:year|yyyy|\d{4}))|all rights reserved\W*$).*$"
TITLE_LINE = r"^\W*(?:the )?[\w. \-]{0,40}\blicen[cs]e\b[^\n]{0,20}\n"


def without_notices(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(F.lower(text), NOTICE_LINE, ""), TITLE_LINE, "")


def canonical(text: Column) -> Column:
    words = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    for spelling, kept in SPELLINGS.items():
        words = F.replace(words, F.lit(spelling), F.lit(kept))
    return words


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """doc_id, license_id and canonical_sha256 (of the form without notices) for every row of ``docs``.

    ``known`` has license_id and text. license_id is null for texts that are no
    known licence; null and empty texts, and those of copyright lines alone,
    match none. Of known licences with one canonical text the first id counts.
    """
    # What follows the terms tells how to apply the licence, and is often left out.
    terms = F.regexp_extract("text", r"(?s)^.*\bEND OF TERMS AND CONDITIONS\b", 0)
    texts = known.union(known.select("license_id", terms))
    digests = (
        texts.union(texts.select("license_id", without_notices(F.col("text"))))
        .select("license_id", canonical(F.col("text")).alias("words"))
        .where("words <> ''")
        .groupBy(F.sha2("words", 256).alias("digest"))
        .agg(F.min("license_id").alias("license_id"))
    )
    text = F.coalesce("text", F.lit(""))
    found = docs.select(
        "doc_id", F.sha2(canonical(without_notices(text)), 256).alias("canonical_sha256"), F.sha2(canonical(text), 256).alias("whole")
    )
    for form in ("canonical_sha256", "whole"):
        found = found.join(digests.select(F.col("digest").alias(form), F.col("license_id").alias(f"by_{form}")), form, "left")
    return found.select("doc_id", F.coalesce("by_canonical_sha256", "by_whole").alias("license_id"), "canonical_sha256")


def known_licenses(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(LICENSES.items()), "license_id string, text string")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document is, if any."""
    return scan_licenses(documents(spark, folder), known_licenses(spark))
