r"""Ranked lexical search: the best documents for each text of a query set.

Documents are first reduced to the query terms they hold, with frequencies.
Within a batch of documents, the presence bits of an item's terms form a mask
for every document, and documents with equal masks form a group. The masks are
evaluated by descending greatest possible score; the search of a batch ends once
no later mask can reach the scores found. Spark merges the batches' results.

Items are taken in slices with a bounded number of terms, so that what every
task holds of them stays small however many items there are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import documents, materialise

# Characters of terms are digits, letters and everything beyond ASCII; only A-Z change case.
TERM_BYTES = bytes(
    b + 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)
# Greatest number of terms, repeats included, of the items searched together.
SLICE_TERMS = 200_000
# Masks evaluated at a time.
MASKS_AT_ONCE = 16
LAST = np.iinfo(np.int64).max


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


@dataclass
class Item:
    """A query: its different terms by number, and how often it has each."""

    item_id: int | None
    terms: np.ndarray
    repeats: np.ndarray


def item_slices(items: DataFrame, limit: int = SLICE_TERMS) -> Iterator[tuple[dict[bytes, int], list[Item]]]:
    """Term numbers and items, slice by slice; an item without terms is left out."""
    numbers, found, size = {}, [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        counts = Counter(terms_of(row.text))
        if found and size + counts.total() > limit:
            yield numbers, found
            numbers, found, size = {}, [], 0
        if counts:
            terms = np.array([numbers.setdefault(t, len(numbers)) for t in counts])
            found.append(Item(row.item_id, terms, np.array(list(counts.values()))))
            size += counts.total()
    if found:
        yield numbers, found


def count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """doc_id, n_terms of the whole text, and terms (numbers) with their frequencies, for documents with any term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, terms, frequencies = [], [], []
            for text in batch.column("text"):
                counts = Counter(terms_of(text.as_py()))
                totals.append(counts.total())
                known = [(numbers[t], n) for t, n in counts.items() if t in numbers]
                terms.append([t for t, _ in known])
                frequencies.append([n for _, n in known])
            columns = [pa.array(totals, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(frequencies, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_terms", "terms", "frequencies"])

    schema = "doc_id long, n_terms long, terms array<int>, frequencies array<int>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, schema).where("n_terms > 0")


def part_scores(frequency: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Saturating score of a term's frequency in a document of relative length ``length``; rises with the frequency."""
    return 1_000_000_000 * frequency // np.maximum(1000 * frequency + 8 * length, 1)


class Batch:
    """Frequencies of the query terms in some documents, by term."""

    def __init__(self, rows: pa.RecordBatch, n_docs: int, n_terms: int):
        self.doc_ids = rows.column("doc_id")
        self.order = self.doc_ids.fill_null(LAST).to_numpy(zero_copy_only=False)
        self.lengths = 100 - 75 + 75 * rows.column("n_terms").to_numpy() * n_docs // n_terms
        lists = rows.column("terms")
        terms = lists.flatten().to_numpy()
        docs = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        by_term = np.argsort(terms, kind="stable")
        self.terms, self.docs = terms[by_term], docs[by_term]
        self.frequencies = rows.column("frequencies").flatten().to_numpy()[by_term].astype(np.int64)

    def best(self, item: Item, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the ``k`` best documents, ties by doc_id."""
        starts, ends = np.searchsorted(self.terms, item.terms), np.searchsorted(self.terms, item.terms, "right")
        held = np.zeros((len(item.terms), len(self.order)), np.int64)
        for row, start, end in zip(held, starts, ends):
            row[self.docs[start:end]] = self.frequencies[start:end]
        worth = (weights[item.terms] * item.repeats)[:, None]

        bits = np.packbits(held > 0, axis=0)
        masks, group = np.unique(np.ascontiguousarray(bits.T).view(f"V{len(bits)}").ravel(), return_inverse=True)
        members = np.argsort(group, kind="stable")
        first = np.searchsorted(group[members], np.arange(len(masks) + 1))
        # The greatest score of a mask: its terms at their highest frequency, in the shortest document of the group.
        shortest = np.minimum.reduceat(self.lengths[members], first[:-1])
        present = held[:, members[first[:-1]]] > 0
        limits = (present * worth * part_scores(held.max(axis=1)[:, None], shortest)).sum(axis=0)

        rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        by_limit = np.argsort(-limits, kind="stable")
        for at in range(0, len(by_limit), MASKS_AT_ONCE):
            some = by_limit[at : at + MASKS_AT_ONCE]
            if limits[some[0]] == 0 or (len(scores) == k and limits[some[0]] < scores[-1]):
                break
            docs = np.concatenate([members[first[g] : first[g + 1]] for g in some])
            new = (worth * part_scores(held[:, docs], self.lengths[docs])).sum(axis=0)
            rows, scores = np.concatenate([rows, docs]), np.concatenate([scores, new])
            top = np.lexsort((self.order[rows], -scores))[:k]
            rows, scores = rows[top], scores[top]
        return rows[scores > 0], scores[scores > 0]


def search_slice(docs: DataFrame, numbers: dict[bytes, int], items: list[Item], k: int) -> DataFrame:
    """item_id, doc_id and score of the best documents of every batch."""
    counted = materialise(count_terms(docs, numbers), "query-terms")
    total = counted.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n_terms"), F.lit(1)).alias("terms")).first()
    weights = np.zeros(len(numbers), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[row.term] = np.floor(1000 * np.log((2 * total.docs + 2) / (2 * row["count"] + 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            batch = Batch(rows, total.docs, total.terms)
            for item in items if len(rows) else []:
                found, scores = batch.best(item, weights, k)
                ids = pa.array([item.item_id] * len(found), pa.int64())
                columns = [ids, batch.doc_ids.take(pa.array(found)), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return counted.mapInArrow(search, "item_id long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` best rows of ``docs`` for every row of ``items``.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored. Rare terms weigh more, repeats in a document count less and less,
    and long documents need more of them. Documents that score 0 are left out.
    Null texts have no terms. Equal scores go by doc_id, null last. Repeated
    rows are rows of their own; items repeated under one id are ranked together.
    """
    found = [search_slice(docs, numbers, some, k) for numbers, some in item_slices(items)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best_first))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return search_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
