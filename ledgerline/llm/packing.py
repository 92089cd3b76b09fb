"""Pack documents into fixed-length training sequences as a cutting-stock problem.

Tokens are cut at multiples of the sequence length, which leaves full pieces
and one remainder a document. The histogram of piece lengths, in steps of
``length / CLASSES`` tokens, is all the planner sees: a linear program over
patterns (how many pieces of each length class share a sequence), solved by
column generation with a knapsack dynamic program that prices new patterns.
Patterns are rounded down, what is left is packed greedily, and the pieces of
each class, ranked, fill the patterns' places.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.common import documents, materialise
from ledgerline.llm.merge_counts import byte_symbols

SEQUENCE_LENGTH = 4096
CLASSES = 256
END_ID = 2
REMEMBERED = 500_000
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


# Words that normalising only lower-cases and pre-tokenizing leaves whole, with the marks after them.
PLAIN_WORD = re.compile(r"([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+)([!#-&*-/:;=?@]*)")


class WordIds(dict):
    """Token ids of space-separated words, as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.symbols = byte_symbols()

    def encode_word(self, word: str) -> bytes:
        if plain := PLAIN_WORD.fullmatch(word):
            letters, marks = plain.groups()
            symbols = "".join([self.symbols[b] for b in letters.lower().encode()])
            ids = [token.id for token in self.model.tokenize(symbols)]
            return np.array(ids, "<u4").tobytes() + (self[marks] if marks else b"")
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = self.encode_word(word)
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


_encoders: dict[str, WordIds] = {}


def token_pieces(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Cut each document's ids, with an end id, at multiples of ``length``.

    The vocabulary must drop white space, so that words can be encoded one by one.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if definition not in _encoders:
                _encoders[definition] = WordIds(definition)
            words = _encoders[definition]
            if len(words) > REMEMBERED:
                words.clear()
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = words.encode(text) + END_ID.to_bytes(4, "little")
                total = len(ids) // 4
                for start in range(0, total, length):
                    piece = ids[4 * start : 4 * (start + length)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


def price(values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern: an unbounded knapsack over classes 1..capacity."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        worth = values[:room] + best[room - 1 :: -1][:room]
        k = int(worth.argmax())
        best[room], last[room] = (worth[k], k + 1) if worth[k] > best[room - 1] else (best[room - 1], 0)
    pattern, room = np.zeros(capacity, int), capacity
    while room > 0:
        if last[room]:
            pattern[last[room] - 1] += 1
        room -= max(1, last[room])
    return best[capacity], pattern


def plan_patterns(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns with their repetitions that hold exactly ``demand[i]`` pieces of class i + 1."""
    capacity = len(demand)
    used = np.flatnonzero(demand)
    if not len(used):
        return []
    need = demand[used].astype(float)
    basis = np.zeros((capacity, len(used)), int)
    basis[used, np.arange(len(used))] = capacity // (used + 1)
    inverse = np.diag(1.0 / basis[used, np.arange(len(used))])
    amounts = inverse @ need
    while True:
        values = np.zeros(capacity)
        values[used] = inverse.sum(axis=0)
        worth, pattern = price(np.maximum(values, 0), capacity)
        if worth <= 1 + 1e-6:
            break
        column = inverse @ pattern[used]
        rising = column > 1e-9
        ratios = np.full(len(used), np.inf)
        ratios[rising] = amounts[rising] / column[rising]
        out = int(ratios.argmin())
        step = max(ratios[out], 0.0)
        amounts -= step * column
        amounts[out] = step
        inverse[out] /= column[out]
        others = np.arange(len(used)) != out
        inverse[others] -= np.outer(column[others], inverse[out])
        basis[:, out] = pattern
    plan, left = [], demand.copy()
    for pattern, amount in zip(basis.T, amounts):
        times = int(min([np.floor(amount + 1e-6), *(left[pattern > 0] // pattern[pattern > 0])]))
        if times > 0:
            plan.append((pattern, times))
            left -= times * pattern
    while left.any():  # what rounding leaves: largest pieces first
        pattern, room = np.zeros(capacity, int), capacity
        for k in np.flatnonzero(left)[::-1]:
            pattern[k] = min(left[k], room // (k + 1))
            room -= pattern[k] * (k + 1)
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((pattern, times))
        left -= times * pattern
    return plan


def places(plan: list[tuple[np.ndarray, int]], capacity: int) -> dict[int, tuple[np.ndarray, ...]]:
    """For each class: ends of its rank ranges, and each range's first sequence and pieces a sequence."""
    first = np.concatenate([[0], np.cumsum([times for _, times in plan])]).astype("int64")
    table = {}
    for k in range(capacity):
        having = [p for p, (pattern, _) in enumerate(plan) if pattern[k]]
        each = np.array([plan[p][0][k] for p in having], "int64")
        ends = np.cumsum(each * np.array([plan[p][1] for p in having], "int64"))
        table[k + 1] = (ends, first[having], each)
    return table


def pack(pieces: DataFrame, length: int = SEQUENCE_LENGTH, classes: int = CLASSES) -> DataFrame:
    """Give every piece a sequence_id and its offset there.

    ``pieces`` must be stored rows with doc_id, start and length (1 to
    ``length``), as they are read more than once. Ranks within a class are
    taken in about sqrt(rows) groups a class, so that a length shared by many
    documents is spread over many tasks.
    """
    step = length // classes
    sized = pieces.withColumn("class", F.ceil(F.col("length") / step).cast("int"))
    histogram = {r["class"]: r["count"] for r in sized.groupBy("class").count().collect()}  # at most `classes` rows
    table = places(plan_patterns(np.array([histogram.get(k + 1, 0) for k in range(classes)], "int64")), classes)
    groups = int(np.ceil(np.sqrt(sum(histogram.values())))) or 1

    @F.pandas_udf("long")
    def sequence(size: pd.Series, rank: pd.Series) -> pd.Series:
        out = np.zeros(len(size), "int64")
        sizes, ranks = size.to_numpy(), rank.to_numpy()
        for k in np.unique(sizes):
            ends, first, each = table[int(k)]
            mine = sizes == k
            at = np.searchsorted(ends, ranks[mine], side="right")
            out[mine] = first[at] + (ranks[mine] - np.where(at > 0, ends[at - 1], 0)) // each[at]
        return pd.Series(out)

    grouped = sized.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    before = Window.partitionBy("class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = grouped.groupBy("class", "part").count().select(
        "class", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")
    )
    order = [c for c in pieces.columns if c != "doc_id"]
    local = Window.partitionBy("class", "part").orderBy("doc_id", *order)
    ranked = grouped.withColumn("local", F.row_number().over(local) - 1).join(starts, ["class", "part"])
    placed = ranked.withColumn("sequence_id", sequence("class", F.col("local") + F.col("before")))
    inside = Window.partitionBy("sequence_id").orderBy("doc_id", *order).rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(*pieces.columns, "sequence_id", F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset"))


def pack_documents(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenise and pack all documents into sequences of at most ``length`` tokens.

    Returns one row per piece: doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset. Null and empty texts are one piece with the end id
    alone. Repeated rows are packed as often as they occur; other columns of
    ``docs`` are ignored.
    """
    return pack(materialise(token_pieces(docs, vocabulary, length), "pieces"), length)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
