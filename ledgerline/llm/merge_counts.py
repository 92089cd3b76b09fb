"""Token counts of a byte-level BPE vocabulary without producing the tokens.

A text is cut into words as the vocabulary's own pre-tokenizer cuts it. The
symbols of a word form a linked list and its mergeable neighbours a heap by
rank; popping the lowest rank until nothing merges leaves as many tokens as
symbols minus merges. Word counts are remembered per Python worker, so
frequent words cost one lookup.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import documents

# The split pattern of byte-level BPE vocabularies.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Marks that are cut from the word before them and are one token each.
MARKS = {".", ",", ";", ":", "!", "?"}
REMEMBERED = 600_000


def byte_symbols() -> list[str]:
    """The character that stands for each byte: printable ones for themselves, the rest from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    shifted = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(shifted)) for b in range(256)]


class MergeCounter(dict):
    """Counts tokens; as a dict it maps words seen after a space to their counts."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab = spec["model"]["vocab"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.byte_ids = [vocab[c] for c in byte_symbols()]
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None

    def merged_length(self, word: bytes) -> int:
        """Symbols left when no neighbouring pair of ``word`` can be merged."""
        symbols = [self.byte_ids[b] for b in word]
        end = left = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if 0 <= i and j < end and (found := merges.get((symbols[i], symbols[j]))):
                heapq.heappush(heap, (found[0], i, found[1], symbols[i], symbols[j]))

        merges = self.merges
        for i, pair in enumerate(zip(symbols, symbols[1:])):
            if found := merges.get(pair):
                heap.append((found[0], i, found[1], *pair))
        heapq.heapify(heap)
        while heap:
            _, i, merged, first, second = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != first or j >= end or symbols[j] != second:
                continue  # an earlier merge took one of the two
            symbols[i], symbols[j] = merged, -1
            after[i] = after[j]
            if after[i] < end:
                before[after[i]] = i
            left -= 1
            offer(before[i], i)
            offer(i, after[i])
        return left

    def count_split(self, text: str) -> int:
        """Tokens of any text; each special token in it counts as one."""
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(self.merged_length(w.encode()) for part in parts for w in SPLIT.findall(part))

    def __missing__(self, word: str) -> float:
        if word[-1:] in MARKS and word[:-1].isalpha():
            count = self[word[:-1]] + 1
        elif word and not word[0].isspace() and not word[-1].isspace():
            count = self.count_split(" " + word)
        else:  # a space next to other white space is not always cut before the space: such texts are split whole
            count = float("nan")
        self[word] = count
        return count

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        first, *words = text.split(" ")
        total = sum(map(self.__getitem__, words))
        if total != total or not first or first[-1].isspace():
            return self.count_split(text)
        return self.count_split(first) + int(total)


_counters: dict[str, MergeCounter] = {}


def shared_counter(definition: str) -> MergeCounter:
    """The worker's counter for a vocabulary, emptied when it remembers too many words."""
    counter = _counters.get(definition)
    if counter is None:
        counter = _counters[definition] = MergeCounter(definition)
    if len(counter) > REMEMBERED:
        counter.clear()
    return counter


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """Token and byte counts of every text.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file, read where the
    plan is built. Returns doc_id, n_bytes, n_tokens and over_limit, one row
    per input row. Null and empty texts have no tokens.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            counter = shared_counter(definition)
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens("text").alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE token counts of all documents."""
    return count_tokens(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
