"""N-best segmentations of a text with a SentencePiece vocabulary.

The piece lattice of a text has an arc for every vocabulary piece that matches
somewhere. A forward Viterbi pass gives the best score up to each position.
Those scores are exact heuristics for an A* search from the end backwards,
which therefore finds complete segmentations in order, best first.

No piece goes on after a word into the white space behind it, so the lattice
falls apart at word starts: words are searched one by one and remembered, and
the best segmentations of a text combine those of its words. An automaton
finds all pieces in a word in one pass.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from itertools import count
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import documents

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+$")
REMEMBERED = 300_000
ROWS_AT_ONCE = 200
Segmentation = tuple[float, bytes]  # summed piece scores; piece ids as little-endian unsigned 32-bit integers


class PieceLattice(dict):
    """Maps words to (best score, its ids, loss of the next segmentation, all segmentations found, best first)."""

    def __init__(self, model: bytes, best: int):
        self.best = best
        self.processor = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        bytes_of = {i: int(sp.id_to_piece(i)[1:-1], 16) for i in ids if sp.is_byte(i)}
        special = {i for i in ids if sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)} | bytes_of.keys()
        texts = ["" if i in special else sp.id_to_piece(i) for i in ids]
        self.pieces = {p: (sp.get_score(i), i.to_bytes(4, "little")) for i, p in enumerate(texts) if p}
        # What each piece adds to a text in UTF-8, and an empty piece at the end.
        self.spelled = [bytes([bytes_of[i]]) if i in bytes_of else t.replace(SPACE, " ").encode() for i, t in enumerate(texts)]
        self.spelled.append(b"")
        self.letters = {p for p in self.pieces if len(p) == 1}
        automaton = ahocorasick.Automaton()
        for piece, (score, piece_id) in self.pieces.items():
            automaton.add_word(piece, (len(piece), score, piece_id))
        automaton.make_automaton()
        self.matches = automaton.iter  # (last position, (length, score, id)) of every piece in a word, by position
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.pieces):
            raise ValueError("a piece reaches over the start of a word")
        self.byte_ids = {b: i.to_bytes(4, "little") for i, b in bytes_of.items()}
        self.unknown_id = sp.unk_id().to_bytes(4, "little")
        self.unknown_score = min(score for score, _ in self.pieces.values()) - 10

    def unknown(self, char: str) -> Segmentation:
        """A character that no piece holds: its bytes, or the unknown piece where the vocabulary has no bytes."""
        if self.byte_ids:
            return self.unknown_score, b"".join([self.byte_ids[b] for b in char.encode("utf-8", "replace")])
        return self.unknown_score, self.unknown_id

    def __missing__(self, word: str) -> tuple[float, bytes, float, list[Segmentation]]:
        end = len(word)
        reach = [0.0] + [-np.inf] * end
        arcs: list[list[tuple[int, float, bytes]]] = [[] for _ in range(end + 1)]
        matches = self.matches(word)
        if not self.letters.issuperset(word):
            unknown = [(i, (1, *self.unknown(c))) for i, c in enumerate(word) if c not in self.letters]
            matches = sorted([*matches, *unknown], key=lambda match: match[0])
        for last, (length, score, ids) in matches:
            start, stop = last + 1 - length, last + 1
            arcs[stop].append((start, score, ids))
            if reach[start] + score > reach[stop]:
                reach[stop] = reach[start] + score
        order, found, open_paths = count(), [], [(-reach[end], end, 0, 0.0, None)]
        while open_paths and len(found) < self.best:
            _, at, _, behind, path = heapq.heappop(open_paths)
            if at == 0:
                ids = []
                while path:
                    ids.append(path[0])
                    path = path[1]
                found.append((behind, b"".join(ids)))
                continue
            for start, score, ids in arcs[at]:
                total = behind + score
                heapq.heappush(open_paths, (-total - reach[start], start, next(order), total, (ids, path)))
        loss = found[0][0] - found[1][0] if len(found) > 1 else np.inf
        self[word] = result = (*found[0], loss, found)
        return result

    def segment(self, text: str | None) -> list[Segmentation]:
        """The best segmentations of a whole text.

        Any segmentation that changes a word is beaten by those that change
        only a word with a smaller loss, so ``best - 1`` words can differ.
        """
        words = list(map(self.__getitem__, WORD.findall(self.processor.normalize(text or ""))))
        if not words:
            return [(0.0, b"")]
        scores, ids, losses, found = zip(*words)
        total = sum(scores)
        combined: list[tuple[float, tuple[tuple[int, int], ...]]] = [(0.0, ())]
        for _, i in heapq.nsmallest(self.best - 1, zip(losses, range(len(losses)))):
            changed = [
                (loss + scores[i] - other[0], swaps + ((i, k),) if k else swaps)
                for loss, swaps in combined
                for k, other in enumerate(found[i])
            ]
            combined = heapq.nsmallest(self.best, changed)
        results = []
        for loss, swaps in combined:
            chosen = list(ids)
            for i, k in swaps:
                chosen[i] = found[i][k][1]
            results.append((total - loss, b"".join(chosen)))
        return results

    def decode(self, ids: bytes) -> str:
        """The normalised text of piece ids, without the space that normalising puts first."""
        # The two empty pieces at the end let itemgetter return a tuple for every text.
        numbers = np.frombuffer(ids, "<u4").tolist()
        parts = itemgetter(*numbers, -1, -1)(self.spelled)
        return b"".join(parts).decode("utf-8", "replace")[1:]


_lattices: dict[tuple[bytes, int], PieceLattice] = {}


def shared_lattice(model: bytes, best: int) -> PieceLattice:
    key = (model, best)
    if key not in _lattices:
        _lattices[key] = PieceLattice(model, best)
    if len(_lattices[key]) > REMEMBERED:
        _lattices[key].clear()
    return _lattices[key]


def segment_texts(docs: DataFrame, vocabulary: str, best: int = 2, decode: bool = False) -> DataFrame:
    """doc_id, rank (1 is best), score and ids (binary, 4 bytes each) of every text's ``best`` segmentations.

    Texts with fewer segmentations have fewer rows. Null and empty texts have
    one, without pieces and with score 0. Repeated rows are segmented each.
    ``decode`` adds ``decoded``, as :func:`decode_pieces` does for stored ids.
    """
    with open(vocabulary, "rb") as file:
        model = file.read()

    columns = ["doc_id", "rank", "score", "ids"] + ["decoded"] * decode

    def segment(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lattice = shared_lattice(model, best)
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[start : start + ROWS_AT_ONCE]
                rows = [
                    (doc_id, rank, score, ids, lattice.decode(ids)) if decode else (doc_id, rank, score, ids)
                    for doc_id, text in zip(part["doc_id"], part["text"])
                    for rank, (score, ids) in enumerate(lattice.segment(text), 1)
                ]
                yield pd.DataFrame(rows, columns=columns)

    schema = "doc_id long, rank int, score double, ids binary" + ", decoded string" * decode
    return docs.select("doc_id", "text").mapInPandas(segment, schema)


def decode_pieces(segmented: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded``, the text of each row's ``ids``."""
    with open(vocabulary, "rb") as file:
        model = file.read()

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield ids.map(shared_lattice(model, 1).decode)

    return segmented.withColumn("decoded", decode("ids"))


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """The two best segmentations of every document: piece ids (4 bytes each), the text they decode to, and checksums."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = segment_texts(documents(spark, folder), vocabulary, decode=True)
    return decoded.select(
        "doc_id",
        "rank",
        "score",
        (F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
        F.crc32("ids").alias("ids_crc32"),
        F.crc32(F.col("decoded").cast("binary")).alias("text_crc32"),
        "ids",
        "decoded",
    )
