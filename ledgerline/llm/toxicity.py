"""Toxicity by compression distance.

Two zstandard dictionaries are learnt: frequent words of ordinary text, and
the same with the words that set toxic texts apart. A window of a document, a
word between spaces, is compressed with both. It counts as toxic if the toxic
dictionary covers it almost whole and the ordinary one needs more bytes; the
limits for both are calibrated on the learning sample. The score is a logistic
function of how many windows count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import WORD_BREAKS, documents, fold, materialise

EDGES = " \t\n\v\f\r.,;:!?\"'()[]{}<>#*$%&|-_/"
BREAKS = re.compile(WORD_BREAKS)
REMEMBERED = 500_000
COMMON_WORDS, MARKING_WORDS = 14_000, 5_000
# A window is repeated up to this length: shorter input is stored as it is, whatever the dictionary.
WINDOW_BYTES = 32
# Greatest compressed length over the shortest possible, and least saving, that calibration tries.
EXCESSES, SAVINGS = range(4), range(1, 5)


def words_of(text: str | None) -> list[str]:
    return BREAKS.sub(" ", text or "").split(" ")


def plain(word: str) -> str:
    return word.strip(EDGES).lower()


class WindowLengths(dict):
    """Compressed bytes of a window with the ordinary and with the toxic dictionary."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.compress = []
        for content in (ordinary, toxic):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=9)
            self.compress.append(zstandard.ZstdCompressor(dict_data=known, write_content_size=False).compress)

    def __missing__(self, word: str) -> tuple[int, int]:
        window = f" {plain(word)} ".encode("utf-8", "replace")
        window *= -(-WINDOW_BYTES // len(window))
        self[word] = lengths = tuple(len(compress(window)) for compress in self.compress)
        return lengths


_lengths: dict[tuple[bytes, bytes], WindowLengths] = {}


@dataclass
class ToxicityModel:
    """Dictionaries, the calibrated limits, and intercept and slope of the score."""

    ordinary: bytes = b""
    toxic: bytes = b""
    longest: int = 0
    saving: int = 1
    weights: np.ndarray = field(default_factory=lambda: np.array([-30.0, 0.0]))

    def windows(self) -> WindowLengths:
        key = (self.ordinary, self.toxic)
        if key not in _lengths:
            _lengths[key] = WindowLengths(*key)
        if len(_lengths[key]) > REMEMBERED:
            _lengths[key].clear()
        return _lengths[key]

    def score(self, texts: pd.Series) -> np.ndarray:
        if not self.toxic:
            return np.zeros(len(texts))
        windows = self.windows()
        toxic = [
            sum(b <= self.longest and a - b >= self.saving for a, b in map(windows.__getitem__, words_of(t)))
            for t in texts
        ]
        return logistic(np.log1p(np.array(toxic, float)), self.weights)


def logistic(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + weights[1] * x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 30) -> tuple[np.ndarray, float]:
    """Intercept and slope by Newton's method with a small ridge, and their mean log loss.

    Both labels weigh the same: how many texts of each were sampled says nothing about a document.
    """
    design, weights = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())) * len(y)
    for _ in range(steps):
        p = logistic(x, weights)
        curve = design.T @ (design * (share * p * (1 - p))[:, None]) + 0.01 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(curve, design.T @ (share * (y - p)) - 0.01 * weights), -3, 3)
    p = np.clip(logistic(x, weights), 1e-9, 1 - 1e-9)
    return weights, float(-np.mean(share * (y * np.log(p) + (1 - y) * np.log(1 - p))))


def joined(words: list[str]) -> bytes:
    """Dictionary content; the most frequent words come last, where references to them are shortest."""
    return "".join(f" {w} " for w in reversed(words)).encode("utf-8", "replace")


def lowest_hashes(hashed: DataFrame, per_label: int) -> list[int]:
    """doc_id of at most ``per_label`` texts of each label, those with the lowest hashes.

    Each of many groups first names its own lowest, so that no task orders all texts of a label.
    """
    groups = hashed.withColumn("part", F.pmod(F.xxhash64("hash"), F.lit(1024)))
    by_part = Window.partitionBy("toxic", "part").orderBy("hash")
    ahead = groups.withColumn("nth", F.row_number().over(by_part)).where(F.col("nth") <= per_label)
    chosen = ahead.withColumn("nth", F.row_number().over(Window.partitionBy("toxic").orderBy("hash")))
    return [r.doc_id for r in chosen.where(F.col("nth") <= per_label).select("doc_id").collect()]


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 3000, least_share: float = 0.005) -> ToxicityModel:
    """Learn from at most ``per_label`` different texts of each value of ``toxic`` in ``labels``.

    The sample is spread by a hash of the text. Only hashes meet the labels;
    texts are read for the sample alone. A word marks toxic text if at
    least ``least_share`` of the toxic texts have it, three or more, and it is
    20 times as frequent there as in ordinary ones. Without texts of both
    kinds, or without marking words, every score is 0.
    """
    known = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    hashes = docs.where("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("hash"))
    distinct = hashes.join(known, "doc_id").groupBy("toxic", "hash").agg(F.min("doc_id").alias("doc_id"))
    ids = lowest_hashes(distinct, per_label)
    chosen = known.where(F.col("doc_id").isin(ids)).distinct()
    texts = docs.where(F.col("text").isNotNull() & F.col("doc_id").isin(ids)).select("doc_id", "text")
    sample = materialise(texts.join(F.broadcast(chosen), "doc_id"), "labelled-texts")
    texts = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(texts) < 2:
        return ToxicityModel()

    def distinct_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(w, t) for text, t in zip(batch["text"], batch["toxic"]) for w in {*map(plain, words_of(text))} if w]
            yield pd.DataFrame(rows, columns=["word", "toxic"])

    counts = (
        sample.mapInPandas(distinct_words, "word string, toxic int")
        .groupBy("word")
        .agg(F.sum(1 - F.col("toxic")).alias("ordinary"), F.sum("toxic").alias("toxic"))
    )
    marks = counts.where(
        (F.col("toxic") >= max(3, least_share * texts[1]))
        & (F.col("toxic") / texts[1] > 20 * (F.col("ordinary") + 0.5) / texts[0])
    )
    marking = [r.word for r in marks.orderBy(F.desc("toxic"), "word").limit(MARKING_WORDS).collect()]
    if not marking:
        return ToxicityModel()
    common = [r.word for r in counts.where("ordinary > 0").orderBy(F.desc("ordinary"), "word").limit(COMMON_WORDS + len(marking)).collect()]
    shared = joined(common[:COMMON_WORDS])
    model = ToxicityModel(joined(common[COMMON_WORDS:]) + shared, joined(marking) + shared)
    shortest = min(model.windows()[w][1] for w in marking)
    limits = [(shortest + excess, saving) for excess in EXCESSES for saving in SAVINGS]

    def count_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            windows, rows = model.windows(), []
            for text in batch["text"]:
                a, b = np.array([windows[w] for w in words_of(text)]).T
                rows.append([int(((b <= longest) & (a - b >= saving)).sum()) for longest, saving in limits])
            yield pd.DataFrame({"toxic": batch["toxic"], "counts": rows})

    rows = sorted(map(tuple, sample.mapInPandas(count_windows, "toxic int, counts array<long>").collect()))
    y, x = np.array([t for t, _ in rows], float), np.log1p(np.array([c for _, c in rows], float))
    fits = [fit_logistic(x[:, k], y) for k in range(len(limits))]
    best = min(range(len(limits)), key=lambda k: fits[k][1])
    model.longest, model.saving = limits[best]
    model.weights = fits[best][0]
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add score (0 to 1) and predicted (1 from 0.5 on) to every row; null and empty texts have no windows."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    scored = docs.select("*", score("text").alias("_score"))
    return scored.select(*docs.columns, F.col("_score").alias("score"), (F.col("_score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four of five folds."""
    docs = documents(spark, folder).select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = fit_toxicity(docs.where(~F.col("held_out")), labels)
    return score_toxicity(docs, model).drop("text")
