"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1 bits. One linear classifier a bit,
over hashed byte n-grams, predicts that bit of a text's language. Decoding
adds up each codeword's loss over the predicted margins, so that a confident
bit weighs more than a doubtful one, and takes the language with the least;
a text is ambiguous when the next language is nearly as close.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import documents, fold

BUCKETS = 4096
UNDETERMINED = "und"
LETTER = re.compile(r"[^\W\d_]")


def ngram_profile(text: str) -> np.ndarray:
    """Square roots of the shares of hashed 1-, 2- and 3-byte sequences of the whole lower-cased text."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    counts = np.bincount(data, minlength=BUCKETS).astype(np.float32)
    for width in (2, 3):
        if len(data) >= width:
            mixed = np.zeros(len(data) - width + 1, np.uint32)
            for k in range(width):
                mixed = (mixed + data[k : len(data) - width + 1 + k] + 1) * np.uint32(0x9E3779B1)
            counts += np.bincount(mixed >> np.uint32(20), minlength=BUCKETS)
    return np.sqrt(counts / max(1.0, counts.sum()))


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """One row of +1 and -1 for each language.

    Up to five languages get every distinct two-way split. More get random
    balanced splits, the best of 200 draws by the least distance between two rows.
    """
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 5:
        splits = [[(c >> k & 1) * 2 - 1 for k in range(languages)] for c in range(1, 2 ** (languages - 1))]
        return np.array(splits).T
    rng, best, furthest = np.random.default_rng(seed), None, -1
    half = np.where(np.arange(languages) % 2, 1, -1)
    for _ in range(200):
        code = np.array([rng.permutation(half) for _ in range(4 * int(np.ceil(np.log2(languages))) + 3)]).T
        apart = (code.shape[1] - code @ code.T) / 2 + np.eye(languages) * code.shape[1]
        if apart.min() > furthest:
            best, furthest = code, apart.min()
    return best


@dataclass
class LanguageCoder:
    """Languages, their codewords, and a weight column and intercept for each bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray

    def decode(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest language, its probability, and the runner-up's, for each profile."""
        margins = profiles @ self.weights + self.intercepts
        losses = np.stack([np.logaddexp(0, -margins * word).sum(axis=1) for word in self.code], axis=1)
        shares = np.exp(losses.min(axis=1, keepdims=True) - losses)
        shares /= shares.sum(axis=1, keepdims=True)
        ordered = np.sort(shares, axis=1)
        runner_up = ordered[:, -2] if len(self.languages) > 1 else np.zeros(len(shares))
        return shares.argmax(axis=1), ordered[:, -1], runner_up


def fit_languages(docs: DataFrame, per_language: int = 500, steps: int = 400) -> LanguageCoder:
    """Learn from at most ``per_language`` documents of each non-null language.

    The sample, spread by a hash of doc_id, and the classifiers fitted on its
    n-gram profiles are the only parts of fixed size; a profile has
    ``BUCKETS`` numbers however long its text is.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select("doc_id", "lang").withColumn("nth", F.row_number().over(by_hash))
    ids = [r.doc_id for r in chosen.where(F.col("nth") <= per_language).select("doc_id").distinct().collect()]

    def profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features = [ngram_profile(t).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"lang": batch["lang"], "profile": features})

    sample = labelled.where(F.col("doc_id").isin(ids)).select("lang", "text")
    rows = sorted(map(tuple, sample.mapInPandas(profiles, "lang string, profile binary").collect()))
    languages = sorted({lang for lang, _ in rows})
    code = codewords(len(languages))
    weights, intercepts = np.zeros((BUCKETS, code.shape[1])), np.zeros(code.shape[1])
    if len(languages) > 1:
        x = np.array([np.frombuffer(p, np.float32) for _, p in rows])
        labels = np.array([languages.index(lang) for lang, _ in rows])
        bits = code[labels]
        balance = (1 / np.bincount(labels))[labels, None] / len(languages)
        weights = weights.astype(np.float32)
        for step in range(steps):
            pull = balance * bits / (1 + np.exp(np.clip(bits * (x @ weights + intercepts), -30, 30)))
            rate = 60 / (1 + step / 200)
            weights += rate * (x.T @ pull.astype(np.float32) - 1e-5 * weights)
            intercepts += rate * pull.sum(axis=0) / 10
    return LanguageCoder(languages, code, weights, intercepts)


def identify(docs: DataFrame, coder: LanguageCoder, gap: float = 0.1) -> DataFrame:
    """Add lang_pred, score (0 to 1) and ambiguous to every row of ``docs``.

    ``ambiguous`` marks texts whose best two languages are less than ``gap``
    apart. Null texts and texts without a letter, and all texts if no language
    was learnt, are ``und`` with score 0 and not ambiguous.
    """

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0, "ambiguous": False}, index=range(len(texts)))
        known = [i for i, t in enumerate(texts) if t and LETTER.search(t)] if coder.languages else []
        for start in range(0, len(known), 256):
            rows = known[start : start + 256]
            best, score, second = coder.decode(np.array([ngram_profile(texts.iloc[i]) for i in rows]))
            out.loc[rows, "lang_pred"] = [coder.languages[b] for b in best]
            out.loc[rows, "score"] = score
            out.loc[rows, "ambiguous"] = score - second < gap
        return out

    found = docs.select("*", predict("text").alias("_found"))
    return found.select(*docs.columns, "_found.lang_pred", "_found.score", "_found.ambiguous")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from three of four folds."""
    docs = documents(spark, folder).withColumn("held_out", fold(F.col("doc_id"), 4) == 2)
    coder = fit_languages(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), coder).drop("text")
