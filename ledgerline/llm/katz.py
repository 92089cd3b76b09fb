"""Katz backoff language model over words, two words at a time.

Counts of words and word pairs come from all learning documents. Good-Turing
discounts take a little from pairs seen up to five times, and each previous
word hands what its pairs lost to the words never seen after it, in proportion
to their own probability, so that its probabilities sum to exactly one. The
tables are stored in the shared checkpoint folder and joined with the tokens of
the texts to score: a token takes its pair's probability, or backs off.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import WORD_BREAKS, documents, fold, materialise
from ledgerline.llm.exact_copies import normalised

LARGEST_DISCOUNTED = 5
# Stand for the start and the end of a text among the 64-bit hashes of words.
START, END = 1, 2


def text_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("text_key")


def token_pairs(docs: DataFrame) -> DataFrame:
    """text_key, previous and word for every token: the words of a text, then one end."""
    words = F.filter(F.split(normalised(F.col("text")), f"{WORD_BREAKS}+"), lambda w: w != "")
    tokens = F.concat(F.array(F.lit(START)), F.transform(words, lambda w: F.xxhash64(w)), F.array(F.lit(END)))
    listed = docs.select(text_key(), tokens.alias("tokens"))
    pairs = F.arrays_zip(F.slice("tokens", 1, F.size("tokens") - 1).alias("previous"), F.slice("tokens", 2, F.size("tokens")).alias("word"))
    return listed.select("text_key", F.explode(pairs).alias("pair")).select("text_key", "pair.previous", "pair.word")


def discounts(counted: DataFrame) -> dict[int, float]:
    """Katz's share of a count r that stays, for r up to five.

    Where too few different counts give a share outside (0, 1), half a count is taken instead.
    """
    rows = counted.where(F.col("n") <= LARGEST_DISCOUNTED + 1).groupBy("n").agg(F.count("*").alias("times")).collect()
    times = {r.n: r.times for r in rows}
    last = (LARGEST_DISCOUNTED + 1) * times.get(LARGEST_DISCOUNTED + 1, 0) / max(1, times.get(1, 0))
    shares = {}
    for r in range(1, LARGEST_DISCOUNTED + 1):
        turing = (r + 1) * times.get(r + 1, 0) / (r * max(1, times.get(r, 0)))
        share = (turing - last) / (1 - last) if last != 1 else 0
        shares[r] = share if 0 < share < 1 else 1 - 0.5 / r
    return shares


def discounted(shares: dict[int, float]) -> Column:
    kept = F.col("n").cast("double")
    for r, share in shares.items():
        kept = F.when(F.col("n") == r, share * r).otherwise(kept)
    return kept


@dataclass
class KatzModel:
    """Tables of words, pairs and previous words, with the totals that scoring needs."""

    words: DataFrame  # word, n, probability
    pairs: DataFrame  # previous, word, probability, word_n
    contexts: DataFrame  # previous, backoff
    unknown: float  # probability of any word outside the table, as one event
    train_tokens: int
    vocabulary: int


def fit_katz(docs: DataFrame) -> KatzModel:
    """Count and normalise over all ``docs``; without documents every token is unknown."""
    counted = materialise(token_pairs(docs).groupBy("previous", "word").agg(F.count("*").alias("n")), "pair-counts")
    words = materialise(counted.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    kept = discounted(discounts(words))
    total, size, known = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.sum(kept), F.lit(0.0))).first()
    # At least half a token is left for unknown words, also where no word is rare.
    scale = total + max(0.0, 0.5 - (total - known))
    words = materialise(words.withColumn("probability", kept / scale), "word-probabilities") if total else words.withColumn("probability", F.lit(0.0))
    own = words.select("word", F.col("n").alias("word_n"), F.col("probability").alias("lower"))
    detailed = materialise(counted.withColumn("kept", discounted(discounts(counted))).join(own, "word"), "pairs")
    sums = detailed.groupBy("previous").agg(
        F.sum("n").alias("seen"), F.sum("kept").alias("kept_sum"), F.sum("lower").alias("lower_sum"), F.min("n").alias("rarest")
    )
    # A previous word whose pairs are all frequent lost nothing to discounts: one more token is left for the others.
    whole = F.col("seen") + (F.col("rarest") > LARGEST_DISCOUNTED).cast("int")
    contexts = materialise(
        sums.select("previous", whole.alias("whole"), ((1 - F.col("kept_sum") / whole) / (1 - F.col("lower_sum"))).alias("backoff")),
        "contexts",
    )
    pairs = detailed.join(contexts, "previous").select("previous", "word", (F.col("kept") / F.col("whole")).alias("probability"), "word_n")
    unknown = 1 - known / scale if total else 1.0
    return KatzModel(words, materialise(pairs, "pair-probabilities"), contexts.drop("whole"), unknown, total, size)


def score_katz(docs: DataFrame, model: KatzModel) -> DataFrame:
    """n_tokens, n_known, train_tokens, base_score and score for every row of ``docs``, beside its doc_id.

    base_score uses word counts alone, with half a count added to each. Null
    and empty texts have the end as their only token.
    """
    found = token_pairs(docs).join(model.pairs, ["previous", "word"], "left")
    unseen = F.isnull("probability")
    # One row for all seen pairs of a text, and one for each pair that backs off.
    base = F.log10((F.coalesce("word_n", F.lit(0)) + 0.5) / (model.train_tokens + 0.5 * (model.vocabulary + 1)))
    partly = found.groupBy("text_key", F.when(unseen, F.col("previous")).alias("previous"), F.when(unseen, F.col("word")).alias("word")).agg(
        F.count("*").alias("times"),
        F.sum((F.col("word") == END).cast("int")).alias("ends"),
        F.sum(F.log10("probability")).alias("seen_score"),
        F.sum(base).alias("seen_base"),
    )
    lower = model.words.select("word", F.col("n").alias("word_n"), F.col("probability").alias("lower"))
    looked_up = partly.join(lower, "word", "left").join(model.contexts, "previous", "left")
    backs_off = F.isnotnull("word")
    backed = F.log10(F.coalesce("backoff", F.lit(1.0)) * F.coalesce("lower", F.lit(model.unknown)))
    known = ~backs_off | F.isnotnull("word_n")
    sums = looked_up.groupBy("text_key").agg(
        F.sum("ends").alias("copies"),
        F.sum("times").alias("n_tokens"),
        F.sum(F.when(known, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.when(backs_off, F.col("times") * base).otherwise(F.col("seen_base"))).alias("base_score"),
        F.sum(F.when(backs_off, F.col("times") * backed).otherwise(F.col("seen_score"))).alias("score"),
    )
    # Repeated rows add up under one key; each has one end.
    each = docs.select("doc_id", text_key()).join(sums, "text_key")
    return each.select(
        "doc_id",
        (F.col("n_tokens") / F.col("copies")).cast("long").alias("n_tokens"),
        (F.col("n_known") / F.col("copies")).cast("long").alias("n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") / F.col("copies")).alias("base_score"),
        (F.col("score") / F.col("copies")).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents, learnt from four of five folds."""
    docs = documents(spark, folder)
    held_out = fold(F.col("doc_id"), 5) == 1
    scores = score_katz(docs, fit_katz(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
