"""Personal data in texts, by aggregating the votes of weak labelers.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers
that are certain. Wider patterns propose more spans, such as phone numbers
without a country code or addresses written out with "at" and "dot". Labelers
(pattern, checksum, gazetteer, context, layout) vote on every span.
Expectation-maximisation estimates from all votes how reliable each labeler is,
and so how likely each span is personal. A span classifier learns from those
probabilities, with the spans' shapes as further features, and decides which of
the proposed spans are added.

Texts are read once. The votes and shape of a span form a pattern with few
possible values, and only the number of spans of each pattern reaches the driver.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import documents, materialise

KINDS = ["email", "ip", "card", "phone"]
EMAIL, IP, CARD, PHONE = range(4)

# Strict patterns. What can follow a run never belongs to it, so the possessive ones match like greedy ones.
MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
FOUR_NUMBERS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
LONG_NUMBER = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
INTERNATIONAL = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

# Wider patterns: addresses written out, and digits in groups that touch no letter.
WRITTEN_DOMAIN = re.compile(r"(?:\x20at\x20|\x20?[(\[]at[)\]]\x20?)[A-Za-z0-9-]+(?:(?:\x20dot\x20|\x20?[(\[]dot[)\]]\x20?|\.)[A-Za-z0-9-]+)+")
DIGIT_GROUPS = re.compile(r"(?<![\w.+-])\(?[0-9](?:[\x20()./-]{0,2}[0-9])++(?![\w@])")
DIGITS = re.compile("[0-9]+")

# Common top-level domains.
DOMAINS = frozenset("com org net edu gov info io eu uk us de at ch fr be es mx ar it nl gr pt pl se".split())
# First digits of payment cards.
ISSUERS = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65", "35")
# Words before a span that speak for its kind, and words that speak against any, in English, German, French and Spanish.
CUES = [
    frozenset("mail email e-mail contact kontakt write schreib courriel correo".split()),
    frozenset("ip host address adresse server login".split()),
    frozenset("card visa mastercard amex credit karte kreditkarte carte tarjeta".split()),
    frozenset(
        "phone telephone tel call mobile cell fax telefon handy anrufen téléphone appeler portable teléfono llamar móvil".split()
    ),
]
AGAINST = frozenset(
    "order invoice isbn issn version page part serial item ref copyright bestellung rechnung seite commande facture "
    "numéro pedido factura página".split()
)
CONTEXT_CHARS = 40
# Digit counts of the groups of usual phone and card numbers, and of dates and spans of years.
PHONE_LAYOUTS = {(3, 3, 4), (3, 4), (2, 2, 2, 2, 2), (3, 3, 3), (4, 3, 3), (3, 2, 2, 2), (2, 4, 4), (5, 6), (4, 6)}
CARD_LAYOUTS = {(4, 4, 4, 4), (4, 6, 5), (16,), (15,)}
DATE_LAYOUTS = {(4, 4), (4, 2, 2), (2, 2, 4), (1, 2, 4), (2, 1, 4), (1, 1, 4), (8,)}

LABELERS = 5
SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.string())])


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def addresses(text: str, domain: re.Pattern) -> Iterator[tuple[int, int]]:
    """Spans of a name of mail characters and a ``domain`` after it, leftmost first, in linear time."""
    last = 0
    for found in domain.finditer(text):
        start = found.start()
        while start > last and text[start - 1] in MAIL_NAME:
            start -= 1
        if start < found.start():
            last = found.end()
            yield start, last


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of what the strict patterns find, by kind and start."""
    spans = [(EMAIL, *span) for span in addresses(text, MAIL_DOMAIN)] if "@" in text else []
    for m in FOUR_NUMBERS.finditer(text):
        numbers = [n.lstrip("0") for n in m[0].split(".")]
        if all(len(n) < 4 and int(n or 0) <= 255 for n in numbers):
            spans.append((IP, *m.span()))
    for m in LONG_NUMBER.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                spans.append((CARD, *m.span()))
    for m in INTERNATIONAL.finditer(text) if "+" in text else ():
        if 8 <= sum(map(len, DIGITS.findall(m[0]))) <= 15:
            spans.append((PHONE, *m.span()))
    return spans


def proposed_spans(text: str, certain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(kind, start, end) of what the wider patterns find outside the certain spans."""
    spans = [(EMAIL, *span) for span in addresses(text, WRITTEN_DOMAIN)] if "dot" in text or "at)" in text or "at]" in text else []
    for m in DIGIT_GROUPS.finditer(text):
        count = sum(map(len, DIGITS.findall(m[0]))) if m.end() - m.start() >= 7 else 0
        if 7 <= count <= 19:
            spans.append((PHONE if count < 14 else CARD, *m.span()))
    starts = sorted(start for _, start, _ in certain)
    reached = list(accumulate((end for _, _, end in sorted(certain, key=lambda s: s[1])), max))

    def free(start: int, end: int) -> bool:
        before = bisect_left(starts, end)  # certain spans that start before this one ends
        return not before or reached[before - 1] <= start

    return [s for s in spans if free(*s[1:])]


def votes(text: str, kind: int, start: int, end: int, certain: bool) -> str:
    """The labelers' votes (1 for, -1 against, 0 neither) and the span's shape, as numbers in a text."""
    span = text[start:end]
    groups = DIGITS.findall(span)
    digits, layout = "".join(groups), tuple(map(len, groups))
    checksum = gazetteer = form = 0
    if kind == EMAIL:
        gazetteer = 1 if re.split(r"[^a-z]", span.lower())[-1 if span[-1].isalpha() else -2] in DOMAINS else -1
    elif kind == CARD:
        checksum = 1 if luhn(digits) else -1
        gazetteer = 1 if digits.startswith(ISSUERS) else -1
        form = 1 if layout in CARD_LAYOUTS else -1
    elif kind == PHONE:
        gazetteer = 1 if span[0] in "+(0" else -1
        form = -1 if layout in DATE_LAYOUTS else int(layout in PHONE_LAYOUTS or layout[1:] in PHONE_LAYOUTS)
    before = set(re.findall(r"[\w-]+", text[max(0, start - CONTEXT_CHARS) : start].lower())[-4:])
    context = -1 if before & AGAINST else int(bool(before & CUES[kind]))
    return " ".join(map(str, [kind, int(certain), checksum, gazetteer, context, form, min(len(digits), 20), min(len(groups), 6)]))


def read_spans(docs: DataFrame) -> DataFrame:
    """doc_id with the certain and the proposed spans of each whole text; null texts have none."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                certain = certain_spans(text)
                for column, spans in zip(columns, (certain, proposed_spans(text, certain))):
                    rows = [(*s, votes(text, *s, certain=spans is certain)) for s in spans]
                    column.append([dict(zip(["kind", "start", "end", "pattern"], row)) for row in rows])
            arrays = [batch.column("doc_id"), *(pa.array(c, pa.list_(SPAN)) for c in columns)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "certain", "proposed"])

    span = "array<struct<kind int, start int, end int, pattern string>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, f"doc_id long, certain {span}, proposed {span}")


def label_probabilities(kinds: np.ndarray, cast: np.ndarray, certain: np.ndarray, n: np.ndarray, steps: int = 50) -> np.ndarray:
    """How likely spans of each pattern are personal, by expectation-maximisation over the labelers' votes.

    ``cast`` has one column per labeler. A labeler's reliability is how often it
    votes each way on personal and on other spans. Two made-up votes of each
    kind, more for agreement, keep reliabilities sensible where spans are few.
    Certain spans stay personal.
    """
    agree = np.array([[4.0, 2.0, 1.0], [1.0, 2.0, 4.0]])  # other and personal spans by vote -1, 0 and 1
    chance = np.where(certain, 1.0, np.clip(0.3 + 0.2 * cast.sum(axis=1), 0.05, 0.95))
    for _ in range(steps):
        log_odds = np.zeros(len(n))
        for kind in range(len(KINDS)):
            own = (kinds == kind) & ~certain
            log_odds[own] = np.log((n[own] @ chance[own] + 1) / (n[own] @ (1 - chance[own]) + 2))
        for votes_cast in cast.T:
            counts = agree.copy()
            for vote in (-1, 0, 1):
                those = votes_cast == vote
                counts[:, vote + 1] += n[those] @ (1 - chance[those]), n[those] @ chance[those]
            share = np.log(counts / counts.sum(axis=1, keepdims=True))
            log_odds += (share[1] - share[0])[votes_cast + 1]
        chance = np.where(certain, 1.0, 1 / (1 + np.exp(-np.clip(log_odds, -30, 30))))
    return chance


def fit_spans(x: np.ndarray, chance: np.ndarray, n: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression on probable labels, by Newton's method with a small ridge."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = x.T @ (x * (n * p * (1 - p))[:, None]) + np.eye(x.shape[1])
        weights += np.clip(np.linalg.solve(curve, x.T @ (n * (chance - p)) - weights), -3, 3)
    return weights


def personal_patterns(spans: DataFrame, least: float) -> list[str]:
    """Patterns of proposed spans that the classifier takes for personal data with a probability of ``least``."""
    every = spans.select(F.explode(F.concat("certain", "proposed")).alias("span"))
    counts = every.groupBy("span.pattern").count().orderBy("pattern").collect()
    if not counts:
        return []
    table = np.array([[int(v) for v in row.pattern.split()] for row in counts])
    n = np.array([row["count"] for row in counts], float)
    kinds, cast, shape = table[:, 0], table[:, 1 : 1 + LABELERS], table[:, 1 + LABELERS :]
    certain = cast[:, 0] == 1
    chance = label_probabilities(kinds, cast[:, 1:], certain, n)
    # Whether a span is certain is no feature, or the classifier could not carry over what it learns from those.
    x = np.column_stack([np.eye(len(KINDS))[kinds], cast[:, 1:], shape / 10])
    score = 1 / (1 + np.exp(-(x @ fit_spans(x, chance, n))))
    sure = (np.minimum(score, chance) >= least) & ~certain
    return [row.pattern for row, yes in zip(counts, sure) if yes]


def find_personal_data(docs: DataFrame, least: float = 0.9) -> DataFrame:
    """doc_id, certain and added spans (kind, start, end) of every row of ``docs`` (doc_id, text; others are ignored).

    Starts and ends count code points, the end excluded. Spans are in order of
    kind (see ``KINDS``) and start. Null and empty texts have none; repeated rows
    are judged alike.
    """
    spans = materialise(read_spans(docs), "personal-spans")
    patterns = personal_patterns(spans, least)
    added = F.filter("proposed", lambda s: s["pattern"].isin(patterns))

    def places(column) -> Column:
        return F.array_sort(F.transform(column, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))

    return spans.select("doc_id", places("certain").alias("certain"), places(added).alias("added"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and a list of the personal data of every document."""
    found = find_personal_data(documents(spark, folder))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select(
        "doc_id",
        *map(count, range(len(KINDS))),
        F.sha2(listed("certain"), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("certain", "added"))).alias("spans"),
    )
