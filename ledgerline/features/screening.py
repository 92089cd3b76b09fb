"""Screening of a feature matrix: which columns are worth modelling.

Features that are mostly null, constant, or that repeat another feature are
dropped. Two passes read the matrix: one aggregate for shares of nulls and
ranges, and one that adds up, per task, the sums from which the correlations of
all pairs follow. Only those sums, one row per pair of columns, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.aggregates import as_double

PAIR_SUMS = ["n", "x", "xx", "xy"]


@dataclass(frozen=True)
class Screened:
    """Verdict on one feature: ``reason`` is null if it is kept, ``twin`` the feature it repeats."""

    feature: str
    null_share: float | None
    reason: str | None = None
    twin: str | None = None


def correlations(columns: DataFrame, means: Sequence[float], scales: Sequence[float]) -> np.ndarray:
    """Pearson correlation of every two columns over the rows where both have a value; NaN where undefined.

    ``means`` and ``scales`` bring the columns near to 0 and 1 first, so that
    their squares can be added up without loss.
    """
    width, shift, scale = len(means), np.array(means), np.array(scales)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(PAIR_SUMS), width, width))
        low, high = np.full((width, width), np.inf), np.full((width, width), -np.inf)
        for batch in batches:
            values = (batch.to_numpy(float) - shift) / scale
            present = ~np.isnan(values)
            filled, there = np.where(present, values, 0.0), present.astype(float)
            sums += [there.T @ there, filled.T @ there, (filled**2).T @ there, filled.T @ filled]
            for other in range(width):  # ranges of all columns over the rows where this one has a value
                beside = values[present[:, other]]
                low[:, other] = np.fmin(low[:, other], np.fmin.reduce(beside, axis=0, initial=np.inf))
                high[:, other] = np.fmax(high[:, other], np.fmax.reduce(beside, axis=0, initial=-np.inf))
        first, second = np.indices((width, width)).reshape(2, -1)
        parts = dict(zip(PAIR_SUMS, sums.reshape(len(PAIR_SUMS), -1)))
        yield pd.DataFrame({"i": first, "j": second, **parts, "low": low.ravel(), "high": high.ravel()})

    schema = "i int, j int, " + ", ".join(f"{s} double" for s in PAIR_SUMS) + ", low double, high double"
    totals = (
        columns.mapInPandas(add_up, schema)
        .groupBy("i", "j")
        .agg(*[F.sum(s).alias(s) for s in PAIR_SUMS], F.min("low").alias("low"), F.max("high").alias("high"))
    )
    table = {name: np.full((width, width), np.nan) for name in [*PAIR_SUMS, "low", "high"]}
    for row in totals.collect():
        for name, values in table.items():
            values[row.i, row.j] = row[name]
    n, x, xx, xy = (table[s] for s in PAIR_SUMS)
    varies = table["low"] < table["high"]
    spread = np.sqrt(np.maximum(n * xx - x * x, 0))
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(varies & varies.T, (n * xy - x * x.T) / (spread * spread.T), np.nan)


def screen_features(matrix: DataFrame, exclude: Sequence[str], most_nulls: float = 0.95, alike: float = 0.95) -> list[Screened]:
    """A verdict on every numeric feature of ``matrix`` but the columns in ``exclude``, in judging order.

    Shorter names are judged first, so plain features come before those derived
    from them. A feature goes if at least ``most_nulls`` of its values are null,
    if all others are equal, or if its correlation with a feature kept before is
    at least ``alike`` in absolute value. NaN counts as null. The matrix is read
    twice: pass a stored one.
    """
    features = sorted((c for c in matrix.columns if c not in exclude), key=lambda c: (len(c), c))
    names = [f"f{i}" for i in range(len(features))]
    columns = matrix.select(*[as_double(F.col(f"`{f}`")).alias(n) for f, n in zip(features, names)])
    measures = {"n": F.count, "low": F.min, "high": F.max, "mean": F.avg}
    totals = columns.agg(F.count("*").alias("rows"), *[m(n).alias(f"{k}_{n}") for n in names for k, m in measures.items()]).first()

    verdicts = {}
    for feature, name in zip(features, names):
        share = 1 - totals[f"n_{name}"] / totals.rows if totals.rows else None
        reason = "nulls" if share is not None and share >= most_nulls else None
        if reason is None and totals[f"low_{name}"] == totals[f"high_{name}"]:
            reason = "constant"
        verdicts[feature] = Screened(feature, share, reason)

    judged = [(f, n) for f, n in zip(features, names) if verdicts[f].reason is None]
    if judged:
        means = [totals[f"mean_{n}"] for _, n in judged]
        scales = [totals[f"high_{n}"] - totals[f"low_{n}"] for _, n in judged]
        matches = np.abs(correlations(columns.select(*[n for _, n in judged]), means, scales)) >= alike
        kept: list[int] = []
        for i, (feature, _) in enumerate(judged):
            twin = next((k for k in kept if matches[i, k]), None)
            if twin is None:
                kept.append(i)
            else:
                verdicts[feature] = Screened(feature, verdicts[feature].null_share, "correlated", judged[twin][0])
    return [verdicts[f] for f in features]
