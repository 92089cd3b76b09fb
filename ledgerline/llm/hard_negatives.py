"""Hard negatives for contrastive training, found with the threshold algorithm.

Vectors are split into blocks. A block keeps one list per dimension, sorted by
value. For an anchor the lists are read from their best end, by the sign of the
anchor's component, all to the same depth; each row met is scored in full. No
row below that depth can score more than the threshold, the score of a row made
of the values at that depth. Reading stops once the threshold lies strictly
below the kth best score of every window asked for, so that ties are complete.

Anchors meet the rows in a grid of (block of rows, part of the anchors), both of
bounded size, and the best rows of all blocks are merged in Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import materialise

# Vector components in a block of rows, and in a part of the anchors.
BLOCK_CELLS = 1 << 20
FIRST_DEPTH = 32


class SortedLists:
    """The vectors of one block with one list per dimension, sorted by value."""

    def __init__(self, codes: np.ndarray):
        largest = float(np.abs(codes).max(initial=0))
        # Products and sums of doubles are exact below 2**53, and much faster than those of long integers.
        self.kind = np.float64 if largest * largest * codes.shape[1] < 2**53 else np.int64
        self.codes = codes.astype(self.kind)
        by_dimension = np.ascontiguousarray(self.codes.T)
        self.order = np.argsort(by_dimension, axis=1, kind="stable").astype(np.int32)
        self.values = np.take_along_axis(by_dimension, self.order, axis=1)

    def read(self, anchor: np.ndarray, finished: Callable[[np.ndarray, int], bool]) -> tuple[np.ndarray, np.ndarray]:
        """Rows met and the scores of all rows (the lowest number for rows not met) once ``finished(scores, threshold)``."""
        anchor, count = anchor.astype(self.kind), len(self.codes)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        scores = np.full(count, np.iinfo(np.int64).min)
        met = np.zeros(count, bool)
        if not len(up) and not len(down):  # every row scores 0, and no list tells rows apart
            return np.ones(count, bool), np.zeros(count, np.int64)
        depth = 0
        while depth < count and not met.all():
            deeper = min(count, max(FIRST_DEPTH, 2 * depth))
            before = met.copy()
            met[self.order[up, count - deeper : count - depth]] = True
            met[self.order[down, depth:deeper]] = True
            fresh = np.flatnonzero(met & ~before)
            scores[fresh] = self.codes[fresh] @ anchor
            threshold = anchor[up] @ self.values[up, count - deeper] + anchor[down] @ self.values[down, deeper - 1]
            if finished(scores, int(threshold)):
                break
            depth = deeper
        return met, scores


def best(ids: np.ndarray, scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` allowed rows with the highest scores, ties by smaller id."""
    rows = np.flatnonzero(allowed)
    if len(rows) > k:
        rows = rows[scores[rows] >= np.partition(scores[rows], -k)[-k]]
    return rows[np.lexsort((ids[rows], -scores[rows]))][:k]


def complete(scores: np.ndarray, k: int, threshold: int) -> bool:
    """Whether ``k`` of the scores lie strictly above the threshold."""
    return int((scores > threshold).sum()) >= k


def matrix(codes: Iterable, dimensions: int) -> np.ndarray:
    rows = np.zeros((len(codes), dimensions), np.int64)
    for row, code in zip(rows, codes):
        row[: len(code)] = code
    return rows


def quantised(vectors: DataFrame, steps: int = 256) -> DataFrame:
    """vec_id, label and codes, ``floor(steps * component)``, of every row that can take part.

    Rows with a null id, label, vector or component, or a component that is not
    finite, do not. Of rows repeated under one id that with the smallest label,
    then codes, counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    codes = F.transform("embedding", lambda x: F.floor(x.cast("double") * steps)).alias("codes")
    rows = usable.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), codes).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.codes")


def best_positives(lists: SortedLists, ids, labels, anchors: pd.DataFrame, points: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best other rows of each anchor's own label in one block."""
    found = []
    for anchor_id, label, point in zip(anchors["anchor_id"], anchors["label"], points):
        allowed = (labels == label) & (ids != anchor_id)
        met, scores = lists.read(point, lambda scores, threshold: complete(scores[allowed], k, threshold))
        found += [(anchor_id, ids[i], scores[i]) for i in best(ids, scores, met & allowed, k)]
    return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"])


def best_negatives(
    lists: SortedLists, ids, labels, anchors: pd.DataFrame, points: np.ndarray, k: int, lowest: int
) -> pd.DataFrame:
    """The ``k`` best rows of other labels in the window below each positive of each anchor, in one block."""
    found = []
    for anchor_id, label, positives, point in zip(anchors["anchor_id"], anchors["label"], anchors["positives"], points):
        windows = {int(p["positive_score"]): [] for p in positives if p["positive_score"] >= 0}
        others = labels != label

        def inside(scores: np.ndarray, top: int) -> np.ndarray:
            return others & (scores <= top) & (100 * scores >= lowest * top)

        def finished(scores: np.ndarray, threshold: int) -> bool:
            return all(
                100 * threshold < lowest * top or (threshold < top and complete(scores[inside(scores, top)], k, threshold))
                for top in windows
            )

        if not windows:
            continue
        met, scores = lists.read(point, finished)
        scores = np.where(met, scores, -1)  # below every window
        for top in windows:
            windows[top] = best(ids, scores, inside(scores, top), k)
        for p in positives:
            for i in windows.get(int(p["positive_score"]), ()):
                found.append((anchor_id, p["positive_id"], ids[i], p["positive_score"], scores[i]))
    return pd.DataFrame(found, columns=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])


def search(rows: DataFrame, anchors: DataFrame, find: Callable[..., pd.DataFrame], schema: str) -> DataFrame:
    """``find`` on every pair of a block of ``rows`` and a part of ``anchors`` (anchor_id, label, codes and more)."""
    sizes = rows.agg(F.count("*").alias("n"), F.max(F.size("codes")).alias("width")).first()
    width = max(sizes.width or 1, 1)
    blocks = -(-sizes.n * width // BLOCK_CELLS) or 1
    parts = -(-anchors.count() * width // BLOCK_CELLS) or 1

    def numbered(key: str, count: int, salt: int) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(count))

    def copies(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    left = rows.withColumn("block", numbered("vec_id", blocks, 0)).withColumn("part", copies(parts))
    right = anchors.withColumn("part", numbered("anchor_id", parts, 1)).withColumn("block", copies(blocks))

    def in_cell(block: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        if block.empty or part.empty:
            return find(SortedLists(np.zeros((0, 1), np.int64)), *[np.zeros(0)] * 2, part.iloc[:0], [])
        lists = SortedLists(matrix(block["codes"], width))
        return find(lists, block["vec_id"].to_numpy(), block["label"].to_numpy(), part, matrix(part["codes"], width))

    return left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInPandas(in_cell, schema)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, lowest: int = 80
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score nearly as high.

    ``vectors`` has vec_id, embedding and label; other columns are ignored.
    ``is_anchor`` is a condition on vec_id. A score is the inner product of the
    codes of :func:`quantised`, as a 64-bit integer; shorter vectors count as
    filled up with zeros. A negative has another label and at least ``lowest``
    percent of the positive's score, and not more than it. Ties go to the smaller
    vec_id. Anchors without positives or negatives give no rows.
    """
    rows = materialise(quantised(vectors), "vector-codes")
    anchors = rows.where(is_anchor).withColumnRenamed("vec_id", "anchor_id")

    def find_positives(*cell) -> pd.DataFrame:
        return best_positives(*cell, k=positives)

    def find_negatives(*cell) -> pd.DataFrame:
        return best_negatives(*cell, k=negatives, lowest=lowest)

    near = search(rows, anchors, find_positives, "anchor_id long, positive_id long, positive_score long")
    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = near.withColumn("nth", F.row_number().over(by_score)).where(F.col("nth") <= positives)
    listed = chosen.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = materialise(anchors.join(listed, "anchor_id"), "anchors")

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    hard = search(rows, asking, find_negatives, schema)
    by_score = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = hard.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
