"""Order-dependent operators that never put a whole table into one task.

Spark runs a window without ``partitionBy`` in a single task, and a window
partitioned by a hot key (one account can hold a large share of all loans)
in a single task per key. The operators here use *bucket and carry* instead:

1. Rows get a block key that rises with the order, so each block is a
   contiguous run of the order and holds a bounded number of rows.
2. Blocks are summarised (counts, sums, last values), which is small.
3. Prefix results over the block summaries are computed in two levels: per
   coarse bucket in one small task, then within each bucket in parallel.
4. The carried value is joined back and combined with a window that runs
   only within a block.

Date-ordered features have an even cheaper form: every loan on one date
shares its date, so a per-date summary (bounded by the calendar, not by the
data) replaces the row-level window entirely.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.calendar import clock_micros, seconds_between
from ledgerline.session import ensure_checkpoint_dir

UNBOUNDED = Window.unboundedPreceding
# Largest summary (rows) that is broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def exclusive_prefix(
    df: DataFrame,
    sums: Sequence[str],
    order_by: Sequence[str],
    coarse: str,
    partition_by: Sequence[str] = (),
    maxes: Sequence[str] = (),
    mins: Sequence[str] = (),
) -> DataFrame:
    """Add ``<c>_before``: the sum (or max, min) of ``c`` over earlier rows.

    Rows are ordered by ``order_by`` within ``partition_by``; ``coarse`` must
    be a column that does not decrease along that order (for example the
    hour of a timestamp). Totals per coarse bucket are prefix-combined in a
    window whose size is the number of buckets; rows within one bucket are
    prefix-combined in parallel, one bucket per window partition.
    Sums start from 0; max and min are null when no earlier row has a value.
    """
    part = list(partition_by)
    totals = df.groupBy(*part, coarse).agg(
        *[F.sum(c).alias(c) for c in sums],
        *[F.max(c).alias(c) for c in maxes],
        *[F.min(c).alias(c) for c in mins],
    )
    over_buckets = Window.partitionBy(*part).orderBy(coarse).rowsBetween(UNBOUNDED, -1)
    carried = totals.select(
        *part,
        coarse,
        *[F.coalesce(F.sum(c).over(over_buckets), F.lit(0)).alias(f"_carry_{c}") for c in sums],
        *[F.max(c).over(over_buckets).alias(f"_carry_{c}") for c in maxes],
        *[F.min(c).over(over_buckets).alias(f"_carry_{c}") for c in mins],
    )
    within = Window.partitionBy(*part, coarse).orderBy(*_cols(order_by)).rowsBetween(UNBOUNDED, -1)
    local = df.select(
        "*",
        *[F.coalesce(F.sum(c).over(within), F.lit(0)).alias(f"_local_{c}") for c in sums],
        *[F.max(c).over(within).alias(f"_local_{c}") for c in maxes],
        *[F.min(c).over(within).alias(f"_local_{c}") for c in mins],
    )
    joined = local.join(carried, [*part, coarse], "inner")
    out = joined.select(
        *df.columns,
        *[(F.col(f"_carry_{c}") + F.col(f"_local_{c}")).alias(f"{c}_before") for c in sums],
        *[F.greatest(f"_carry_{c}", f"_local_{c}").alias(f"{c}_before") for c in maxes],
        *[F.least(f"_carry_{c}", f"_local_{c}").alias(f"{c}_before") for c in mins],
    )
    return out


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return the stored copy.

    The input is cached while it is written, because a checkpoint would
    otherwise compute it twice (once to count, once to save); the cache is
    released as soon as the stored copy exists.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def number_rows(
    df: DataFrame, order_by: Sequence[str], block_by: Sequence[str], coarse: Column, id_col: str
) -> DataFrame:
    """Add ``id_col``: the zero-based position of each row in ``order_by`` order.

    ``block_by`` groups rows into blocks that are contiguous runs of the
    order (a coarsening of its leading columns), and ``coarse`` is a
    function of the block columns that does not decrease along the order.
    Block sizes are prefix-summed in two levels and joined back; the row
    number itself runs only inside one block. The result does not depend on
    how the input is partitioned.
    """
    blocks = list(block_by)
    counts = df.groupBy(*blocks).agg(F.count(F.lit(1)).alias("n")).withColumn("_coarse", coarse)
    # The block summary (one row per block) feeds both prefix levels. Writing
    # it once to the shared checkpoint folder stops the full input from being
    # shuffled again for each use.
    counts = checkpointed(counts)
    offsets = exclusive_prefix(counts, ["n"], blocks, "_coarse").select(*blocks, "n_before")
    # Broadcast the offsets only when the materialised summary is provably
    # small; a larger one is joined with a shuffle instead.
    if counts.count() <= BROADCAST_MAX_ROWS:
        offsets = F.broadcast(offsets)
    # Columns that a block has in common need no comparing within it.
    w = Window.partitionBy(*blocks).orderBy(*_cols([c for c in order_by if c not in blocks] or order_by))
    return (
        df.join(offsets, blocks, "inner")
        .withColumn(id_col, F.col("n_before") + F.row_number().over(w) - F.lit(1))
        .drop("n_before")
    )


def previous_date_gaps(
    df: DataFrame, date_col: str, id_col: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Per ``(partition, date)``: the smallest id and the previous date with rows.

    Over rows ordered by ``(date, id)`` the previous row of the first row of a
    date is the last row of the previous date present; every later row of the
    same date has a previous row on the same date. The summary has one row
    per distinct (partition, date), so even the hottest key spans at most
    one row per calendar day. Timestamps have no such bound: their summary is
    written once and carried from day to day.
    """
    part = list(partition_by)
    per_date = (
        df.where(F.col(date_col).isNotNull())
        .groupBy(*part, date_col)
        .agg(F.min(id_col).alias("_first_id"))
    )
    if not isinstance(df.schema[date_col].dataType, T.DateType):
        days = per_date.withColumn("_day", F.to_date(date_col)).withColumn("_prev", F.col(date_col))
        before = exclusive_prefix(checkpointed(days), [], [date_col], "_day", part, maxes=["_prev"])
        return before.withColumnRenamed("_prev_before", "_prev_date").drop("_day", "_prev")
    w = Window.partitionBy(*part).orderBy(date_col)
    return per_date.withColumn("_prev_date", F.lag(date_col).over(w))


def seconds_since_previous(
    df: DataFrame, date_col: str, id_col: str, partition_by: Sequence[str] = (), out: str = "seconds"
) -> DataFrame:
    """Seconds since the previous row in ``(date, id)`` order, within ``partition_by``.

    The first row gets null, later rows on the same date 0, and rows with a
    null date null (they are skipped by the order). No row-level window runs:
    a per-date summary is joined back on ``(partition, date)``.
    """
    part = list(partition_by)
    gaps = previous_date_gaps(df, date_col, id_col, part)
    joined = df.join(gaps, [*part, date_col], "left")
    seconds = (
        F.when(F.col(date_col).isNull(), F.lit(None).cast("double"))
        .when(F.col(id_col) != F.col("_first_id"), F.lit(0.0))
        .otherwise(seconds_between(F.col("_prev_date"), F.col(date_col)))
    )
    return joined.withColumn(out, seconds).drop("_first_id", "_prev_date")


def date_order_key(date_col: Column, id_col: Column) -> Column:
    """One number that sorts like ``(date, id)``, for dates and timestamps.

    A decimal keeps ``min_by``/``max_by`` on hash aggregation (a struct
    ordering would force sort aggregation) and has room for every date of
    the years 1 to 9999 and every id from 0 on.
    """
    above_ids = F.lit(Decimal(10**19))
    return clock_micros(date_col).cast("decimal(18,0)") * above_ids + id_col.cast("decimal(19,0)")


def block_of(id_col: Column, block_size: int) -> Column:
    """Block number of a dense id: contiguous runs of ``block_size`` ids."""
    return F.floor(id_col / F.lit(block_size)).cast("long")
