"""Per-user features over the shared event table: the primitives are not loan-specific."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import aggregates as A
from ledgerline.functions import calendar as C
from ledgerline.sources.tables import read_table

# Width of the time blocks that bound one window partition of a user's events.
EVENT_BLOCK_MICROS = 86_400_000_000


def _micros(ts: Column) -> Column:
    """Microseconds since the epoch of a timestamp without time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def events_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """One row of features per user, from the same primitives as the loan features."""
    events = read_table(spark, root, "events").where(F.col("user_id").isNotNull())
    ts = F.col("ts")
    value = F.col("value")
    hour = F.hour(ts)
    return events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.max(A.as_double(value)).alias("max_value"),
        A.mean(value).alias("mean_value"),
        F.min(A.as_double(value)).alias("min_value"),
        A.mode(F.col("event_type")).alias("mode_event_type"),
        A.num_unique(F.col("event_type")).alias("num_event_types"),
        A.mode(hour).cast("int").alias("mode_hour"),
        A.num_unique(hour).alias("num_hours"),
        A.percent_true(C.is_weekend(ts)).alias("weekend_share"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
    )


def events_gap_stats(spark: SparkSession, root: str, block_micros: int = EVENT_BLOCK_MICROS) -> DataFrame:
    """Statistics of the gaps between a user's consecutive events (seconds, microsecond precision).

    Gaps inside one (user, day) block come from a window over that block
    only; the gap into a block comes from the previous non-empty block's
    last time, carried over a per-block summary. A busy user therefore
    never sorts in a single task.
    """
    events = read_table(spark, root, "events").where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    rows = events.select("user_id", _micros(F.col("ts")).alias("_us"))
    rows = rows.withColumn("_blk", F.floor(F.col("_us") / F.lit(block_micros)).cast("long"))
    inner = Window.partitionBy("user_id", "_blk").orderBy("_us")
    within = rows.select("user_id", (F.col("_us") - F.lag("_us").over(inner)).alias("_gap")).where(
        F.col("_gap").isNotNull()
    )
    blocks = rows.groupBy("user_id", "_blk").agg(F.min("_us").alias("_lo"), F.max("_us").alias("_hi"))
    across = blocks.select(
        "user_id", (F.col("_lo") - F.lag("_hi").over(Window.partitionBy("user_id").orderBy("_blk"))).alias("_gap")
    ).where(F.col("_gap").isNotNull())
    gaps = within.unionByName(across).select("user_id", (F.col("_gap").cast("double") / 1e6).alias("_gap"))
    stats = gaps.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.min("_gap").alias("min_gap"),
        F.avg("_gap").alias("mean_gap"),
        F.max("_gap").alias("max_gap"),
    )
    users = rows.select("user_id").distinct()
    out = users.join(stats, "user_id", "left")
    return out.select(
        "user_id", F.coalesce(F.col("gaps"), F.lit(0)).cast("long").alias("gaps"), "min_gap", "mean_gap", "max_gap"
    )
