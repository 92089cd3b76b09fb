"""Income history: merging income reports into the customer master, as-of lookups.

A report wins over another when it has a later ``effective_date``, then a
later ``reported_at``, then a larger ``report_id``. "Latest by that key" is
associative, commutative and idempotent, so merging reports in any order,
in any batches, or twice gives the same master. The batch merge and the
streaming merge share :func:`merge_reports`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MASTER_COLUMNS = ["customer_ID", "annual_income", "income_from", "effective_date"]
# Extra columns kept in the merge state so later batches can be compared.
STATE_COLUMNS = [*MASTER_COLUMNS, "reported_at", "report_id"]


def winning_reports(reports: DataFrame) -> DataFrame:
    """One row per customer: its latest report by (effective_date, reported_at, report_id)."""
    win = F.max(F.struct("effective_date", "reported_at", "report_id", "annual_income")).alias("w")
    return reports.groupBy("customer_ID").agg(win).select(
        "customer_ID",
        F.col("w.annual_income").alias("annual_income"),
        F.col("w.effective_date").alias("effective_date"),
        F.col("w.reported_at").alias("reported_at"),
        F.col("w.report_id").alias("report_id"),
    )


def initial_state(borrowers: DataFrame) -> DataFrame:
    """Merge state of a master that has seen no report yet."""
    return borrowers.select(
        "customer_ID",
        "annual_income",
        F.lit("master").alias("income_from"),
        F.lit(None).cast("date").alias("effective_date"),
        F.lit(None).cast("timestamp").alias("reported_at"),
        F.lit(None).cast("long").alias("report_id"),
    )


def merge_reports(state: DataFrame, reports: DataFrame) -> DataFrame:
    """Upsert ``reports`` into a merge ``state`` (see :data:`STATE_COLUMNS`).

    A customer's row changes only when a report beats the one applied
    before; customers only in the reports are inserted. One full outer join
    of the state with the per-customer winners of the batch.
    """
    new = winning_reports(reports).select(
        "customer_ID", F.struct("effective_date", "reported_at", "report_id", "annual_income").alias("_new")
    )
    old = state.select(
        "customer_ID",
        F.struct("effective_date", "reported_at", "report_id", "annual_income").alias("_old"),
        F.col("annual_income").alias("_old_income"),
        F.col("income_from").alias("_old_from"),
    )
    j = old.join(new, "customer_ID", "full_outer")
    old_is_report = F.col("_old_from") == F.lit("report")
    take_new = F.col("_new").isNotNull() & (
        F.col("_old").isNull() | ~F.coalesce(old_is_report, F.lit(False)) | (F.col("_new") > F.col("_old"))
    )
    pick = F.when(take_new, F.col("_new")).otherwise(F.col("_old"))
    return j.select(
        "customer_ID",
        F.when(take_new, F.col("_new.annual_income")).otherwise(F.col("_old_income")).alias("annual_income"),
        F.when(take_new, F.lit("report")).otherwise(F.col("_old_from")).alias("income_from"),
        F.when(take_new | F.coalesce(old_is_report, F.lit(False)), pick.getField("effective_date")).alias(
            "effective_date"
        ),
        F.when(take_new | F.coalesce(old_is_report, F.lit(False)), pick.getField("reported_at")).alias("reported_at"),
        F.when(take_new | F.coalesce(old_is_report, F.lit(False)), pick.getField("report_id")).alias("report_id"),
    )


def income_as_of(loans: DataFrame, reports: DataFrame, date_col: str = "loan_date") -> DataFrame:
    """Attach the report in effect on each loan's date (as-of join by customer).

    Both sides are reduced to one row per (customer, date) first, so a
    customer's ordering spans at most one row per calendar day on each side;
    the last report at or before each loan date is carried forward with a
    window over that bounded set and joined back on (customer, date).
    """
    best = reports.groupBy("customer_ID", F.col("effective_date").alias("_day")).agg(
        F.max(F.struct("reported_at", "report_id", "annual_income")).alias("_r")
    )
    days = loans.select("customer_ID", F.col(date_col).alias("_day")).distinct()
    timeline = best.select("customer_ID", "_day", F.lit(0).alias("_kind"), "_r").unionByName(
        days.select(
            "customer_ID", "_day", F.lit(1).alias("_kind"), F.lit(None).cast(best.schema["_r"].dataType).alias("_r")
        )
    )
    w = Window.partitionBy("customer_ID").orderBy("_day", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    carried = timeline.select(
        "customer_ID", "_day", "_kind", F.last("_r", ignorenulls=True).over(w).alias("_in_effect")
    ).where(F.col("_kind") == 1)
    lookup = carried.select(
        "customer_ID",
        F.col("_day").alias(date_col),
        F.col("_in_effect.report_id").alias("report_id"),
        F.col("_in_effect.annual_income").alias("income_at_loan"),
    )
    return loans.join(lookup, ["customer_ID", date_col], "left")
