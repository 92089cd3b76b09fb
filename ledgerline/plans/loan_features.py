"""Per-loan feature queries: calendar parts, time gaps, running and rolling stats.

Each returns one row per loan. Order-dependent features never window a
whole table or a whole customer in one task; see
:mod:`ledgerline.operators.ordered` and :mod:`ledgerline.operators.running`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import calendar as C
from ledgerline.functions import numeric as N
from ledgerline.operators.holidays import holiday_names, nearest_holiday
from ledgerline.operators.joins import salted_lookup
from ledgerline.operators.ordered import seconds_since_previous
from ledgerline.operators.running import percentile_rank, previous_row, running_stats, trailing_day_stats
from ledgerline.plans import common
from ledgerline.plans.customers import REPORT_CUTOFF, orders_as_loans
from ledgerline.sources.files import stored
from ledgerline.sources.tables import read_table

# Country of the holiday calendar used by the holiday reports.
HOLIDAY_COUNTRY = "US"
# Trailing window of the rolling statistics, in days (the day itself included).
ROLLING_DAYS = 30


def time_since_previous_global(spark: SparkSession, root: str) -> DataFrame:
    """Seconds since the previous loan across all customers, in (date, loan_ID) order."""
    # The gaps between dates and the loans themselves both read the numbered loans, which are stored to be numbered once.
    loans = stored(common.customer_loans(spark, root).select("loan_ID", "customer_ID", "loan_date"), "numbered-loans")
    return seconds_since_previous(loans, "loan_date", "loan_ID").select(
        "loan_ID", "customer_ID", "loan_date", "seconds"
    )


def time_since_previous_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Seconds since the same customer's previous loan, in (date, loan_ID) order."""
    # The gaps between dates and the loans themselves both read the numbered loans, which are stored to be numbered once.
    loans = stored(common.customer_loans(spark, root).select("loan_ID", "customer_ID", "loan_date"), "numbered-loans")
    return seconds_since_previous(loans, "loan_date", "loan_ID", ["customer_ID"]).select(
        "loan_ID", "customer_ID", "loan_date", "seconds"
    )


def orders_time_since_previous(spark: SparkSession, root: str) -> DataFrame:
    """Global seconds since the previous order-shaped loan."""
    loans = orders_as_loans(spark, root).select("loan_ID", "customer_ID", "loan_date")
    return seconds_since_previous(loans, "loan_date", "loan_ID").select(
        "loan_ID", "customer_ID", "loan_date", "seconds"
    )


def distance_to_new_year(spark: SparkSession, root: str) -> DataFrame:
    """Signed days from each loan date to the nearest New Year's Day."""
    loans = common.typed_loans(spark, root)
    return loans.select(
        "source_file", "line_no", "loan_date", C.distance_to_new_year(F.col("loan_date")).cast("int").alias("days")
    )


def distance_to_calendar_holiday(spark: SparkSession, root: str, country: str = HOLIDAY_COUNTRY) -> DataFrame:
    """Signed days from each loan date to the nearest holiday of ``country``."""
    loans = common.typed_loans(spark, root).select("source_file", "line_no", "loan_date")
    per_date = nearest_holiday(loans, "loan_date", read_table(spark, root, "holidays"), country)
    # One row per distinct loan date: bounded by the calendar span.
    return loans.join(F.broadcast(per_date), "loan_date", "left").select(
        "source_file", "line_no", "loan_date", "days", "holiday_name"
    )


def loan_calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts and flags of every loan date."""
    d = F.col("loan_date")
    loans = common.typed_loans(spark, root)
    parts = {
        "year": C.year(d),
        "month": C.month(d),
        "day": C.day(d),
        "day_of_year": C.day_of_year(d),
        "weekday": C.weekday(d),
        "week": C.week(d),
        "quarter": C.quarter(d),
        "days_in_month": C.days_in_month(d),
        "is_month_start": C.is_month_start(d),
        "is_month_end": C.is_month_end(d),
        "is_quarter_start": C.is_quarter_start(d),
        "is_quarter_end": C.is_quarter_end(d),
        "is_year_start": C.is_year_start(d),
        "is_year_end": C.is_year_end(d),
        "is_weekend": C.is_weekend(d),
        "is_leap_year": C.is_leap_year(d),
    }
    return loans.select(
        "source_file",
        "line_no",
        "loan_date",
        *[(v.cast("int") if k in ("year", "month", "day", "day_of_year", "weekday", "week", "quarter",
                                  "days_in_month") else v).alias(k) for k, v in parts.items()],
    )


def loan_age(spark: SparkSession, root: str, cutoff: dt.datetime = REPORT_CUTOFF) -> DataFrame:
    """Seconds from each loan date, and years from the borrower's opening, to the cutoff.

    The borrower lookup is salted by loan number so the wholesale account's
    loans spread over several tasks.
    """
    loans = common.customer_loans(spark, root).select("loan_ID", "customer_ID", "loan_date")
    cut = F.lit(str(cutoff)).cast("timestamp_ntz")
    borrowers = read_table(spark, root, "borrowers").select(
        "customer_ID", (F.datediff(F.lit(cutoff.date()), F.col("opened_on")) / F.lit(365.0)).alias("account_age_years")
    )
    joined = salted_lookup(loans, borrowers, ["customer_ID"], F.col("loan_ID"))
    return joined.select(
        "loan_ID",
        "customer_ID",
        C.seconds_between(F.col("loan_date").cast("timestamp_ntz"), cut).alias("seconds_since"),
        "account_age_years",
    )


def holiday_flags(spark: SparkSession, root: str, country: str = HOLIDAY_COUNTRY) -> DataFrame:
    """Whether each loan fell on a holiday of ``country``, and which one."""
    loans = common.customer_loans(spark, root).select("loan_ID", "customer_ID", "loan_date")
    names = holiday_names(read_table(spark, root, "holidays"), country).withColumnRenamed("day", "loan_date")
    # A holiday calendar has at most one row per day: safe to broadcast.
    joined = loans.join(F.broadcast(names), "loan_date", "left")
    return joined.select(
        "loan_ID",
        "customer_ID",
        "loan_date",
        F.when(F.col("loan_date").isNotNull(), F.col("holiday_name").isNotNull()).alias("is_holiday"),
        "holiday_name",
    )


def amount_math_transforms(spark: SparkSession, root: str) -> DataFrame:
    """Unary math transforms of each loan amount."""
    loans = common.customer_loans(spark, root)
    a = F.col("amount").cast("double")
    return loans.select(
        "loan_ID",
        "customer_ID",
        N.absolute(a).alias("absolute"),
        N.negate(a).alias("negate"),
        N.square_root(a).alias("square_root"),
        N.natural_logarithm(a).alias("natural_log"),
        N.sine(a).alias("sine"),
        N.cosine(a).alias("cosine"),
        N.tangent(a).alias("tangent"),
    )


def fee_amount_arithmetic(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise arithmetic of fee and amount per loan."""
    loans = common.customer_loans(spark, root)
    f = F.col("fee").cast("double")
    a = F.col("amount").cast("double")
    return loans.select(
        "loan_ID",
        "customer_ID",
        N.add(f, a).alias("add"),
        N.subtract(a, f).alias("subtract"),
        N.multiply(a, f).alias("multiply"),
        N.divide(f, a).alias("divide"),
        N.modulo(a, f).alias("modulo"),
    )


def loan_comparisons(spark: SparkSession, root: str) -> DataFrame:
    """Boolean comparison features of each loan (three-valued logic)."""
    loans = common.customer_loans(spark, root)
    is_long = F.col("term") == F.lit("long")
    return loans.select(
        "loan_ID",
        "customer_ID",
        # fee > amount / 10, compared exactly as fee * 10 > amount.
        (F.col("fee") * 10 > F.col("amount")).alias("fee_gt_tenth"),
        (F.col("amount") >= 2000).alias("amount_ge_2000"),
        is_long.alias("term_is_long"),
        F.col("loan_status").isin(0, 1).alias("status_in_valid"),
        F.col("annual_income").isNull().alias("income_missing"),
        (is_long & (F.col("loan_status") == 1)).alias("long_and_default"),
    )


def stored_loans(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Columns of the numbered customer loans, stored once: ordered statistics read them several times."""
    return stored(common.customer_loans(spark, root).select(*columns), "numbered-loans")


def cumulative_amount_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Running count, sum, mean, min and max of each customer's amounts in time order."""
    loans = stored_loans(spark, root, "loan_ID", "customer_ID", "loan_date", "amount")
    out = running_stats(loans, "amount", "loan_date", "loan_ID", ["customer_ID"])
    return out.select(
        "loan_ID",
        "customer_ID",
        "cum_count",
        F.col("cum_sum").cast("decimal(20,0)").alias("cum_sum"),
        "cum_mean",
        F.col("cum_min").cast("decimal(10,0)").alias("cum_min"),
        F.col("cum_max").cast("decimal(10,0)").alias("cum_max"),
    )


def cumulative_amount_global(spark: SparkSession, root: str) -> DataFrame:
    """Running count and sum of amounts across all loans in time order."""
    loans = stored_loans(spark, root, "loan_ID", "customer_ID", "loan_date", "amount")
    out = running_stats(loans, "amount", "loan_date", "loan_ID")
    return out.select("loan_ID", "customer_ID", "cum_count", F.col("cum_sum").cast("decimal(20,0)").alias("cum_sum"))


def amount_change_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Change from the same customer's previous loan in time order."""
    loans = stored_loans(spark, root, "loan_ID", "customer_ID", "loan_date", "amount")
    out = previous_row(loans, ["amount"], "loan_date", "loan_ID", ["customer_ID"])
    diff = F.col("amount") - F.col("prev_amount")
    days = F.datediff("loan_date", "prev_loan_date")
    return out.select(
        "loan_ID",
        "customer_ID",
        F.col("prev_amount").cast("decimal(10,0)").alias("prev_amount"),
        diff.cast("decimal(11,0)").alias("diff"),
        days.cast("int").alias("days_between"),
        F.when(days != 0, diff.cast("double") / days.cast("double")).alias("rate_of_change"),
    )


def amount_percentile(spark: SparkSession, root: str) -> DataFrame:
    """Percentile rank of each loan's amount among all loans."""
    loans = stored_loans(spark, root, "loan_ID", "customer_ID", "amount")
    return percentile_rank(loans, "amount").select("loan_ID", "customer_ID", "percentile")


def loan_date_percentile_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Percentile rank of each loan's amount within its customer, loans without a date included."""
    loans = stored_loans(spark, root, "loan_ID", "customer_ID", "amount")
    return percentile_rank(loans, "amount", partition_by=["customer_ID"]).select("loan_ID", "customer_ID", "percentile")


def rolling_amount_stats(spark: SparkSession, root: str, days: int = ROLLING_DAYS) -> DataFrame:
    """Trailing 30-day statistics of each customer's amounts at every loan."""
    loans = stored_loans(spark, root, "loan_ID", "customer_ID", "loan_date", "amount")
    out = trailing_day_stats(loans, "amount", "loan_date", ["customer_ID"], days)
    return out.select(
        "loan_ID",
        "customer_ID",
        "roll_count",
        "roll_mean",
        F.col("roll_min").cast("decimal(10,0)").alias("roll_min"),
        F.col("roll_max").cast("decimal(10,0)").alias("roll_max"),
        "roll_std",
    )
