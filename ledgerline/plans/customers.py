"""Per-customer queries: the fixed profile and single-primitive feature reports.

All of them aggregate the typed loans per customer in one shuffle with
partial aggregation, so the wholesale account (a large share of all lines)
is pre-aggregated on every map task instead of landing whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import aggregates as A
from ledgerline.functions import calendar as C
from ledgerline.operators.entities import roll_up
from ledgerline.operators.loans import loan_typing
from ledgerline.operators.profile import customer_profile as profile_of
from ledgerline.plans import common
from ledgerline.sources.files import read_loan_csv, stored
from ledgerline.sources.tables import read_table

# Fixed cutoff time of the time-to-cutoff reports (midnight UTC).
REPORT_CUTOFF = dt.datetime(2026, 1, 1)
# Amount bounds of the band counts.
BAND_LOW, BAND_HIGH = 500, 2000


def customer_profile(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The batch job's 13-column profile of every customer of the flat lines, written to ``path``."""
    return stored(profiled_customers(common.typed_customer_loans(spark, root)), "customer-profile", path)


def profile_of_files(spark: SparkSession, files: str, path: str) -> DataFrame:
    """The whole batch job: read day-first CSV loan files, profile their customers, write the result to ``path``."""
    return stored(profiled_customers(loan_typing(read_loan_csv(spark, files))), "customer-profile", path)


def profiled_customers(loans: DataFrame) -> DataFrame:
    """The profile of typed flat lines, with the income of each customer's first line to arrive."""
    return profile_of(loans, F.struct("received_at", "source_file", "line_no"))


def customer_profile_nested(spark: SparkSession, root: str) -> DataFrame:
    """The same profile from the nested documents (valid or not)."""
    loans = common.document_loans(spark, root)
    return profile_of(loans, F.struct("doc_id", "entry_pos", "loan_pos"))


def orders_as_loans(spark: SparkSession, root: str) -> DataFrame:
    """The shared orders and customer tables shaped as loans."""
    orders = read_table(spark, root, "orders")
    customers = read_table(spark, root, "customer").select("c_custkey", "c_acctbal")
    joined = orders.join(customers, orders.o_custkey == customers.c_custkey, "inner")
    return joined.select(
        F.col("o_orderkey").alias("loan_ID"),
        F.col("o_custkey").cast("string").alias("customer_ID"),
        F.to_date("o_orderdate").alias("loan_date"),
        F.floor("o_totalprice").cast("long").alias("amount"),
        (F.lit(20) + F.pmod(F.col("o_orderkey"), F.lit(181))).cast("long").alias("fee"),
        F.when(F.col("o_orderstatus") == "F", 1).otherwise(0).cast("smallint").alias("loan_status"),
        F.when(F.col("o_orderpriority").isin("1-URGENT", "2-HIGH"), "short").otherwise("long").alias("term"),
        (F.lit(30000) + F.floor(F.abs(F.col("c_acctbal")) * 5)).cast("long").alias("annual_income"),
    )


def orders_loan_profile(spark: SparkSession, root: str) -> DataFrame:
    """The customer profile over orders shaped as loans."""
    return profile_of(orders_as_loans(spark, root), F.col("loan_ID"))


def customer_spread_stats(spark: SparkSession, root: str) -> DataFrame:
    """Sum, sample std, adjusted skewness and population variance of amount and fee."""
    loans = common.typed_customer_loans(spark, root)
    aggs = []
    for x in ("amount", "fee"):
        c = F.col(x)
        aggs += [
            A.sum_or_zero(c).alias(f"sum_{x}"),
            A.std(c).alias(f"std_{x}"),
            A.skew(c).alias(f"skew_{x}"),
            A.var_pop(c).alias(f"var_{x}"),
        ]
    return loans.groupBy("customer_ID").agg(*aggs)


def customer_median_amount(spark: SparkSession, root: str) -> DataFrame:
    """Exact median amount and fee per customer."""
    loans = common.typed_customer_loans(spark, root)
    return loans.groupBy("customer_ID").agg(
        A.median(F.col("amount")).alias("median_amount"), A.median(F.col("fee")).alias("median_fee")
    )


def first_last_loan(spark: SparkSession, root: str) -> DataFrame:
    """Amount and term of each customer's earliest and latest dated loan."""
    loans = common.customer_loans(spark, root)
    t, k = F.col("loan_date"), F.col("loan_ID")
    return loans.groupBy("customer_ID").agg(
        A.first(F.col("amount"), t, k).alias("first_amount"),
        A.first(F.col("term"), t, k).alias("first_term"),
        A.last(F.col("amount"), t, k).alias("last_amount"),
        A.last(F.col("term"), t, k).alias("last_term"),
    )


def month_end_rollups(spark: SparkSession, root: str) -> DataFrame:
    """How many, any and all of a customer's loans fall on a month end."""
    loans = common.typed_customer_loans(spark, root)
    flag = C.is_month_end(F.col("loan_date"))
    return loans.groupBy("customer_ID").agg(
        A.num_true(flag).alias("num_true"), A.any_true(flag).alias("any_true"), A.all_true(flag).alias("all_true")
    )


def term_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Shannon entropy (nats) of each customer's loan terms."""
    loans = common.typed_customer_loans(spark, root)
    counts = A.value_counts(loans, ["customer_ID"], F.col("term"))
    return A.entropy_from_counts(counts, ["customer_ID"])


def top_loan_months(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's three most common loan months."""
    loans = common.typed_customer_loans(spark, root)
    counts = A.value_counts(loans, ["customer_ID"], C.month(F.col("loan_date")))
    return A.most_common_from_counts(counts, ["customer_ID"], n=3, prefix="month_")


def avg_time_between_loans(spark: SparkSession, root: str) -> DataFrame:
    """Mean seconds between a customer's consecutive dated loans."""
    loans = common.typed_customer_loans(spark, root)
    return loans.groupBy("customer_ID").agg(A.avg_time_between(F.col("loan_date")).alias("avg_seconds"))


def time_since_first_last(spark: SparkSession, root: str, cutoff: dt.datetime = REPORT_CUTOFF) -> DataFrame:
    """Seconds from each customer's first and last loan date to the cutoff."""
    loans = common.typed_customer_loans(spark, root)
    cut = F.lit(str(cutoff)).cast("timestamp_ntz")
    return loans.groupBy("customer_ID").agg(
        C.seconds_between(F.min("loan_date").cast("timestamp_ntz"), cut).alias("since_first"),
        C.seconds_between(F.max("loan_date").cast("timestamp_ntz"), cut).alias("since_last"),
    )


def amount_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares slope of amount per day for each customer."""
    loans = common.typed_customer_loans(spark, root)
    return loans.groupBy("customer_ID").agg(A.trend(F.col("amount"), F.col("loan_date")).alias("slope"))


def amount_band_counts(spark: SparkSession, root: str, low: int = BAND_LOW, high: int = BAND_HIGH) -> DataFrame:
    """Loans above, below, inside and outside fixed amount bounds."""
    loans = common.typed_customer_loans(spark, root)
    a = F.col("amount")
    return loans.groupBy("customer_ID").agg(
        A.count_greater_than(a, high).alias("above"),
        A.count_less_than(a, low).alias("below"),
        A.count_inside_range(a, low, high).alias("inside"),
        A.count_outside_range(a, low, high).alias("outside"),
    )


def amount_own_stat_counts(spark: SparkSession, root: str) -> DataFrame:
    """Loans relative to the customer's own amount mean and population deviation.

    Rows are first reduced to counts per (customer, amount), which bounds a hot
    customer by its distinct amounts; the statistics are sums over those counts,
    so the loans are read once. Above and below compare ``amount * n`` with the
    exact sum.
    """
    loans = common.typed_customer_loans(spark, root)
    counts = A.value_counts(loans, ["customer_ID"], F.col("amount").cast("decimal(38,0)"), name="amount")
    rows, a = F.when(F.col("amount").isNotNull(), F.col("_n")), F.col("amount")
    own = Window.partitionBy("customer_ID")
    sums = counts.select(
        "*", F.sum(rows).over(own).alias("n"), F.sum(a * rows).over(own).alias("s"), F.sum(a * a * rows).over(own).alias("q")
    )
    n, s, q = F.col("n").cast("decimal(38,0)"), F.col("s"), F.col("q")
    deviation = F.sqrt(F.greatest((n * q - s * s).cast("double"), F.lit(0.0))) / F.col("n")
    inside = F.abs(a.cast("double") - s.cast("double") / F.col("n")) <= deviation

    def count(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("_n")).otherwise(0))

    return sums.groupBy("customer_ID").agg(
        count(a * n > s).alias("above_mean"),
        count(a * n < s).alias("below_mean"),
        count(inside).alias("inside_1std"),
        count(~inside).alias("outside_1std"),
    )


def top_customers_by_loans(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` customers with the most loan lines (a top-k report)."""
    loans = common.typed_customer_loans(spark, root)
    per = loans.groupBy("customer_ID").agg(
        F.count(F.lit(1)).alias("loans"), A.sum_or_zero(F.col("amount")).alias("amount_sum")
    )
    top = per.orderBy(F.col("loans").desc(), F.col("customer_ID").asc()).limit(k)
    w = Window.orderBy(F.col("loans").desc(), F.col("customer_ID").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_ID", "loans", "amount_sum")


def monthly_default_rates(spark: SparkSession, root: str) -> DataFrame:
    """Default share, customers and mean amount per (year, month, term).

    A single distinct count is planned by Spark as a two-level aggregate
    (first per group and customer), so no expand step is needed.
    """
    loans = common.typed_loans(spark, root).where(
        F.col("customer_ID").isNotNull() & F.col("loan_date").isNotNull()
    )
    return loans.groupBy(
        C.year(F.col("loan_date")).alias("year"), C.month(F.col("loan_date")).alias("month"), "term"
    ).agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_distinct("customer_ID").alias("customers"),
        F.avg(F.col("loan_status").cast("double")).alias("default_ratio"),
        F.avg("amount").alias("mean_amount"),
    )


def approx_customers_per_month(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct borrowing customers per loan month."""
    loans = common.typed_loans(spark, root).where(
        F.col("customer_ID").isNotNull() & F.col("loan_date").isNotNull()
    )
    return loans.groupBy(F.trunc("loan_date", "month").alias("month")).agg(
        F.approx_count_distinct("customer_ID", rsd).cast("double").alias("approx_customers")
    )


def approx_amount_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of amount per term (bounded sketch)."""
    loans = common.typed_loans(spark, root).where(
        F.col("term").isin("short", "long") & F.col("amount").isNotNull()
    )
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return loans.groupBy("term").agg(q.alias("_q")).select(
        "term",
        F.col("_q")[0].cast("decimal(10,0)").alias("p50"),
        F.col("_q")[1].cast("decimal(10,0)").alias("p90"),
        F.col("_q")[2].cast("decimal(10,0)").alias("p99"),
    )


def income_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose loan lines disagree on income, with the income kept."""
    loans = common.customer_loans(spark, root)
    distinct_incomes = loans.groupBy("customer_ID", "annual_income").agg(F.min("loan_ID").alias("_first"))
    per = distinct_incomes.groupBy("customer_ID").agg(
        F.count("annual_income").alias("incomes"),
        F.min_by("annual_income", "_first").alias("kept_income"),
        F.min("annual_income").alias("min_income"),
        F.max("annual_income").alias("max_income"),
    )
    return per.where(F.col("incomes") >= 2).select("customer_ID", "incomes", "kept_income", "min_income", "max_income")


def borrower_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Loan roll-ups attached to every borrower, including those without loans."""
    borrowers = read_table(spark, root, "borrowers").select("customer_ID", "annual_income")
    loans = common.typed_customer_loans(spark, root)
    out = roll_up(
        borrowers,
        loans,
        "customer_ID",
        [
            F.count(F.lit(1)).alias("loans"),
            F.coalesce(F.sum("amount"), F.lit(0)).alias("amount_sum"),
            F.max("amount").alias("amount_max"),
            F.max("loan_date").alias("last_loan_date"),
        ],
        zero_fill=("loans", "amount_sum"),
    )
    return out.select("customer_ID", "annual_income", "loans", "amount_sum", "amount_max", "last_loan_date")
