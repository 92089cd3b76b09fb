"""Income queries: master merge, income in effect at each loan, income gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.entities import split_customers
from ledgerline.operators.income import MASTER_COLUMNS, income_as_of, initial_state, merge_reports
from ledgerline.plans import common
from ledgerline.sources.files import stored
from ledgerline.sources.tables import read_table


def income_merge(spark: SparkSession, root: str, path: str | None = None, master: str | None = None) -> DataFrame:
    """The customer master with each customer's latest effective reported income.

    Reports are merged into the master table at ``master``, as written by an
    earlier run, or else into the borrowers. The new version goes to ``path``.
    Merging the same reports again changes nothing.
    """
    state = spark.read.parquet(master) if master else initial_state(read_table(spark, root, "borrowers"))
    merged = merge_reports(state, read_table(spark, root, "income_reports"))
    return stored(merged, "customer-master", path).select(*MASTER_COLUMNS)


def income_as_of_loan(spark: SparkSession, root: str) -> DataFrame:
    """Each dated loan with the customer's income report in effect on its date."""
    loans = common.typed_loans(spark, root).where(
        F.col("customer_ID").isNotNull() & F.col("loan_date").isNotNull()
    ).select("source_file", "line_no", "customer_ID", "loan_date")
    out = income_as_of(loans, read_table(spark, root, "income_reports"))
    return out.select("source_file", "line_no", "customer_ID", "loan_date", "report_id", "income_at_loan")


def borrower_income_gap(spark: SparkSession, root: str) -> DataFrame:
    """Each borrower's master income beside its loan income and latest reported income."""
    borrowers = read_table(spark, root, "borrowers")
    customers, _ = split_customers(common.customer_loans(spark, root))
    merged = income_merge(spark, root).where(F.col("income_from") == "report")
    j = (
        borrowers.select("customer_ID", F.col("annual_income").alias("master_income"))
        .join(customers.select("customer_ID", F.col("annual_income").alias("loan_income")), "customer_ID", "left")
        .join(merged.select("customer_ID", F.col("annual_income").alias("report_income")), "customer_ID", "left")
    )
    vals = [F.col(c).cast("decimal(20,0)") for c in ("master_income", "loan_income", "report_income")]
    present = sum((v.isNotNull().cast("int") for v in vals), F.lit(0))
    differs = (present >= 2) & (F.greatest(*vals) != F.least(*vals))
    return j.select(
        "customer_ID", "master_income", "loan_income", "report_income", F.coalesce(differs, F.lit(False)).alias("differs")
    )
