"""Shared inputs of the query plans: typed, numbered loans and typed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.loans import (
    first_deliveries,
    flatten_documents,
    line_tasks,
    number_lines,
    type_document_loans,
    type_line_cells,
    TYPED_COLUMNS,
)
from ledgerline.sources.tables import read_table


def loan_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "loan_lines")


def distinct_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed distinct lines with their block. They are typed before they are dealt out: typed rows take less room."""
    lines = loan_lines(spark, root)
    return first_deliveries(type_line_cells(lines), line_tasks(lines))


def typed_loans(spark: SparkSession, root: str) -> DataFrame:
    """loan_typing: one typed row per distinct line (earliest delivery)."""
    return distinct_lines(spark, root).select(*TYPED_COLUMNS)


def numbered_loans(spark: SparkSession, root: str) -> DataFrame:
    """Typed distinct lines with their arrival-order ``loan_ID``."""
    return number_lines(distinct_lines(spark, root)).select(*TYPED_COLUMNS, "loan_ID")


def typed_customer_loans(spark: SparkSession, root: str) -> DataFrame:
    """Typed lines that name a customer, without a number: planning them only counts the lines."""
    return typed_loans(spark, root).where(F.col("customer_ID").isNotNull())


def customer_loans(spark: SparkSession, root: str) -> DataFrame:
    """Numbered typed lines that name a customer."""
    return numbered_loans(spark, root).where(F.col("customer_ID").isNotNull())


def document_loans_text(spark: SparkSession, root: str) -> DataFrame:
    return flatten_documents(read_table(spark, root, "loan_docs"))


def document_loans(spark: SparkSession, root: str) -> DataFrame:
    """Typed unnested document loans with their ``valid`` flag."""
    return type_document_loans(document_loans_text(spark, root))
