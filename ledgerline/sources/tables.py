"""Explicit schemas and readers for the lending feed's tables.

Every table is read with a declared schema, never an inferred one, so a bad
file fails loudly instead of silently changing column types. Loan cells are
declared as text: typing happens in :mod:`ledgerline.operators.loans`, where
bad values become null (or are reported) by explicit rules.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The seven loan fields, in the order of the landing files.
LOAN_FIELDS = ["customer_ID", "loan_date", "amount", "fee", "loan_status", "term", "annual_income"]

LOAN_TEXT = T.StructType([T.StructField(name, T.StringType()) for name in LOAN_FIELDS])

LOAN_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        *LOAN_TEXT.fields,
    ]
)

LOAN_DOCS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField(
            "data",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("customer_ID", T.StringType()),
                        T.StructField("loans", T.ArrayType(LOAN_TEXT)),
                    ]
                )
            ),
        ),
    ]
)

BORROWERS = T.StructType(
    [
        T.StructField("customer_ID", T.StringType()),
        T.StructField("annual_income", T.LongType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

INCOME_REPORTS = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("customer_ID", T.StringType()),
        T.StructField("annual_income", T.LongType()),
        T.StructField("effective_date", T.DateType()),
        T.StructField("reported_at", T.TimestampType()),
    ]
)

FEATURE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("customer_ids", T.ArrayType(T.StringType())),
        T.StructField("transforms", T.ArrayType(T.StringType())),
        T.StructField("aggregations", T.ArrayType(T.StringType())),
        T.StructField("cutoff", T.TimestampType()),
    ]
)

HOLIDAYS = T.StructType(
    [
        T.StructField("holiday_date", T.DateType()),
        T.StructField("holiday_name", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("o_orderkey", T.LongType()),
        T.StructField("o_custkey", T.LongType()),
        T.StructField("o_orderstatus", T.StringType()),
        T.StructField("o_totalprice", T.DoubleType()),
        T.StructField("o_orderdate", T.TimestampNTZType()),
        T.StructField("o_orderpriority", T.StringType()),
    ]
)

CUSTOMER = T.StructType(
    [
        T.StructField("c_custkey", T.LongType()),
        T.StructField("c_name", T.StringType()),
        T.StructField("c_nationkey", T.IntegerType()),
        T.StructField("c_acctbal", T.DoubleType()),
        T.StructField("c_mktsegment", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "loan_lines": LOAN_LINES,
    "loan_docs": LOAN_DOCS,
    "borrowers": BORROWERS,
    "income_reports": INCOME_REPORTS,
    "feature_requests": FEATURE_REQUESTS,
    "holidays": HOLIDAYS,
    "events": EVENTS,
    "orders": ORDERS,
    "customer": CUSTOMER,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet below ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
