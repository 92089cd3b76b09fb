"""The feature matrix engine: a known two-customer request, definitions and rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from ledgerline.plans import matrices

CHILD = "customer_ID string, loan_ID long, loan_date date, amount long, fee long, loan_status smallint, term string"


def golden(spark):
    # Two customers whose feature values are known and have to match, plus a third whose loan
    # falls between their dates, so a late cohort filter would change values.
    loans = spark.createDataFrame(
        [
            ("1090", 0, dt.date(2021, 11, 15), 2426, 199, 0, "long"),
            ("296", 1, dt.date(2020, 8, 17), 2003, 24, 0, "short"),
            ("777", 2, dt.date(2021, 3, 1), 1000, 50, 1, "short"),
        ],
        CHILD,
    )
    income = {"1090": 41333, "296": 41557, "777": 50000}
    cohort = ["296", "1090", "1010101010"]
    child = loans.where(F.col("customer_ID").isin(cohort))
    parents = child.select("customer_ID").distinct().withColumn(
        "annual_income", F.create_map(*[x for k, v in income.items() for x in (F.lit(k), F.lit(v))])[F.col("customer_ID")]
    )
    return child, parents


def test_feature_definitions_query_has_28_rows(spark, tables):
    rows = matrices.feature_definitions(spark, tables).collect()
    assert [r.position for r in rows] == list(range(1, 29))
