"""Jobs that write tables: what they write, read back."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from ledgerline.plans import customers, income, matrices
from ledgerline.sources.files import read_loan_csv


def same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_profile_from_files_to_a_table(spark, data_dir, scratch):
    result = customers.customer_profile(spark, f"{data_dir}/odd", f"{scratch}/profile")
    assert same(result, spark.read.parquet(f"{scratch}/profile"))
    # Loan files made up for the test, as they would land.
    for name, rows in {"a": "1,5/2/2021,10.5,1,0,long,900\n1,6/2/2021,20,3,1,short,800\n", "b": "2,7/2/2021,x,,0,long,700\n"}.items():
        spark.createDataFrame([("customer_ID,loan_date,amount,fee,loan_status,term,annual_income\n" + rows.rstrip(),)], "v string").coalesce(
            1
        ).write.text(f"{scratch}/landing/{name}")
    written = customers.profile_of_files(spark, f"{scratch}/landing/*/*.txt", f"{scratch}/out").orderBy("customer_ID").collect()
    assert [(r.customer_ID, r["count"], r.default_ratio, r.max_amount) for r in written] == [("1", 2, 0.5, 20), ("2", 1, 0.0, None)]
    assert read_loan_csv(spark, f"{scratch}/landing/*/*.txt").count() == 3


def test_master_is_merged_and_a_rerun_changes_nothing(spark, data_dir, scratch):
    first = income.income_merge(spark, f"{data_dir}/odd", f"{scratch}/first")
    again = income.income_merge(spark, f"{data_dir}/odd", f"{scratch}/again", master=f"{scratch}/first")
    assert same(first, again) and first.where(F.col("income_from") == "report").count() > 10


def test_model_beside_its_scores(spark, data_dir, scratch):
    result = matrices.default_risk_scores(spark, f"{data_dir}/sf0.001", f"{scratch}/risk")
    assert same(result, spark.read.parquet(f"{scratch}/risk/scores"))
    assert PipelineModel.load(f"{scratch}/risk/model").stages
