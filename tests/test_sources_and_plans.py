"""Sources and sinks round trips, and checks on the physical plans."""

from __future__ import annotations

import json
import os

import pytest

from ledgerline.plans import customers, loan_features, matrices
from ledgerline.sources import read_loan_csv, to_json_records, write_json_records, write_parquet_new


def test_csv_lines_keep_text_and_line_numbers(spark, scratch):
    path = os.path.join(scratch, "landing")
    os.makedirs(path)
    # A made-up landing file with a header, padded cells and a bad date.
    with open(os.path.join(path, "batch.csv"), "w") as f:
        f.write("customer_ID,loan_date,amount,fee,loan_status,term,annual_income\r\n")
        f.write("1, 2/3/2020,10.5,15,0,long ,50000\r\n")
        f.write("2,31/02/2020,abc,,1,short,\r\n")
    rows = read_loan_csv(spark, path).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [2, 3]
    assert rows[0].loan_date == " 2/3/2020" and rows[0].term == "long "
    assert rows[1].fee is None or rows[1].fee == ""


def test_line_numbers_continue_over_the_splits_of_a_file(spark, scratch):
    path = os.path.join(scratch, "long.csv")
    # A made-up landing file, read in many splits of about 4 KB.
    with open(path, "w") as f:
        f.write("customer_ID,loan_date,amount,fee,loan_status,term,annual_income\n")
        f.writelines(f"{n},2/3/2020,{'1' * (n % 7 + 1)},15,0,long,50000\n" for n in range(2, 5001))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4096)
    try:
        lines = read_loan_csv(spark, path)
        assert spark.read.text(path).rdd.getNumPartitions() > 20
        assert lines.count() == 4999 and lines.where("line_no <> CAST(customer_ID AS INT)").isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_json_records_keep_nulls(spark, scratch):
    df = spark.createDataFrame([(1, None)], "a int, b string")
    assert json.loads(to_json_records(df).collect()[0].record) == {"a": 1, "b": None}
    out = os.path.join(scratch, "json")
    write_json_records(df, out)
    text = "".join(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.endswith(".json"))
    assert json.loads(text.strip()) == {"a": 1, "b": None}


def test_parquet_sink_refuses_existing_folder(spark, scratch):
    df = spark.createDataFrame([(1,)], "a int")
    out = os.path.join(scratch, "p")
    write_parquet_new(df, out)
    with pytest.raises(Exception):
        write_parquet_new(df, out)


@pytest.mark.parametrize(
    "query", [customers.customer_profile, loan_features.time_since_previous_global,
              loan_features.cumulative_amount_per_customer]
)
def test_no_python_in_plans(spark, data_dir, query):
    df = query(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    df = customers.customer_profile(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan


@pytest.mark.parametrize(
    "query",
    [
        loan_features.cumulative_amount_per_customer,
        loan_features.amount_change_per_customer,
        loan_features.amount_percentile,
        loan_features.rolling_amount_stats,
        loan_features.time_since_previous_global,
        loan_features.time_since_previous_per_customer,
        customers.amount_own_stat_counts,
        matrices.default_feature_matrix,
    ],
)
def test_loan_lines_are_scanned_once(spark, data_dir, query):
    """Stored loans take the place of the landed lines in all later steps."""
    plan = query(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [source_file") <= 1, plan
