"""Timestamps as time index, far dates, other time zones, NaN, JSON Lines keys, and plans that start no job."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from ledgerline.functions import aggregates as A
from ledgerline.operators.ordered import seconds_since_previous
from ledgerline.plans import customers
from ledgerline.sources import read_loan_json


@pytest.fixture(scope="module")
def visits(spark):
    times = ["2024-03-09 00:00:00", "2024-03-09 03:00:00", "2024-03-09 06:00:00", "2024-03-10 01:00:00"]
    rows = [("a", i, dt.datetime.fromisoformat(t), v) for i, (t, v) in enumerate(zip(times, [5.0, float("nan"), 1.0, 2.0]))]
    return spark.createDataFrame(rows, "who string, nr long, at timestamp_ntz, amount double")


def test_gaps_between_timestamps(visits):
    gaps = {r.nr: r.seconds for r in seconds_since_previous(visits, "at", "nr").collect()}
    assert gaps == {0: None, 1: 10_800.0, 2: 10_800.0, 3: 68_400.0}
    found = visits.groupBy("who").agg(
        A.avg_time_between(F.col("at")).alias("mean_gap"),
        A.first(F.col("amount"), F.col("at"), F.col("nr")).alias("first"),
        A.last(F.col("amount"), F.col("at"), F.col("nr")).alias("last"),
    )
    assert tuple(found.first())[1:] == (30_000.0, 5.0, 2.0)


def test_last_value_of_the_year_9999(spark):
    rows = [("a", 1, dt.date(9999, 1, 1), 7), ("a", 2, dt.date(1, 1, 1), 8), ("a", 3, dt.date(2020, 1, 1), 9)]
    loans = spark.createDataFrame(rows, "who string, nr long, day date, amount long")
    ends = [pick(F.col("amount"), F.col("day"), F.col("nr")) for pick in (A.first, A.last)]
    assert tuple(loans.groupBy("who").agg(*ends).first())[1:] == (8, 7)


def test_cutoffs_do_not_follow_the_session_time_zone(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    expected = sorted(customers.time_since_first_last(spark, folder).collect(), key=str)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(customers.time_since_first_last(spark, folder).collect(), key=str) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_each_json_line_is_a_document(spark, scratch):
    path = os.path.join(scratch, "loans.jsonl")
    with open(path, "w") as file:
        file.write('{"data": []}\n\n{"data": []}\n{"data": null}\n')
    found = read_loan_json(spark, path, multi_line=False)
    assert found.count() == found.select("doc_id").distinct().count() == 3
