"""Edge cases of typing, statistics, calendar transforms and ordering, on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import aggregates as A
from ledgerline.functions import calendar as C
from ledgerline.functions.parsing import parse_day_first_date, parse_rounded_decimal, parse_whole_number
from ledgerline.operators import loans
from ledgerline.plans import common, customers
from tests.tables import line, write_tables


def one_col(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def test_day_first_dates(spark):
    got = [r[0] for r in one_col(spark, ["2/3/2020", "02/03/2020", "31/02/2020", "1/1/21", "2021-03-04",
                                          "  16/1/2019", "32/1/2020", "n/a", "", None])
           .select(parse_day_first_date(F.col("v"))).collect()]
    d = dt.date(2020, 3, 2)
    assert got == [d, d, None, None, None, dt.date(2019, 1, 16), None, None, None, None]


def test_rounded_amounts(spark):
    texts = ["10.5", "abc", "12345678901", "1,250", "-250", "860.75", "-2.5", "0.4999999999999999999", " 15 ",
             "9999999999.4", "9999999999.5", "", None]
    got = [r[0] for r in one_col(spark, texts).select(parse_rounded_decimal(F.col("v"))).collect()]
    want = [11, None, None, None, -250, 861, -3, 0, 15, 9999999999, None, None, None]
    assert [None if g is None else int(g) for g in got] == want


def test_status_whole_numbers(spark):
    got = [r[0] for r in one_col(spark, [" 1", "0 ", "2", "-1", "1.0", "99999", None])
           .select(parse_whole_number(F.col("v"), "smallint")).collect()]
    assert got == [1, 0, 2, -1, None, None, None]


def test_white_space_and_other_forms_around_numbers(spark):
    cells = one_col(spark, ["\t\n12\r\x0b\x0c", "+12", "1e3", "12d", "5.", ".5", "- 1", "0" * 50 + "7", "0.5" + "0" * 60, "7\u2028"])
    got = [tuple(r) for r in cells.select(parse_rounded_decimal(F.col("v")), parse_whole_number(F.col("v"), "smallint")).collect()]
    assert got == [(12, 12), *[(None, None)] * 6, (7, 7), (1, None), (None, None)]


def test_typing_looks_at_each_cell_a_few_times(spark):
    v = F.col("v")
    for parsed in (parse_day_first_date(v), parse_rounded_decimal(v), parse_whole_number(v, "smallint")):
        plan = spark.createDataFrame([], "v string").select(parsed.alias("out"))._jdf.queryExecution().analyzed().toString()
        assert plan.count("v#") <= 3  # one of them is the column itself


def test_skew_std_var(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 9.0), ("b", 1.0), ("b", 1.0), ("b", 1.0), ("c", 5.0)],
                               "k string, x double")
    rows = {r.k: r for r in df.groupBy("k").agg(A.skew(F.col("x")).alias("s"), A.std(F.col("x")).alias("sd"),
                                                  A.var_pop(F.col("x")).alias("v")).collect()}
    assert math.isclose(rows["a"].s, 1.630059, abs_tol=1e-6)
    assert rows["b"].s == 0.0
    assert rows["c"].s is None and rows["c"].sd is None and rows["c"].v == 0.0


def test_distance_to_new_year_and_month_end(spark):
    dates = [dt.date(2021, 1, 1), dt.date(2021, 3, 7), dt.date(2021, 7, 2), dt.date(2021, 7, 3),
             dt.date(2020, 7, 2), dt.date(2021, 11, 15), dt.date(2020, 8, 17)]
    got = [r[0] for r in one_col(spark, dates, "date").select(C.distance_to_new_year(F.col("v"))).collect()]
    assert got == [0, -65, -182, 182, -183, 47, 137]
    ends = one_col(spark, [dt.date(2020, 2, 28), dt.date(2020, 2, 29)], "date").select(C.is_month_end(F.col("v")))
    assert [r[0] for r in ends.collect()] == [False, True]


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("a", "short"), ("a", "long")], "k string, t string")
    assert df.groupBy("k").agg(A.mode(F.col("t"))).collect()[0][1] == "long"


@pytest.fixture()
def small_root(spark, scratch):
    rows = [
        line("f1.csv", 2, "1", "1/1/2021", status="1", term="long", income="40000"),
        line("f1.csv", 3, "1", None, status=None, term=None, income="41000"),
        line("f1.csv", 4, "2", "3/1/2021", amount="10.5"),
        line("f1.csv", 5, "2", "3/1/2021"),
        line("f1.csv", 6, "3", "1/3/2021"),
        line("f1.csv", 6, "3", "1/3/2021"),  # an exact copy
        line("f1.csv", 7, None, "1/3/2021"),
        line("f2.csv", 2, " 2 ", "15/3/2021", received_at=dt.datetime(2021, 4, 1)),
        # the same file delivered again, later
        line("f2.csv", 2, " 2 ", "15/3/2021", received_at=dt.datetime(2021, 4, 2)),
    ]
    return write_tables(spark, os.path.join(scratch, "tables"), loan_lines=rows)


def test_profile_counts_dates_and_ratios(spark, small_root):
    p = {r.customer_ID: r for r in customers.customer_profile(spark, small_root).collect()}
    assert set(p) == {"1", "2", "3"}
    assert p["1"]["count"] == 1 and p["1"].default_ratio == 1.0 and p["1"].long_ratio == 0.5
    assert int(p["1"].annual_income) == 40000
    assert p["2"]["count"] == 3 and int(p["2"].max_amount) == 100 and int(p["2"].min_amount) == 11


def test_lines_are_dealt_to_more_tasks_as_they_grow(spark, scratch, monkeypatch):
    files = [(f"feed/{f}.csv", n) for f in range(40) for n in range(60, 70)]
    rows = [line(f, n, "1", "2/1/2021", received_at=dt.datetime(2021, 4, day)) for f, n in files for day in (2, 1, 1)]
    root = write_tables(spark, os.path.join(scratch, "tables"), loan_lines=rows)
    monkeypatch.setattr(loans, "LINES_PER_TASK", 50)
    typed = common.typed_loans(spark, root)
    found = typed.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.source_file, r.line_no) for r in found) == sorted(files)
    assert {r.received_at for r in found} == {dt.datetime(2021, 4, 1)}
    assert len({r.task for r in found}) > 10  # Spark alone would share so few lines among one or two
