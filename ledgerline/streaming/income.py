"""Applying income reports to the customer master as they arrive.

Each batch writes its latest report of each customer. Reading merges them into
the last full version of the master, which starts from the borrowers table and
is renewed now and then, by the same rule as the batch merge. The rule keeps the
report with the latest (effective_date, reported_at, report_id), so a late report
never overwrites a newer one, and a repeated report or batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.operators.income import MASTER_COLUMNS, STATE_COLUMNS, initial_state, merge_reports, winning_reports
from ledgerline.sources.tables import INCOME_REPORTS
from ledgerline.streaming.common import MergedTable, landed_files, run_until_drained

STATE_SCHEMA = T.StructType(
    [
        T.StructField("customer_ID", T.StringType()),
        T.StructField("annual_income", T.LongType()),
        T.StructField("income_from", T.StringType()),
        T.StructField("effective_date", T.DateType()),
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("report_id", T.LongType()),
    ]
)
REPORT_SCHEMA = T.StructType([f for f in STATE_SCHEMA.fields if f.name != "income_from"])


def master_table(out: str, borrowers: DataFrame | None) -> MergedTable:
    def merge(state: DataFrame | None, reports: DataFrame) -> DataFrame:
        return merge_reports(initial_state(borrowers) if state is None else state, reports).select(*STATE_COLUMNS)

    return MergedTable(out, STATE_SCHEMA, REPORT_SCHEMA, merge)


def stream_income_merge(
    spark: SparkSession, borrowers: DataFrame, landing: str, out: str, checkpoint: str, files_per_batch: int = 16
) -> None:
    """Merge landed income report files into the master, batch by batch."""
    stream = landed_files(spark, landing, INCOME_REPORTS, files_per_batch=files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        master_table(out, borrowers).add(winning_reports(batch), batch_id)

    run_until_drained(stream, handle, checkpoint)


def current_master(spark: SparkSession, out: str, borrowers: DataFrame | None = None) -> DataFrame:
    """The master after the last committed batch (customer_ID, annual_income, income_from, effective_date)."""
    master = master_table(out, borrowers).current(spark)
    if master is None:
        if borrowers is None:
            raise ValueError("no master version has been written yet")
        master = initial_state(borrowers)
    return master.select(*MASTER_COLUMNS)
