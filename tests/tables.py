"""Build small table folders from hand-written rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

from ledgerline.sources.tables import SCHEMAS

T0 = dt.datetime(2021, 1, 1, 12, 0, 0)


def line(source_file, line_no, customer, date, amount="100", fee="10", status="0", term="short", income="50000",
         received_at=T0):
    return (source_file, line_no, received_at, customer, date, amount, fee, status, term, income)


def write_tables(spark, root: str, **tables) -> str:
    """Write each ``name=[rows]`` as ``root/name.parquet`` with the table's schema."""
    os.makedirs(root, exist_ok=True)
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root
