"""Typing, validation, deduplication and numbering of loan records.

Flat lines (``loan_lines`` or CSV files read by
:func:`ledgerline.sources.read_loan_csv`) and nested documents
(``loan_docs``) both become typed loan rows here.

Scale notes
-----------
* A line is identified by ``(source_file, line_no)``. Deduplication and
  numbering share one shuffle on ``(source_file, line block)``: a block holds
  at most :data:`LINE_BLOCK` line numbers of one file, so even a file with a
  large share of all lines spreads over many tasks.
* Loan numbers are global positions in arrival order. They come from a
  two-level prefix sum over per-block line counts (see
  :func:`ledgerline.operators.ordered.exclusive_prefix`), never from a
  window over the whole table, and they do not depend on partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.parsing import (
    clean_text,
    is_whole_number_text,
    parse_day_first_date,
    parse_rounded_decimal,
    parse_whole_number,
)
from ledgerline.operators.ordered import number_rows

# Line numbers of one file per block.
LINE_BLOCK = 1 << 16
# Lines that a task sorts to find first deliveries. A table that needs more than DIRECT_TASKS such tasks gives each up to
# MOST_LINES_PER_TASK, as scans that deal rows to more tasks hold them in memory first.
LINES_PER_TASK, DIRECT_TASKS, MOST_LINES_PER_TASK = 250_000, 200, 2_000_000
# Width of the coarse arrival bucket used to prefix-sum block sizes.
HOUR_MICROS = 3_600_000_000

LOAN_KEY = ["source_file", "line_no"]
TYPED_COLUMNS = [
    "source_file",
    "line_no",
    "received_at",
    "customer_ID",
    "loan_date",
    "amount",
    "fee",
    "loan_status",
    "term",
    "annual_income",
]

# Schema of the typed loan table.
TYPED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("customer_ID", T.StringType()),
        T.StructField("loan_date", T.DateType()),
        T.StructField("amount", T.DecimalType(10, 0)),
        T.StructField("fee", T.DecimalType(10, 0)),
        T.StructField("loan_status", T.ShortType()),
        T.StructField("term", T.StringType()),
        T.StructField("annual_income", T.DecimalType(10, 0)),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("violations", T.ArrayType(T.StringType())),
    ]
)

# Rule names of a loan record, in reporting order.
RULES = ["customer_ID", "loan_date", "amount", "fee", "annual_income", "loan_status", "term"]
TERMS = ("short", "long")


def line_tasks(stored_lines: DataFrame) -> int | None:
    """How many tasks :func:`first_deliveries` needs so that none sorts too many lines; None if one is enough.

    The lines are counted, which for a Parquet table only reads its footers.
    """
    lines = stored_lines.count()
    if lines <= LINES_PER_TASK:
        return None
    tasks = max(min(math.ceil(lines / LINES_PER_TASK), DIRECT_TASKS), math.ceil(lines / MOST_LINES_PER_TASK))
    return max(tasks, stored_lines.sparkSession.sparkContext.defaultParallelism)


def first_deliveries(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per ``(source_file, line_no)``, raw or typed: the earliest delivery's.

    Exact copies share their delivery time and content, so any of them is
    the same row. Adds ``_block`` (the line block), which numbering reuses so
    that it needs no further shuffle. ``tasks`` comes from :func:`line_tasks`;
    without it, Spark's settings say how many tasks share the lines.
    """
    blocked = lines.withColumn("_block", F.floor(F.col("line_no") / F.lit(LINE_BLOCK)).cast("long"))
    blocked = blocked.repartition(*([tasks] if tasks else []), "source_file", "_block")
    # Sorting compares the hash first, which tells most lines apart; file names mostly start alike.
    near = F.shiftright("line_no", 6)
    hashed = blocked.withColumns({"_near": near, "_hash": F.xxhash64("source_file", near)})
    w = Window.partitionBy("_hash", "source_file", "_block", "_near").orderBy("line_no", "received_at")
    repeated = F.col("line_no").eqNullSafe(F.lag("line_no").over(w))
    return hashed.withColumn("_repeated", repeated).where(~F.col("_repeated")).drop("_repeated", "_hash", "_near")


def type_line_cells(df: DataFrame) -> DataFrame:
    """Apply the loan typing rules to the text cells of flat loan lines.

    Cells are trimmed and empty text is null. Dates are ``d/M/yyyy`` with a
    four-digit year and a real calendar day. Amounts, fees and incomes are
    rounded half away from zero to ``decimal(10,0)``; status is a smallint.
    Bad values become null; no line is dropped.
    """
    keep = [c for c in df.columns if c not in ("customer_ID", "loan_date", "amount", "fee",
                                               "loan_status", "term", "annual_income")]
    return df.select(
        *keep,
        clean_text(F.col("customer_ID")).alias("customer_ID"),
        parse_day_first_date(F.col("loan_date")).alias("loan_date"),
        parse_rounded_decimal(F.col("amount")).alias("amount"),
        parse_rounded_decimal(F.col("fee")).alias("fee"),
        parse_whole_number(F.col("loan_status"), "smallint").alias("loan_status"),
        clean_text(F.col("term")).alias("term"),
        parse_rounded_decimal(F.col("annual_income")).alias("annual_income"),
    )


def loan_typing(lines: DataFrame) -> DataFrame:
    """One typed row per distinct line, from the earliest delivery."""
    return first_deliveries(type_line_cells(lines)).select(*TYPED_COLUMNS)


def number_lines(dedup: DataFrame, id_col: str = "loan_ID") -> DataFrame:
    """Add a zero-based position in ``(received_at, source_file, line_no)`` order.

    ``dedup`` comes from :func:`first_deliveries` (it carries ``_block``).
    Blocks are (delivery time, file, line block); their sizes are
    prefix-summed per hour of arrival and across hours.
    """
    hour = F.floor(F.unix_micros("received_at") / F.lit(HOUR_MICROS))
    return number_rows(
        dedup, ["received_at", "source_file", "line_no"], ["received_at", "source_file", "_block"], hour, id_col
    )


def violations(df: DataFrame) -> Column:
    """Names of the record rules a raw line breaks, each once, in rule order.

    Whole-number rules look at the raw text, so ``10.5`` breaks ``amount``
    even though typing rounds it; ``Long`` breaks ``term`` (case matters).
    """
    status = parse_whole_number(F.col("loan_status"), "smallint")
    term = clean_text(F.col("term"))
    broken = {
        "customer_ID": clean_text(F.col("customer_ID")).isNull(),
        "loan_date": parse_day_first_date(F.col("loan_date")).isNull(),
        "amount": ~is_whole_number_text(F.col("amount")),
        "fee": ~is_whole_number_text(F.col("fee")),
        "annual_income": ~is_whole_number_text(F.col("annual_income")),
        "loan_status": ~F.coalesce(status.isin(0, 1), F.lit(False)),
        "term": ~F.coalesce(term.isin(*TERMS), F.lit(False)),
    }
    return F.array_compact(F.array(*[F.when(broken[r], F.lit(r)) for r in RULES]))


def checked_lines(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Typed distinct lines with the rules they break in ``violations``; for ``tasks`` see :func:`first_deliveries`."""
    dedup = first_deliveries(lines, tasks)
    return type_line_cells(dedup.withColumn("violations", violations(dedup))).select(*TYPED_COLUMNS, "violations")


def split_by_validity(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`checked_lines` split into clean lines and lines to quarantine, with their violations."""
    return checked.where(F.size("violations") == 0).drop("violations"), checked.where(F.size("violations") > 0)


# ---------------------------------------------------------------- documents

DOC_KEY = ["doc_id", "entry_pos", "loan_pos"]
# Schema of the typed document-loan table.
DOC_TYPED_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("entry_pos", T.IntegerType()),
        T.StructField("loan_pos", T.IntegerType()),
        T.StructField("customer_ID", T.StringType()),
        T.StructField("loan_date", T.DateType()),
        T.StructField("amount", T.LongType()),
        T.StructField("fee", T.LongType()),
        T.StructField("loan_status", T.ShortType()),
        T.StructField("term", T.StringType()),
        T.StructField("annual_income", T.LongType()),
        T.StructField("valid", T.BooleanType()),
    ]
)
DOC_LEAVES = ["customer_ID", "loan_date", "amount", "fee", "loan_status", "term", "annual_income"]


def flatten_documents(docs: DataFrame) -> DataFrame:
    """One text row per element of ``data[].loans[]``, with both positions.

    ``customer_ID`` is the loan's own; ``wrapper_id`` the entry's. Entries
    with an empty or null loan list, and documents without data, give no
    rows. The unnesting runs in the scan task of each document.
    """
    entries = docs.select("doc_id", F.posexplode("data").alias("entry_pos", "entry"))
    loans = entries.select(
        "doc_id",
        "entry_pos",
        F.col("entry.customer_ID").alias("wrapper_id"),
        F.posexplode("entry.loans").alias("loan_pos", "loan"),
    )
    return loans.select(
        "doc_id",
        F.col("entry_pos").cast("int").alias("entry_pos"),
        F.col("loan_pos").cast("int").alias("loan_pos"),
        "wrapper_id",
        *[F.col(f"loan.{c}").alias(c) for c in DOC_LEAVES],
    )


def type_document_loans(flat: DataFrame) -> DataFrame:
    """Strict typing of unnested loans, with ``valid`` flagging rejected loans.

    Numbers are whole (``860.75`` is null here, no rounding); ``valid`` is
    true only when all seven values are present, status is 0 or 1 and term is
    exactly short or long.
    """
    typed = flat.select(
        *DOC_KEY,
        clean_text(F.col("customer_ID")).alias("customer_ID"),
        parse_day_first_date(F.col("loan_date")).alias("loan_date"),
        parse_whole_number(F.col("amount"), "bigint").alias("amount"),
        parse_whole_number(F.col("fee"), "bigint").alias("fee"),
        parse_whole_number(F.col("loan_status"), "smallint").alias("loan_status"),
        clean_text(F.col("term")).alias("term"),
        parse_whole_number(F.col("annual_income"), "bigint").alias("annual_income"),
    )
    present = [F.col(c).isNotNull() for c in DOC_LEAVES]
    valid = present[0]
    for p in present[1:]:
        valid = valid & p
    valid = valid & F.col("loan_status").isin(0, 1) & F.col("term").isin(*TERMS)
    return typed.withColumn("valid", F.coalesce(valid, F.lit(False)))


DOC_GROUP = 1 << 16


def number_document_loans(flat: DataFrame, id_col: str = "loan_ID") -> DataFrame:
    """Zero-based position of each document loan in (doc_id, entry_pos, loan_pos) order.

    A document arrives as one row and is unnested in one task, so the
    within-document numbering runs per document; documents' loan counts are
    prefix-summed across documents.
    """
    coarse = F.floor(F.col("doc_id") / F.lit(DOC_GROUP))
    return number_rows(flat, DOC_KEY, ["doc_id"], coarse, id_col)


def document_mismatches(flat: DataFrame) -> DataFrame:
    """Loans whose own customer differs from the entry holding them (trimmed compare)."""
    w = F.trim(F.col("wrapper_id"))
    c = F.trim(F.col("customer_ID"))
    differs = ~w.eqNullSafe(c)
    return flat.where(differs).select(*DOC_KEY, "wrapper_id", "customer_ID")
