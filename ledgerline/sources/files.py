"""Landing-file scans and result sinks.

* CSV loan files are read with every cell as text and a header row; the
  line number inside the file is kept so a line keeps its identity.
* Nested JSON loan documents are read with an explicit nested schema whose
  leaves are text (a quoted number read as ``long`` would silently become
  null). Both one-document-per-file and JSON Lines inputs are accepted.
* Results are written as Parquet to a new folder (failing if it exists) or
  as JSON records that keep null fields as explicit ``null``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.ordered import exclusive_prefix
from ledgerline.session import scratch_path
from ledgerline.sources.tables import LOAN_DOCS, LOAN_TEXT

_DOC_BODY = T.StructType([f for f in LOAN_DOCS.fields if f.name == "data"])
# The seven loan fields of a CSV line, bound by position, all text.
_CSV_FIELDS = ", ".join(f"{name} string" for name in LOAN_TEXT.fieldNames())


def numbered_text(spark: SparkSession, path: str) -> DataFrame:
    """source_file, line_no (from 1), received_at and value of every line of the text files at ``path``.

    Large files are read in parallel splits: a line's number is its position
    inside its split plus the line counts of the file's earlier splits,
    carried over a per-split summary.
    """
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    splits = lines.groupBy("source_file", "_split").agg(
        F.count(F.lit(1)).alias("n"), F.min("_pos").alias("_first")
    ).withColumn("_coarse", F.floor(F.col("_split") / F.lit(1 << 30)))
    carried = exclusive_prefix(splits, ["n"], ["_split"], "_coarse", partition_by=["source_file"]).select(
        "source_file", "_split", "_first", "n_before"
    )
    line_no = (F.col("n_before") + F.col("_pos") - F.col("_first") + 1).alias("line_no")
    return lines.join(carried, ["source_file", "_split"], "inner").select("source_file", line_no, "received_at", "value")


def read_loan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read day-first CSV loan files as text lines shaped like ``loan_lines``.

    Columns bind by position to the seven loan fields, every cell as text.
    ``source_file`` is the file's path, ``received_at`` its modification
    time and ``line_no`` the line number in the file (the header is line 1).
    """
    lines = numbered_text(spark, path).where((F.col("line_no") > 1) & (F.trim(F.col("value")) != ""))
    cells = F.from_csv(F.col("value"), _CSV_FIELDS).alias("cells")
    return lines.select("source_file", F.col("line_no").cast("int"), "received_at", cells).select(
        "source_file", "line_no", "received_at", *[F.col(f"cells.{c}").alias(c) for c in LOAN_TEXT.fieldNames()]
    )


def read_loan_json(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read nested loan documents shaped like ``loan_docs``.

    ``multi_line=True`` reads one document per file; such a file is read by
    one task, so large feeds should land as many files or as JSON Lines
    (``multi_line=False``), one ``{"data": [...]}`` object per line. A
    document is identified by its file, and in JSON Lines by its line too.
    """
    if multi_line:
        raw = spark.read.schema(_DOC_BODY).option("multiLine", True).json(path)
        name, received = F.col("_metadata.file_path"), F.col("_metadata.file_modification_time")
        return raw.select(F.xxhash64(name).alias("doc_id"), name.alias("file_name"), received.alias("received_at"), "data")
    lines = numbered_text(spark, path).where(F.trim(F.col("value")) != "")
    return lines.select(
        F.xxhash64("source_file", "line_no").alias("doc_id"),
        F.col("source_file").alias("file_name"),
        "received_at",
        F.from_json("value", _DOC_BODY).getField("data").alias("data"),
    )


def write_parquet_new(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet to a new folder; fails if ``path`` exists."""
    df.write.mode("errorifexists").parquet(path)


def stored(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table as read back.

    The table goes to ``path``, which must not exist yet, or else to a new
    folder called after ``name`` below the shared checkpoint folder.
    """
    path = path or scratch_path(df.sparkSession, name)
    write_parquet_new(df, path)
    return df.sparkSession.read.parquet(path)


def write_json_records(df: DataFrame, path: str, mode: str = "errorifexists", compression: str = "none") -> None:
    """Write one JSON object per row, keeping null fields as explicit nulls."""
    df.write.mode(mode).option("ignoreNullFields", False).json(path, compression=compression)


def to_json_records(df: DataFrame, key_cols: list[str] | None = None) -> DataFrame:
    """One JSON text per row with explicit nulls (for APIs that return records)."""
    key_cols = key_cols or []
    body = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return df.select(*key_cols, body.alias("record"))
