r"""Quality rules: per-document counts and cross-document line frequency.

Base rules look at one document: too few words, or too many words inside
8-word windows that the text repeats. Across documents, normalised lines are
hashed and counted per source. A line is boilerplate if many different documents
of its source have it; copies of one document, equal but for case and white
space, count once. A document is depleted, and rejected, if little of it is left
without its boilerplate lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import WORD_BREAKS, documents

WINDOW = 8
ESCAPED_BREAKS = WORD_BREAKS.replace("\\", "\\\\")
ESCAPED_WORD = ESCAPED_BREAKS.replace("[", "[^", 1)

# Words of `text`; hashes of its 8-word windows, from one hash a word.
WORDS = f"filter(split(coalesce(text, ''), '{ESCAPED_BREAKS}+'), w -> w <> '')"
WINDOW_HASHES = (
    f"CASE WHEN size(word_hashes) >= {WINDOW} THEN transform(sequence(0, size(word_hashes) - {WINDOW}), i -> xxhash64("
    + ", ".join(f"word_hashes[i + {k}]" for k in range(WINDOW))
    + ")) ELSE array() END"
)
# Words in windows that occur twice or more. Equal hashes are neighbours once sorted; each repeated window adds the
# words that the one before it does not cover. Texts without repeated windows skip the sort.
REPEATED_WORDS = f"""
CASE WHEN size(array_distinct(windows)) = size(windows) THEN 0L ELSE
  aggregate(
    transform(array(array_sort(transform(windows, (h, i) -> struct(h AS h, i AS at)))), s ->
      array_sort(transform(
        filter(s, (x, i) -> coalesce(get(s, i - 1).h = x.h, false) OR coalesce(get(s, i + 1).h = x.h, false)),
        x -> x.at
      ))
    )[0],
    struct(-{WINDOW} AS last, 0L AS total),
    (seen, at) -> struct(at AS last, seen.total + least({WINDOW}, at - seen.last) AS total),
    seen -> seen.total
  ) END
"""
NORMAL_LINE = f"trim(regexp_replace(lower(l), '{ESCAPED_BREAKS}+', ' '))"


def document_counts(docs: DataFrame) -> DataFrame:
    """doc_id and source with word, symbol, repeated-line and repeated-window counts of each whole text."""
    words = docs.select(
        "doc_id",
        "source",
        F.xxhash64("text").alias("text_hash"),
        F.expr(WORDS).alias("words"),
        F.expr("regexp_count(coalesce(text, ''), '[#*$%&|<>]')").cast("long").alias("n_symbols"),
        F.expr(f"filter(split(coalesce(text, ''), '\\n'), l -> l rlike '{ESCAPED_WORD}')").alias("lines"),
    )
    hashed = words.select(
        "doc_id",
        "source",
        "text_hash",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("word_hashes"),
    )
    counted = hashed.withColumn("windows", F.expr(WINDOW_HASHES)).withColumn("n_repeat_words", F.expr(REPEATED_WORDS))
    return counted.drop("word_hashes", "windows")


def hashed_lines(docs: DataFrame) -> DataFrame:
    """One row per line with a word: hashes of the normalised line and of all lines of its document."""
    normal = F.expr(f"filter(transform(split(coalesce(text, ''), '\\n'), l -> {NORMAL_LINE}), l -> l <> '')")
    lines = docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), normal.alias("lines"))
    hashed = lines.withColumn("lines_hash", F.xxhash64("lines"))
    numbered = hashed.select("doc_id", "source", "text_hash", "lines_hash", F.posexplode("lines").alias("at", "line"))
    return numbered.select(
        "doc_id",
        "source",
        "text_hash",
        "at",
        F.xxhash64("line").alias("line_hash"),
        "lines_hash",
        F.size(F.split("line", " ")).alias("line_words"),
    )


def boilerplate(docs: DataFrame, share: float = 0.01, least: int = 10) -> DataFrame:
    """host (a source) and line_hash of lines that ``least`` and over ``share`` of the source's documents have."""
    sources = docs.groupBy(F.col("source").alias("host")).agg(F.count("*").alias("n_host"))
    spread = (
        hashed_lines(docs)
        .groupBy("source", "line_hash", "lines_hash")
        .agg(F.lit(1).alias("n"))
        .groupBy("source", "line_hash")
        .agg(F.count("*").alias("n_docs"))
        .where(F.col("n_docs") >= least)
    )
    limited = spread.join(sources, spread["source"].eqNullSafe(sources["host"]))
    return limited.where(F.col("n_docs") > share * F.col("n_host")).select("host", "line_hash")


def remove_boilerplate(docs: DataFrame, common: DataFrame) -> DataFrame:
    """``docs`` with the lines of ``common`` taken out of their texts; all other lines stay as they are, in order."""
    lines = hashed_lines(docs)
    same_line = lines["source"].eqNullSafe(common["host"]) & (lines["line_hash"] == common["line_hash"])
    removed = (
        lines.join(common, same_line, "left_semi")
        .groupBy(F.col("doc_id").alias("of_doc"), F.col("source").alias("of_source"), F.col("text_hash").alias("of_text"))
        .agg(F.collect_set("line_hash").alias("removed_lines"))
    )
    same_row = F.col("doc_id").eqNullSafe(F.col("of_doc")) & F.col("source").eqNullSafe(F.col("of_source"))
    joined = docs.join(removed, same_row & (F.xxhash64("text") == F.col("of_text")), "left")
    rest = F.expr(f"array_join(filter(split(text, '\\n'), l -> NOT array_contains(removed_lines, xxhash64({NORMAL_LINE}))), '\n')")
    return joined.withColumn("text", F.when(F.isnull("removed_lines"), F.col("text")).otherwise(rest)).select(*docs.columns)


def judge_quality(
    docs: DataFrame, share: float = 0.01, least: int = 10, left: float = 0.2, common: DataFrame | None = None
) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (doc_id, text, source; other columns are ignored).

    A line is boilerplate from ``least`` documents on, if over ``share`` of its
    source's documents have it, copies counted once. A document is depleted if under ``left`` of its
    words are outside boilerplate lines. A null text has no words and fails the
    base rules; a null source is a source of its own; repeated rows get the same
    verdict. ``common`` has the boilerplate lines if they are known already.
    """
    counts = document_counts(docs)
    lines = hashed_lines(docs)
    common = boilerplate(docs, share, least) if common is None else common
    same_line = lines["source"].eqNullSafe(common["host"]) & (lines["line_hash"] == common["line_hash"])
    removed = (
        lines.join(common, same_line, "left_semi")
        .dropDuplicates(["doc_id", "text_hash", "source", "at"])
        .groupBy("doc_id", "text_hash", F.coalesce("source", F.lit("")).alias("in_source"), F.isnull("source").alias("no_source"))
        .agg(F.sum("line_words").alias("boilerplate_words"))
    )
    keyed = counts.withColumns({"in_source": F.coalesce("source", F.lit("")), "no_source": F.isnull("source")})
    joined = keyed.join(removed, ["doc_id", "text_hash", "in_source", "no_source"], "left")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    outside = F.col("n_words") - F.coalesce("boilerplate_words", F.lit(0))
    return joined.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (outside >= left * F.col("n_words"))).alias("kept"),
        F.coalesce("boilerplate_words", F.lit(0)).cast("long").alias("boilerplate_words"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    return judge_quality(documents(spark, folder))
