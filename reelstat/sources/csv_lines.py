"""Parse uploaded rating CSV files held as one row per physical line.

Keeping the lines as rows keeps each row's file name and line number, which the
quarantine needs, and lets Spark parse every line in parallel with its own
string functions (no Python in the loop).

Line rules:

* line 1 of every file is its header and gives no row;
* a trailing carriage return is removed before anything else;
* fields are split on commas outside double quotes; surrounding spaces and
  enclosing double quotes are removed from each field;
* fields bind by position as ``user_id`` (64-bit whole number), ``movie_id``
  (64-bit whole number), ``rating`` (decimal number, ``NaN`` allowed) and
  ``rated_at`` (64-bit whole number).

Two readings are offered.  The *lenient scan* turns missing, empty or
unreadable fields into nulls and ignores fields after the fourth; only blank
lines and header lines give no row.  The *strict ingest* also skips lines that
start with ``#``, and accepts a line only when it has exactly four readable
fields; every other line goes to a quarantine with the first reason it fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.config import RATINGS_CSV_HEADER

# From the end of the line, a field runs up to the next comma outside quotes.  Possessive
# repetitions neither go back nor recurse, so a line takes time in proportion to its length.
_FIELD_BACKWARDS = r',((?:[^",]++|"[^"]*+(?:"|$))*+)'
_WHOLE = r"^[+-]?[0-9]+$"
_DECIMAL = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$"

LINE_COLUMNS = ["file_name", "line_no", "user_id", "movie_id", "rating", "rated_at"]
REASONS = ["header", "field_count", "empty_field", "not_a_number"]


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def split_fields(text: Column) -> Column:
    """Fields of a CSV line, split on commas outside double quotes, then cleaned.

    A comma followed by an even number of double quotes lies outside them.  Each
    field loses its surrounding spaces and one pair of enclosing quotes.
    """
    backwards = F.regexp_extract_all(F.concat(F.lit(","), F.reverse(text)), F.lit(_FIELD_BACKWARDS), F.lit(1))
    quoted = F.transform(F.reverse(backwards), lambda f: F.reverse(f))
    raw = F.when(F.contains(text, F.lit('"')), quoted).otherwise(F.split(text, ",", -1))
    return F.transform(raw, lambda f: F.trim(F.regexp_replace(F.trim(f), r'^"(.*)"$', "$1")))


def parse_whole(field: Column) -> Column:
    """A 64-bit whole number, or null when the text is not one or does not fit."""
    return F.when(field.rlike(_WHOLE), field.try_cast("bigint"))


def parse_decimal(field: Column) -> Column:
    """A decimal number as a double (``NaN`` allowed), or null when unreadable."""
    return F.when(field.rlike(_DECIMAL), field.try_cast("double"))


def _prepared(lines: DataFrame) -> DataFrame:
    """Lines with their text and fields, each computed once per line.

    The fields come out of a one-element generator: Catalyst does not push
    filters through it, so a filter on the fields never re-splits the line.
    """
    text = strip_cr(F.col("line"))
    parsed = F.struct(text.alias("_text"), split_fields(text).alias("_fields"))
    return lines.select(
        "file_name",
        F.col("line_no").cast("bigint").alias("line_no"),
        "line",
        "received_at",
        F.inline(F.array(parsed)),
    )


def typed_fields(fields: Column) -> list[Column]:
    """The four typed columns bound by position from cleaned fields."""
    return [
        parse_whole(F.get(fields, 0)).alias("user_id"),
        parse_whole(F.get(fields, 1)).alias("movie_id"),
        parse_decimal(F.get(fields, 2)).alias("rating"),
        parse_whole(F.get(fields, 3)).alias("rated_at"),
    ]


def is_header(text: Column) -> Column:
    return text == F.lit(RATINGS_CSV_HEADER)


def is_blank(text: Column) -> Column:
    return F.trim(text) == F.lit("")


def is_skipped(line_no: Column, text: Column) -> Column:
    """Lines the strict ingest skips: line 1, blank lines, ``#`` comment lines."""
    return (line_no == 1) | is_blank(text) | text.startswith("#")


def scan_lines(lines: DataFrame) -> DataFrame:
    """Lenient scan: one typed row per line except line 1, blank and header lines.

    Unreadable, empty or missing fields become null; nothing is filtered on
    values.  Columns: ``file_name, line_no, user_id, movie_id, rating, rated_at``.
    """
    p = _prepared(lines)
    kept = p.where((F.col("line_no") != 1) & ~is_blank(F.col("_text")) & ~is_header(F.col("_text")))
    return kept.select("file_name", "line_no", *typed_fields(F.col("_fields")))


def reject_reason(text: Column, fields: Column) -> Column:
    """First failed check of a non-skipped line, or null when the line is good."""
    def whole(i: int) -> Column:
        return parse_whole(F.get(fields, i)).isNotNull()

    numbers_ok = whole(0) & whole(1) & F.get(fields, 2).rlike(_DECIMAL) & whole(3)
    return (
        F.when(is_header(text), F.lit("header"))
        .when(F.size(fields) != 4, F.lit("field_count"))
        .when(F.exists(fields, lambda f: f == F.lit("")), F.lit("empty_field"))
        .when(~numbers_ok, F.lit("not_a_number"))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its class: ``skipped``, ``rejected`` (with ``reason``) or ``good``."""
    p = _prepared(lines)
    skipped = is_skipped(F.col("line_no"), F.col("_text"))
    reason = F.when(~skipped, reject_reason(F.col("_text"), F.col("_fields")))
    return p.select(
        "file_name",
        "line_no",
        "line",
        "received_at",
        "_fields",
        F.when(skipped, F.lit("skipped")).when(reason.isNotNull(), F.lit("rejected")).otherwise(F.lit("good")).alias("line_class"),
        reason.alias("reason"),
    )


def ingest_lines(lines: DataFrame) -> DataFrame:
    """Strict ingest: typed rows of the good lines only."""
    good = classify_lines(lines).where(F.col("line_class") == "good")
    return good.select("file_name", "line_no", *typed_fields(F.col("_fields")))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Non-skipped lines that fail a check: ``file_name, line_no, line, reason``."""
    bad = classify_lines(lines).where(F.col("line_class") == "rejected")
    return bad.select("file_name", "line_no", "line", "reason")


def file_summary(lines: DataFrame) -> DataFrame:
    """Per file: landing time (least ``received_at``) and good, rejected, skipped line counts."""
    c = classify_lines(lines)
    return c.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("line_class") == "good").alias("n_good"),
        F.count_if(F.col("line_class") == "rejected").alias("n_rejected"),
        F.count_if(F.col("line_class") == "skipped").alias("n_skipped"),
    )


def bronze_from_lines(lines: DataFrame) -> DataFrame:
    """Leniently scanned rows in the feed's shape, stamped with their file's landing time.

    ``ingested_at`` is the ``received_at`` the upload carries on each line: the
    time its file landed (the same second for every line of a file).
    """
    kept = _prepared(lines).where((F.col("line_no") != 1) & ~is_blank(F.col("_text")) & ~is_header(F.col("_text")))
    return kept.select(*typed_fields(F.col("_fields")), F.col("received_at").alias("ingested_at"))


def daily_quality(lines: DataFrame) -> DataFrame:
    """Per UTC day on which files landed: files, lines, and good, rejected and skipped lines.

    A file lands on the day of its least ``received_at``.  ``reject_share`` is
    rejected lines over non-skipped lines (null when a day has none).
    """
    files = file_summary(lines)
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))
    return (
        files.groupBy(day.alias("landing_date"))
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sum("n_lines").cast("bigint").alias("n_lines"),
            F.sum("n_good").cast("bigint").alias("n_good"),
            F.sum("n_rejected").cast("bigint").alias("n_rejected"),
            F.sum("n_skipped").cast("bigint").alias("n_skipped"),
        )
        .withColumn(
            "reject_share",
            F.when(
                F.col("n_good") + F.col("n_rejected") > 0,
                F.round(F.col("n_rejected") / (F.col("n_good") + F.col("n_rejected")), 6),
            ),
        )
    )
