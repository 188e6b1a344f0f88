"""Parsing raw CSV uploads, stored one text line per row, into raw survey records.

Each upload is one file: line 1 is its header and every later non-empty line is a record.
Records bind to survey columns through their upload's header, so the lines of an upload
are joined to that upload's parsed header on ``upload_id``.  The header side has one row
per upload; adaptive execution broadcasts it when its measured size is small and
otherwise runs a sort-merge join whose skewed partitions (one huge upload) are split.
Parsing itself is built from native string and array functions, so it stays in the JVM.

Parsing rules:

* one trailing carriage return is removed from each line; empty lines are skipped;
* fields are split on commas outside double quotes; a quoted field loses its quotes and
  doubled quotes become one; nothing is trimmed;
* header names bind to columns: ``Timestamp`` is ``submitted_at``, other names are
  lower-cased; unknown names (such as ``Comments``) are ignored and a survey column absent
  from the header is null;
* a field equal to a missing-value token is null;
* a record is rejected as ``field_count`` when its field count differs from the header's,
  else as ``bad_timestamp`` when ``submitted_at`` is present but not an ``M/d/yyyy H:mm`` time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.functions.calendar import try_parse_submitted_at
from canvass.functions.missing import null_if_missing
from canvass.schema import EXPORT_NAMES, RAW_COLUMNS

# A comma splits fields when an even number of quotes follows it, i.e. it is outside quotes.
_COMMA_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'

FIELD_COUNT = "field_count"
BAD_TIMESTAMP = "bad_timestamp"


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(line: Column) -> Column:
    """CSV line -> array of field texts (quotes removed, doubled quotes undone)."""
    return F.transform(F.split(line, _COMMA_OUTSIDE_QUOTES, -1), _unquote)


def _bound_name(name: Column) -> Column:
    return F.when(name == "Timestamp", F.lit("submitted_at")).otherwise(F.lower(name))


def parse_headers(lines: DataFrame) -> DataFrame:
    """One row per upload with its header: field count, names and the position of each survey column.

    Output columns: ``upload_id``, ``header_names`` (array), ``header_size`` and
    ``pos_<column>`` for every survey column (1-based, 0 when absent).
    """
    header = (
        lines.filter(F.col("line_no") == 1)
        .groupBy("upload_id")
        .agg(F.min("line").alias("header_line"))
        .select("upload_id", split_fields(strip_carriage_return(F.col("header_line"))).alias("header_names"))
    )
    bound = F.transform(F.col("header_names"), _bound_name)
    return header.select(
        "upload_id",
        "header_names",
        F.size("header_names").alias("header_size"),
        *[F.array_position(bound, F.lit(c)).cast("int").alias(f"pos_{c}") for c in RAW_COLUMNS],
    )


def parse_uploads(lines: DataFrame) -> DataFrame:
    """Every record line of every upload, parsed and judged.

    One row per non-empty line after line 1: ``upload_id``, ``line_no``, ``file_name``,
    ``received_at``, ``line`` (as received), ``reason`` (null when accepted, else
    ``field_count`` or ``bad_timestamp``) and the 17 survey columns as text (null on
    rejected rows).
    """
    headers = parse_headers(lines)
    text = strip_carriage_return(F.col("line"))
    records = (
        lines.filter(F.col("line_no") > 1)
        .withColumn("_text", text)
        .filter(F.col("_text") != "")
        .withColumn("_fields", split_fields(F.col("_text")))
        .join(headers, "upload_id", "left")
    )
    fields = F.col("_fields")

    def bound(c: str) -> Column:
        pos = F.col(f"pos_{c}")
        return F.when(pos > 0, null_if_missing(F.try_element_at(fields, pos)))

    size_ok = F.coalesce(F.size(fields) == F.col("header_size"), F.lit(False))
    ts_text = bound("submitted_at")
    ts_bad = ts_text.isNotNull() & try_parse_submitted_at(ts_text).isNull()
    reason = F.when(~size_ok, F.lit(FIELD_COUNT)).when(ts_bad, F.lit(BAD_TIMESTAMP))
    judged = records.withColumn("reason", reason)
    accepted = F.col("reason").isNull()
    return judged.select(
        "upload_id",
        "line_no",
        "file_name",
        "received_at",
        "line",
        "reason",
        *[F.when(accepted, bound(c)).alias(c) for c in RAW_COLUMNS],
    )


def accepted_records(parsed: DataFrame) -> DataFrame:
    """Accepted records: upload_id, line_no and the 17 survey columns as text."""
    return parsed.filter(F.col("reason").isNull()).select("upload_id", "line_no", *RAW_COLUMNS)


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Quarantine: upload_id, line_no, the line as received and the rejection reason."""
    return parsed.filter(F.col("reason").isNotNull()).select("upload_id", "line_no", "line", "reason")


def validation_report(lines: DataFrame) -> DataFrame:
    """Per upload: line counts, record outcomes and header problems.

    Columns: ``upload_id``, ``file_name``, ``received_at``, ``lines`` (all lines, header
    included), ``empty_lines``, ``accepted``, ``bad_field_count``, ``bad_timestamp``,
    ``missing_columns`` (export column names absent from the header, sorted) and
    ``extra_columns`` (header names that are not export column names, sorted; exact match).
    One aggregation per upload with partial aggregation, so a huge upload is pre-combined
    on every task before the shuffle.
    """
    text = strip_carriage_return(F.col("line"))
    line_stats = lines.groupBy("upload_id").agg(
        F.min("file_name").alias("file_name"),
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(text == "").alias("empty_lines"),
    )
    outcome_stats = (
        parse_uploads(lines)
        .groupBy("upload_id")
        .agg(
            F.count_if(F.col("reason").isNull()).alias("accepted"),
            F.count_if(F.col("reason") == FIELD_COUNT).alias("bad_field_count"),
            F.count_if(F.col("reason") == BAD_TIMESTAMP).alias("bad_timestamp"),
        )
    )
    expected = F.array(*[F.lit(n) for n in EXPORT_NAMES])
    names = F.col("header_names")
    header_stats = parse_headers(lines).select(
        "upload_id",
        F.array_sort(F.filter(expected, lambda n: ~F.array_contains(names, n))).alias("missing_columns"),
        F.array_sort(F.filter(names, lambda n: ~F.array_contains(expected, n))).alias("extra_columns"),
    )
    return (
        line_stats.join(outcome_stats, "upload_id", "left")
        .join(header_stats, "upload_id", "left")
        .select(
            "upload_id",
            "file_name",
            "received_at",
            "lines",
            "empty_lines",
            F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
            F.coalesce("bad_field_count", F.lit(0)).cast("bigint").alias("bad_field_count"),
            F.coalesce("bad_timestamp", F.lit(0)).cast("bigint").alias("bad_timestamp"),
            "missing_columns",
            "extra_columns",
        )
    )
