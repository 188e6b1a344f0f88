"""Profiling operators: whole-table summaries that stay lazy (results are one-row or per-column DataFrames).

Per-column summaries first unpivot the table to ``(column_name, value)`` and count each
value with a partial aggregate, so a table with many columns is still one scan and one
shuffle of pre-combined counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.functions.calendar import try_parse_submitted_at
from canvass.operators.rows import packed, unpacked


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def _positions(spark: SparkSession, cols: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(i, c) for i, c in enumerate(cols, start=1)], "position int, column_name string")


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column: position (1-based), column_name, data_type and non_null count, in one scan."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns])
    long = counts.unpivot([], df.columns, "column_name", "non_null")
    types = df.sparkSession.createDataFrame(
        [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields, start=1)],
        "position int, column_name string, data_type string",
    )
    return types.join(long, "column_name").select("position", "column_name", "data_type", "non_null")


def _row_groups(df: DataFrame) -> DataFrame:
    """Each distinct row, packed, and how often it occurs, ``_n``."""
    rows = packed(df)
    return rows.groupBy(*[F.col(f"`{c}`") for c in rows.columns]).agg(F.count(F.lit(1)).alias("_n"))


def duplicate_count(df: DataFrame) -> DataFrame:
    """One row: ``duplicate_rows`` = rows minus distinct rows (null equals null)."""
    groups = _row_groups(df)
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def null_counts(df: DataFrame, name: str = "nulls") -> DataFrame:
    """Per column: position, column_name and the number of nulls, in one scan."""
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
    long = counts.unpivot([], df.columns, "column_name", name)
    return _positions(df.sparkSession, df.columns).join(long, "column_name").select("position", "column_name", name)


def value_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows per (column_name, value) over the text columns ``cols``; null is one value."""
    cols = list(cols or df.columns)
    long = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in cols]).unpivot([], cols, "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def describe_categorical(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: count (non-null values), unique (distinct non-null), top (most frequent, smallest on a tie), freq."""
    counts = value_counts(df, cols).filter(F.col("value").isNotNull())
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("value")))
    summary = counts.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("count"),
        F.count(F.lit(1)).cast("bigint").alias("unique"),
        best.alias("_best"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in (cols or df.columns)], "column_name string")
    return names.join(summary, "column_name", "left").select(
        "column_name",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"),
        F.col("_best.value").alias("top"),
        (-F.col("_best.neg_n")).cast("bigint").alias("freq"),
    )


def column_modes(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: mode (most frequent non-null value, smallest on a tie) and mode_count (0 if none)."""
    d = describe_categorical(df, cols)
    return d.select("column_name", F.col("top").alias("mode"), F.coalesce("freq", F.lit(0)).cast("bigint").alias("mode_count"))


def distinct_values(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Every distinct (column_name, value) pair, null counted as one value."""
    cols = list(cols or df.columns)
    long = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in cols]).unpivot([], cols, "column_name", "value")
    return long.distinct()


def time_range(df: DataFrame, col: str = "submitted_at") -> DataFrame:
    """One row: earliest and latest value of ``col``, nulls skipped."""
    return df.agg(F.min(col).alias("first_submitted_at"), F.max(col).alias("last_submitted_at"))


def nonconforming_values(df: DataFrame, codebook: DataFrame) -> DataFrame:
    """For each codebook column of ``df``: non-null values that are not a label of that column, with row counts."""
    names = [r["column_name"] for r in codebook.select("column_name").distinct().collect()]
    cols = [c for c in df.columns if c in names]
    counts = value_counts(df, cols).filter(F.col("value").isNotNull())
    labels = codebook.select("column_name", F.col("label").alias("value")).distinct()
    return counts.join(labels, ["column_name", "value"], "left_anti").select(
        "column_name", "value", F.col("n").cast("bigint").alias("rows")
    )


def cleaning_audit(raw: DataFrame, impute_col: str = "self_employed", ts_col: str = "submitted_at") -> DataFrame:
    """One-row audit of a cleaning run over raw text rows (missing tokens already null).

    raw_rows, duplicate_rows, clean_rows, ``<impute_col>`` nulls, its mode, nulls left after
    filling with the mode, and the first and last parsed submission time among the
    deduplicated rows.  Deduplication runs once and all figures come from its groups.
    """
    groups = unpacked(_row_groups(raw), raw, "_n")
    ts = try_parse_submitted_at(F.col(ts_col))
    answers = groups.groupBy(F.col(impute_col).alias("_answer")).agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_clean"), F.min(ts).alias("_first"), F.max(ts).alias("_last")
    )
    unknown = F.col("_answer").isNull()
    totals = answers.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("raw_rows"),
        F.coalesce(F.sum("_clean"), F.lit(0)).alias("clean_rows"),
        F.coalesce(F.sum(F.when(unknown, F.col("_clean"))), F.lit(0)).alias("_nulls"),
        F.min(F.when(~unknown, F.struct(-F.col("_clean"), "_answer")))["_answer"].alias("_mode"),
        F.min("_first").alias("first_submitted_at"),
        F.max("_last").alias("last_submitted_at"),
    )
    return totals.select(
        "raw_rows",
        (F.col("raw_rows") - F.col("clean_rows")).alias("duplicate_rows"),
        "clean_rows",
        F.col("_nulls").alias(f"{impute_col}_nulls"),
        F.col("_mode").alias(f"{impute_col}_mode"),
        F.when(F.col("_mode").isNull(), F.col("_nulls")).otherwise(F.lit(0).cast("bigint")).alias("nulls_after_impute"),
        "first_submitted_at",
        "last_submitted_at",
    )
