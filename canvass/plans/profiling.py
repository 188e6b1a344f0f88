"""Profiling jobs over the raw survey: sizes, types, gaps, duplicates and value reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.functions.calendar import try_parse_submitted_at
from canvass.operators import clean, profile
from canvass.schema import RAW_COLUMNS
from canvass.sources.tables import read_codebook, read_raw_survey, read_table


def raw_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of raw survey rows, repeats and all-null rows included."""
    return profile.row_count(read_table(spark, base_dir, "survey_raw"))


def schema_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw column: position, name, type and non-null count after missing tokens are nulled."""
    return profile.schema_profile(read_raw_survey(spark, base_dir))


def duplicate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of raw rows that repeat an earlier identical row."""
    return profile.duplicate_count(read_raw_survey(spark, base_dir))


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls per column after deduplication, and after filling self_employed with its mode.

    Both counts come from one aggregate over the deduplicated rows.
    """
    deduped = clean.drop_duplicates(read_raw_survey(spark, base_dir))
    mode = clean.column_mode(deduped, "self_employed").scalar()
    after = {c: (F.coalesce(F.col(c), mode) if c == "self_employed" else F.col(c)) for c in RAW_COLUMNS}
    counts = deduped.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"b_{c}") for c in RAW_COLUMNS],
        *[F.count_if(after[c].isNull()).alias(f"a_{c}") for c in RAW_COLUMNS],
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(c).alias("column_name"),
                F.col(f"b_{c}").cast("bigint").alias("nulls"),
                F.col(f"a_{c}").cast("bigint").alias("nulls_after_impute"),
            )
            for i, c in enumerate(RAW_COLUMNS, start=1)
        ]
    )
    return counts.select(F.inline(cells))


def describe_categorical(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw column over deduplicated rows: count, distinct count, most frequent value and its frequency."""
    return profile.describe_categorical(clean.drop_duplicates(read_raw_survey(spark, base_dir)), RAW_COLUMNS)


def distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct value (null included) of each raw answer column, to review categories."""
    return profile.distinct_values(read_raw_survey(spark, base_dir), RAW_COLUMNS[1:])


def time_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest parsed submission time; repeats cannot change it, so no deduplication is needed."""
    raw = read_raw_survey(spark, base_dir)
    return profile.time_range(raw.select(try_parse_submitted_at("submitted_at").alias("submitted_at")))


def column_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most frequent value of each raw column over deduplicated rows, and how many rows hold it."""
    return profile.column_modes(clean.drop_duplicates(read_raw_survey(spark, base_dir)), RAW_COLUMNS)


def codebook_conformance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw answer values matching no codebook label of their column, with row counts."""
    return profile.nonconforming_values(read_raw_survey(spark, base_dir), read_codebook(spark, base_dir))
