"""Loading the survey tables stored as Parquet under one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from canvass.functions.missing import null_if_missing
from canvass.schema import RAW_COLUMNS


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir`` (``<base_dir>/<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan through Catalyst."""
    return spark.read.parquet(table_path(base_dir, name))


def read_raw_survey(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw survey responses with missing-value tokens turned into nulls, 17 text columns in table order.

    Not spread: the first step over raw rows is usually a full-row deduplication, whose
    own shuffle already distributes the work; an extra round-robin pass costs more than
    it saves.
    """
    raw = read_table(spark, base_dir, "survey_raw")
    return raw.select(*[null_if_missing(c).alias(c) for c in RAW_COLUMNS])


def read_coded(spark: SparkSession, base_dir: str) -> DataFrame:
    """The encoded response table."""
    return read_table(spark, base_dir, "coded_responses")


def read_codebook(spark: SparkSession, base_dir: str) -> DataFrame:
    """The answer-scale table (column_name, label, code, display_label, display_order)."""
    return read_table(spark, base_dir, "codebook")


def read_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw CSV upload lines (upload_id, file_name, received_at, line_no, line)."""
    return read_table(spark, base_dir, "csv_lines")
