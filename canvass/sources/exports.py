"""Folders of survey exports: CSV files that name their columns in a header, each in an order of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canvass.schema import RAW_SCHEMA
from canvass.sources.csv import read_csv_by_name


def column_of(header: str) -> str:
    """The survey column that a header's name stands for."""
    return "submitted_at" if header == "Timestamp" else header.lower()


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """All files under ``path`` as one table of raw responses: 17 text columns, one row for each record.

    Each value goes to the column that its own file's header names.  A value that is exactly a missing-value token is
    null; all other text is unchanged, commas, quotes and edge spaces included.  A column that a file lacks is null there, and
    one that the survey doesn't have is left out.
    """
    return read_csv_by_name(spark, path, RAW_SCHEMA, rename=column_of)
