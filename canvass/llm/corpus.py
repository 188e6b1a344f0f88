"""The tables a corpus job reads, and the words of a text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.sources.tables import read_table

#: A word: a run of characters other than space and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The document table: doc_id, text, lang, source, n_chars."""
    return read_table(spark, base_dir, "documents")


def text_or_empty(text: str | Column = "text") -> Column:
    """A text column with null as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; other letters stay as they are."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def word_count(text: Column) -> Column:
    """Number of words in a text; null counts as no words."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def stored_order(docs: DataFrame) -> Column:
    """A whole number for each row of a table that Spark has written, rising in the order it was written in.

    Readers deal files out by size, so the order is taken from the files' numbers and the rows'
    places in them.
    """
    file = docs.metadataColumn("_metadata")
    number = [F.coalesce(F.regexp_extract(file["file_name"], pattern, 1).try_cast("bigint"), F.lit(0)) for pattern in (r"^part-(\d+)", r"-c(\d+)\.")]
    return F.shiftleft(number[0], 42) + F.shiftleft(number[1], 32) + file["row_index"]
