"""Answers that differ only in case or spacing, brought to one spelling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.functions.missing import null_if_missing
from canvass.plans.workspace import new_output_dir, written

#: White space of any script.
BLANK = r"(?U)\s+"


def bare(text: Column | str) -> Column:
    """A text in lower case without white space: two spellings of one answer have the same."""
    return F.regexp_replace(F.lower(text), BLANK, "")


def trimmed(text: Column | str) -> Column:
    """A text without white space at its ends."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def usual_spellings(df: DataFrame, column: str) -> DataFrame:
    """value and spelling for each value of ``column`` that isn't written as usual.

    Of all values that are one answer the most frequent is the usual one, compared exactly, the smallest on a tie;
    white space at its ends is left out.
    """
    counts = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("rank"), "value")).getField("value")
    usual = counts.groupBy(bare("value").alias("bare")).agg(trimmed(best).alias("spelling"))
    return counts.withColumn("bare", bare("value")).join(usual, "bare").filter("value != spelling").select("value", "spelling")


def repair_answers(df: DataFrame, codebook: DataFrame, coded: Sequence[str], free: Sequence[str], untouched: Sequence[str] = ()) -> DataFrame:
    """Every row with its answers in one spelling each; repairing twice changes nothing more.

    A missing-value token, white space at its ends aside, becomes null in all columns; those ``untouched`` stay otherwise
    as they are.  In a ``coded`` column a value that is one of the codebook's labels or display labels but
    for case and spacing becomes that label (the smallest, if several fit); other values stay.  In a ``free`` column all
    values that are one answer take its usual spelling.

    Only values that change are joined to: a short table for each column.  Those of ``free`` columns are stored first, so
    that Spark knows their size and broadcasts them if they are small; otherwise all rows with a common answer
    would go to one task.
    """
    folder = new_output_dir(df.sparkSession, "usual_spellings")
    columns = df.columns
    df = df.withColumns({c: F.when(null_if_missing(trimmed(c)).isNotNull(), F.col(c)) for c in (*coded, *free, *untouched)})
    spellings = {c: written(usual_spellings(df.select(c), c).toDF("_value", "_spelling"), f"{folder}/{i}") for i, c in enumerate(free)}
    labels = codebook.select("column_name", "label", F.explode(F.array("label", "display_label")).alias("text"))
    for c in coded:
        fitting = labels.filter(F.col("column_name") == c).groupBy(bare("text").alias("_bare")).agg(F.min("label").alias("_label"))
        df = df.join(fitting, bare(c) == F.col("_bare"), "left").withColumn(c, F.coalesce("_label", c)).drop("_bare", "_label")
    for c in free:
        df = df.join(spellings[c], F.col(c) == F.col("_value"), "left").withColumn(c, F.coalesce("_spelling", c)).drop("_value", "_spelling")
    return df.select(*columns)
