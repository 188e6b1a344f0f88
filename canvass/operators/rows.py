"""Whole rows as keys: the texts of a row packed into one, so that grouping by all columns moves and holds less."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands between two texts, and starts the marks for null and for the two signs themselves.
BETWEEN, MARK = "\u0001", "\u0002"


def _texts(df: DataFrame) -> list[str]:
    return [name for name, kind in df.dtypes if kind == "string"]


def _marked(name: str) -> Column:
    text = F.replace(F.replace(F.col(f"`{name}`"), F.lit(MARK), F.lit(f"{MARK}b")), F.lit(BETWEEN), F.lit(f"{MARK}a"))
    return F.coalesce(text, F.lit(f"{MARK}n"))


def _plain(part: Column) -> Column:
    return F.when(part != f"{MARK}n", F.replace(F.replace(part, F.lit(f"{MARK}a"), F.lit(BETWEEN)), F.lit(f"{MARK}b"), F.lit(MARK)))


def packed(df: DataFrame) -> DataFrame:
    """``df`` with all its text columns in one, ``_texts``, after the others.  Packed rows are equal if the rows are (null equals null)."""
    texts = _texts(df)
    others = [F.col(f"`{c}`") for c in df.columns if c not in texts]
    return df.select(*others, F.concat_ws(BETWEEN, *map(_marked, texts)).alias("_texts"))


def unpacked(rows: DataFrame, like: DataFrame, *more: str) -> DataFrame:
    """The columns of ``like`` from its packed ``rows``, and the columns ``more`` that were added to them."""
    texts = _texts(like)
    parts = rows.withColumn("_texts", F.split("_texts", BETWEEN))
    return parts.select(*[_plain(F.col("_texts")[texts.index(c)]).alias(c) if c in texts else F.col(f"`{c}`") for c in like.columns], *more)
