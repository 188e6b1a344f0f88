"""Missing-value handling for raw survey text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from canvass.schema import MISSING_TOKENS


def null_if_missing(col: Column | str, tokens: list[str] | None = None) -> Column:
    """Null when the text equals one of the missing-value tokens exactly, else the text unchanged.

    Matching is exact (no trimming, case-sensitive), so ``"NA "`` stays a value.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(tokens if tokens is not None else MISSING_TOKENS), c)
