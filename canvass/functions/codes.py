"""Label <-> code lookups as literal map expressions evaluated inside whole-stage codegen."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _literal_map(mapping: Mapping) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))


def encode_column(col: Column | str, mapping: Mapping[str, int]) -> Column:
    """Exact, case-sensitive label -> code lookup; unknown labels and nulls become null."""
    if not mapping:
        return F.lit(None).cast("int")
    return F.try_element_at(_literal_map(mapping), _col(col)).cast("int")


def decode_column(col: Column | str, mapping: Mapping[int, str]) -> Column:
    """Code -> label lookup; unknown codes and nulls become null."""
    if not mapping:
        return F.lit(None).cast("string")
    return F.try_element_at(_literal_map(mapping), _col(col)).cast("string")


def recode_column(col: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace listed values and keep every other value (dirty labels survive)."""
    c = _col(col)
    if not mapping:
        return c
    return F.coalesce(F.try_element_at(_literal_map(mapping), c), c)
