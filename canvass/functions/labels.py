"""Display labels with catch-all branches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def conditional_label(col: Column | str, cases: Sequence[tuple[object, str]], default: str) -> Column:
    """First matching ``(value, label)`` case, else ``default``; a null input takes ``default``."""
    c = _col(col)
    expr = None
    for value, label in cases:
        expr = (F.when(c == F.lit(value), F.lit(label)) if expr is None else expr.when(c == F.lit(value), F.lit(label)))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def interaction_label(work_interest: Column | str, family_history: Column | str, sep: str = " & ") -> Column:
    """Work-interest x family-history label; never null.

    Work interest 1 is ``No Interest``, 2 ``Maybe Interest``, anything else (3 or null)
    ``Interest``; family history 1 is ``Family History``, anything else ``No Family History``.
    """
    interest = conditional_label(work_interest, [(1, "No Interest"), (2, "Maybe Interest")], "Interest")
    history = conditional_label(family_history, [(1, "Family History")], "No Family History")
    return F.concat_ws(sep, interest, history)
