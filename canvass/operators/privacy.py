"""Releasing responses without combinations that point to one person."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def suppress_rare(df: DataFrame, columns: Sequence[str], drop: Sequence[str], least: int = 10) -> DataFrame:
    """Blank out columns, then withhold rows, until each combination of ``columns`` has at least ``least`` rows.

    A group is all rows equal in ``columns`` (null equals null).  The columns in ``drop`` are tried in order: in groups that are
    too small, the first becomes null; in groups that are still too small, counted anew, the second does too, and
    so on.  Groups that are too small in the end are withheld.

    The table is counted once; all steps work on one row for each combination in use.  Only rows whose combination changes are
    looked up, so a frequent combination doesn't slow the join down.
    """
    cells = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).select("_n", *[F.col(c).alias(f"_was_{c}") for c in columns], *columns)
    group = [F.col(c) for c in columns]

    def counted(cells: DataFrame) -> DataFrame:
        sizes = cells.groupBy(*columns).agg(F.sum("_n").alias("_size")).select("_size", *[F.col(c).alias(f"_{c}") for c in columns])
        same = [c.eqNullSafe(F.col(f"_{n}")) for c, n in zip(group, columns, strict=True)]
        return cells.join(sizes, same).drop(*[f"_{c}" for c in columns])

    for c in drop:
        cells = counted(cells).withColumn(c, F.when(F.col("_size") >= least, F.col(c))).drop("_size")
    cells = counted(cells)
    changed = F.col("_size") < least
    for c in columns:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_was_{c}"))
    new = cells.filter(changed).select(*[f"_was_{c}" for c in columns], *[F.col(c).alias(f"_new_{c}") for c in columns], (F.col("_size") >= least).alias("_stays"))
    found = df.join(new, [F.col(c).eqNullSafe(F.col(f"_was_{c}")) for c in columns], "left").filter("_stays is null or _stays")
    released = {c: F.when(F.col("_stays"), F.col(f"_new_{c}")).otherwise(F.col(c)) for c in columns}
    return found.withColumns(released).select(*df.columns)
