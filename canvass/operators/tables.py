"""Reshaping, shares and ordering operators for report tables.

Wide count matrices with known levels are built with one ``count_if`` per level in a single
aggregate (one shuffle), instead of ``pivot`` (which discovers levels with an extra job and
plans two aggregates).  Shares are computed after aggregation, on one row per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.functions.numeric import round_half_even, round_half_up, safe_pct
from canvass.operators.clean import null_key_filter
from canvass.plans.workspace import written


def crosstab(
    df: DataFrame,
    row: str | Sequence[str],
    col: str,
    levels: Sequence[tuple[object, str]],
    empty_as_zero: bool = True,
) -> DataFrame:
    """Wide count matrix: one row per non-null ``row`` key, one column per ``(level, name)``.

    Rows with a null ``row`` key or null ``col`` are left out.  An empty cell is 0, or
    null when ``empty_as_zero`` is False.
    """
    keys = [row] if isinstance(row, str) else list(row)
    counts = []
    for value, name in levels:
        n = F.count_if(F.col(col) == F.lit(value))
        counts.append((n if empty_as_zero else F.nullif(n, F.lit(0))).cast("bigint").alias(name))
    return df.filter(null_key_filter(*keys, col)).groupBy(*keys).agg(*counts)


def row_total(cols: Sequence[str], skip_nulls: bool = True) -> Column:
    """Sum across count columns: nulls skipped (``skip_nulls``) or propagated."""
    if skip_nulls:
        total = F.lit(0)
        for c in cols:
            total = total + F.coalesce(F.col(c), F.lit(0))
        return total.cast("bigint")
    total = F.col(cols[0])
    for c in cols[1:]:
        total = total + F.col(c)
    return total.cast("bigint")


def row_percent(
    df: DataFrame,
    row: str | Sequence[str],
    col: str,
    levels: Sequence[tuple[object, str]],
    empty_as_zero: bool = True,
) -> DataFrame:
    """Share of each level within each row key, ``count / row total * 100``, unrounded.

    Empty cells give 0 or null (``empty_as_zero``); the row total always skips nulls.
    """
    keys = [row] if isinstance(row, str) else list(row)
    wide = crosstab(df, keys, col, levels, empty_as_zero)
    names = [name for _, name in levels]
    total = row_total(names, skip_nulls=True)
    return wide.select(*keys, *[safe_pct(F.col(n), total).alias(n) for n in names])


def long_row_percent(df: DataFrame, row: str | Sequence[str], col: str) -> DataFrame:
    """Long form share: one row per observed (row, col) pair with ``n`` and ``pct`` of the row's total.

    The row total is a window over the aggregated pairs, partitioned by the row key.
    """
    keys = [row] if isinstance(row, str) else list(row)
    counts = df.filter(null_key_filter(*keys, col)).groupBy(*keys, col).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*keys))
    return counts.select(*keys, col, "n", safe_pct(F.col("n"), total).alias("pct"))


def complete_levels(df: DataFrame, row: str, col: str, levels: Sequence[object], name: str = "n") -> DataFrame:
    """Counts for every (row key, level) pair, absent levels as 0, in long form.

    One aggregate with a ``count_if`` per level gives a wide row per key; unpivoting it
    yields every level for every key, with no join against a level grid.  Rows with a null
    ``row`` key are left out; a null ``col`` counts in no cell.
    """
    labels = [(v, f"_lv{i}") for i, v in enumerate(levels)]
    wide = df.filter(F.col(row).isNotNull()).groupBy(row).agg(
        *[F.struct(F.lit(v).alias(col), F.count_if(F.col(col) == F.lit(v)).cast("bigint").alias(name)).alias(a) for v, a in labels]
    )
    return wide.select(row, F.inline(F.array(*[F.col(a) for _, a in labels])))


def round_percent(x: Column, digits: int = 2, ties: str = "half_even") -> Column:
    """Round a percentage: ``half_even`` (ties to even on the scaled double) or ``half_up``."""
    if ties == "half_even":
        return round_half_even(x, digits)
    if ties == "half_up":
        return round_half_up(x, digits)
    raise ValueError(f"unknown tie rule: {ties}")


def unpivot(df: DataFrame, ids: Sequence[str], values: Sequence[str], var_name: str, value_name: str) -> DataFrame:
    """Wide to long, one row per (id, value column), null cells kept."""
    return df.unpivot(list(ids), list(values), var_name, value_name)


def rank_few(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position in the order ``order`` to a table whose size the answer scales bound.

    One task sorts all rows; use :func:`rank_rows` for tables that grow with the data.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def rank_rows(df: DataFrame, order: Sequence[Column], folder: str, name: str = "rank") -> DataFrame:
    """Add a 1-based position in the total order ``order`` without gathering rows into one task.

    Rows are range-partitioned, sorted and stored in ``folder``, a new one, with the number of
    their partition and their place in it.  A row's position is the number of rows in earlier partitions
    (a running sum over one row per partition) plus that place.  ``order`` must be a total order for
    positions to be deterministic.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # monotonically_increasing_id holds the partition above bit 33 and the place in it below.
    stored = written(ordered.withColumn("_id", F.monotonically_increasing_id()), folder)
    part, place = F.shiftright("_id", 33), F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    # One row per partition.
    ranked = stored.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return ranked.select(*[F.col(f"`{c}`") for c in df.columns], (F.col("_offset") + place + 1).cast("int").alias(name))


def order_key(col: Column | str, levels: Sequence[object]) -> Column:
    """Position of ``col`` in ``levels`` (1-based, 0 when absent) to sort rows in a domain order."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array_position(F.array(*[F.lit(v) for v in levels]), c)


def preview(df: DataFrame, order: Sequence[Column], n: int = 5, name: str = "position") -> DataFrame:
    """First ``n`` rows under the total order ``order`` with their 1-based position.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its best ``n`` rows and
    only those reach the final merge.
    """
    top = df.orderBy(*order).limit(n)
    return rank_few(top, order, name).select(name, *[F.col(f"`{c}`") for c in df.columns])
