"""Running totals inside groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A group's rows are dealt into so many parts, each summed by a task of its own.
PARTS = 4096


def running_total(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, name: str, parts: int = PARTS) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    The order inside a group is pseudo-random but fixed: by a hash of the columns in
    ``order``, then by those columns.  A group is dealt by that hash into ``parts`` parts,
    so that a group holding a third of all rows is still summed by many tasks: first one sum
    per part, then the rows of each part on top of the sums of the parts before it.  Rows equal
    in all of ``order`` may take each other's places.  Null groups are groups; ``value`` must
    not be null.
    """
    part = F.pmod(F.xxhash64(*order), F.lit(parts)).alias("_part")
    hashed = df.withColumn("_hash", F.xxhash64(*order)).withColumn("_cell", F.struct(*group, part))
    earlier = Window.partitionBy(*[f"_cell.{g}" for g in group]).orderBy("_cell._part").rowsBetween(Window.unboundedPreceding, -1)
    sums = hashed.groupBy("_cell").agg(F.sum(value).alias("_sum"))
    bases = sums.select("_cell", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    within = Window.partitionBy("_cell").orderBy("_hash", *order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_base") + F.coalesce(F.sum(value).over(within), F.lit(0))
    return hashed.join(bases, "_cell").select(*[F.col(f"`{c}`") for c in df.columns], total.alias(name))
