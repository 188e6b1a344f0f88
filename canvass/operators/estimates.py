"""Bounded-memory estimates: distinct counts, heavy hitters, quantiles and sample shares.

Each estimator is a mergeable sketch aggregated with partial aggregation, so memory per
task is fixed by the sketch size, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.functions.numeric import safe_pct

# HLL sketch size (log2 of buckets): relative standard error about 1.04 / sqrt(2^14) = 0.8%.
# Small sets stay in the sketch's exact coupon-list mode.
HLL_LG_K = 14

# Items tracked by the frequent-items sketch; its count error is below about 3.5 / size of all rows.
TOP_K_ITEMS_TRACKED = 10_000

# Percentile sketch accuracy: rank error about 1 / accuracy of the group's rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Estimated distinct non-null values of ``col`` per group (HLL sketch), null keys left out."""
    present = df.filter(F.col(col).isNotNull())
    for k in keys:
        present = present.filter(F.col(k).isNotNull())
    sketch = F.hll_sketch_agg(F.col(col), HLL_LG_K)
    return present.groupBy(*keys).agg(F.hll_sketch_estimate(sketch).cast("bigint").alias(name))


def approx_top_values(df: DataFrame, col: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null values of ``col`` with estimated counts, in one pass.

    A frequent-items sketch (``approx_top_k``) is built per task and merged; the result has
    at most ``k`` rows: value, n_estimate and rank (1 = most frequent).
    """
    top = df.filter(F.col(col).isNotNull()).agg(
        F.call_function("approx_top_k", F.col(col), F.lit(k), F.lit(TOP_K_ITEMS_TRACKED)).alias("_top")
    )
    items = top.select(F.posexplode("_top").alias("_i", "_item"))
    return items.select(
        F.col("_item.item").alias(col),
        F.col("_item.count").cast("bigint").alias("n_estimate"),
        (F.col("_i") + 1).cast("int").alias("rank"),
    )


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: Column, probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Approximate quantiles of ``value`` per group, one column per probability."""
    q = F.percentile_approx(value, list(probs), QUANTILE_ACCURACY)
    agg = df.groupBy(*keys).agg(q.alias("_q"))
    return agg.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def sampled_share(df: DataFrame, key: str, col: str, value: object, fraction: float, seed: int) -> DataFrame:
    """Share of rows with ``col == value`` per ``key`` from a Bernoulli sample of ``fraction``.

    Each row is kept independently, so the sample is taken inside the scan with no shuffle.
    Columns: key, sampled (rows kept), share (percentage).
    """
    kept = df.filter(F.col(key).isNotNull() & F.col(col).isNotNull()).sample(withReplacement=False, fraction=fraction, seed=seed)
    agg = kept.groupBy(key).agg(F.count(F.lit(1)).alias("sampled"), F.count_if(F.col(col) == F.lit(value)).alias("_hits"))
    return agg.select(key, F.col("sampled").cast("bigint").alias("sampled"), safe_pct(F.col("_hits"), F.col("sampled")).alias("share"))
