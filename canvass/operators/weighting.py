"""Weights that make a sample match the population, and answer shares under them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rounds of fitting at most, and the relative change of the sums at which it ends.
ROUNDS, SETTLED = 10_000, 1e-13


def fit_factors(counts: np.ndarray, targets: Sequence[np.ndarray]) -> list[np.ndarray]:
    """One factor for each value of each dimension, so that the weighted counts have the target shares.

    Iterative proportional fitting: each dimension in turn is scaled to its targets, the last one last.
    ``targets`` sum to 1 in each dimension, and every value has a count.  Where empty cells
    rule out a full match, the last dimension still matches.
    """
    factors = [np.ones(len(t)) for t in targets]
    for _ in range(ROUNDS):
        change = 0.0
        for axis, target in enumerate(targets):
            weighted = counts.astype(float)
            for i, factor in enumerate(factors):
                weighted = weighted * factor.reshape([-1 if i == k else 1 for k in range(counts.ndim)])
            sums = weighted.sum(axis=tuple(i for i in range(counts.ndim) if i != axis))
            step = target * counts.sum() / sums
            factors[axis] = factors[axis] * step
            change = max(change, np.abs(step - 1).max())
        if change < SETTLED:
            break
    return factors


def raking_weights(df: DataFrame, targets: Mapping[str, Mapping[object, float]], name: str = "weight") -> DataFrame:
    """Add ``name``, a weight for every row, so that weighted shares match ``targets`` in each of its columns.

    ``targets`` gives population shares by column and value.  A row whose value in one of these columns is null or
    has no target stands for no known part of the population: its weight is null.  Targets of values that no
    weighted row has are left out, and the others scaled to sum to 1.  Weights average 1.

    The table is read once for the counts of all combinations of target values; their number is that of the
    targets multiplied, whatever the number of rows.  The fit works on these counts alone.
    """
    columns = list(targets)
    known = df
    for c in columns:
        known = known.filter(F.col(c).isin(list(targets[c])))
    cells = [tuple(r) for r in known.groupBy(*columns).agg(F.count(F.lit(1))).collect()]
    values = [sorted({cell[i] for cell in cells}) for i in range(len(columns))]
    counts = np.zeros([len(v) for v in values])
    for *place, n in cells:
        counts[tuple(v.index(x) for v, x in zip(values, place, strict=True))] = n
    shares = [np.array([targets[c][x] for x in v]) for c, v in zip(columns, values, strict=True)]
    factors = fit_factors(counts, [s / s.sum() for s in shares]) if cells else [np.zeros(0)] * len(columns)
    weight = F.lit(1.0)
    for c, found, factor in zip(columns, values, factors, strict=True):
        table = F.create_map(*[F.lit(x) for pair in zip(found, factor.tolist(), strict=True) for x in pair]) if found else None
        weight = F.lit(None).cast("double") if table is None else weight * F.try_element_at(table, F.col(c))
    return df.withColumn(name, weight)


def weighted_shares(df: DataFrame, codebook: DataFrame, columns: Sequence[str], weight: str = "weight") -> DataFrame:
    """Share of each answer in the codebook before and after weighting, in percent of the column's answers.

    Rows with a null weight are left out.  An answer that nobody gave has 0, and null if its column has no answers.
    One scan: ``stack`` turns a response into one row for each column, which partial aggregation folds at once.
    """
    pairs = ", ".join(f"'{c}', {c}" for c in columns)
    answers = df.filter(F.col(weight).isNotNull()).select(F.col(weight).alias("_w"), F.expr(f"stack({len(columns)}, {pairs}) as (column_name, code)"))
    counts = answers.filter("code is not null").groupBy("column_name", "code").agg(F.count(F.lit(1)).alias("n"), F.sum("_w").alias("w"))
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("all_n"), F.sum("w").alias("all_w"))
    rows = codebook.select("column_name", "label", "code").join(counts, ["column_name", "code"], "left").join(totals, "column_name", "left")
    share = lambda part, whole: (F.when(F.col(whole).isNotNull(), F.coalesce(part, F.lit(0))) * 100.0 / F.col(whole)).cast("double")
    return rows.select(
        "column_name", "label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), share("n", "all_n").alias("unweighted_pct"), share("w", "all_w").alias("weighted_pct")
    )
