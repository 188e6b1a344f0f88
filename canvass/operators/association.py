"""Two-way counts over many answer pairs, and association tests built on them.

``pairwise_counts`` counts every pair of coded answers in one scan: each row emits one
small ``(pair, code_a, code_b)`` row per column pair, and a partial aggregate folds them
immediately into a hash map with at most (pairs x levels^2) entries per task.  Only those
pre-combined counts are shuffled, so the cost does not depend on how skewed the data are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.operators.stats import chi_square_from_counts, cramers_v, or_untested
from canvass.operators.tables import rank_few


def column_pairs(cols: Sequence[str], against: str | None = None) -> list[tuple[str, str]]:
    """Ordered pairs (a before b in ``cols``), or each column with ``against``."""
    if against is not None:
        return [(c, against) for c in cols if c != against]
    return [(cols[i], cols[j]) for i in range(len(cols)) for j in range(i + 1, len(cols))]


def pairwise_counts(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows per observed (column_a, code_a, column_b, code_b) with both codes non-null.

    ``stack`` emits one ``(pair, code_a, code_b)`` row per column pair inside the scan's
    generated code, and the partial aggregate folds them before anything is shuffled.
    """
    args = []
    for i, (a, b) in enumerate(pairs):
        args += [F.lit(i), F.col(a).cast("int"), F.col(b).cast("int")]
    counts = (
        df.select(F.stack(F.lit(len(pairs)), *args).alias("p", "code_a", "code_b"))
        .filter(F.col("code_a").isNotNull() & F.col("code_b").isNotNull())
        .groupBy("p", "code_a", "code_b")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    names = df.sparkSession.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(pairs)], "p int, column_a string, column_b string"
    )
    # The pair-name table has one row per requested pair, a size fixed by the caller.
    return counts.join(F.broadcast(names), "p").select("column_a", "code_a", "column_b", "code_b", F.col("n").cast("bigint").alias("n"))


def pairwise_chi_square(df: DataFrame, pairs: Sequence[tuple[str, str]], correction: bool = True) -> DataFrame:
    """Chi-square test of independence for every pair: column_a, column_b, n, chi2, dof, levels, p_value.

    A pair without a row where both are known has n 0, chi2 0, dof 0 and p_value 1.
    """
    tests = chi_square_from_counts(pairwise_counts(df, pairs), ["column_a", "column_b"], "code_a", "code_b", correction=correction)
    names = df.sparkSession.createDataFrame(list(pairs), "column_a string, column_b string")
    return names.join(tests, ["column_a", "column_b"], "left").select(*or_untested(tests.columns))


def association_ranking(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Each column's association with ``target``: n, chi2 (no continuity correction), Cramer's V and rank.

    Rank 1 is the largest Cramer's V (nulls last), ties by column name.
    """
    tests = pairwise_chi_square(df, column_pairs(cols, target), correction=False)
    scored = tests.select(
        F.col("column_a").alias("column_name"),
        "n",
        "chi2",
        cramers_v(F.col("chi2"), F.col("n"), F.col("levels_a"), F.col("levels_b")).alias("cramers_v"),
    )
    return rank_few(scored, [F.desc_nulls_last("cramers_v"), F.asc("column_name")])
