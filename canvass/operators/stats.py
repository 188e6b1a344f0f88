"""Grouped statistics and the chi-square test of independence.

All grouped operators drop rows with a null key and skip null measures.  Each runs as
one partial + final hash aggregate, so a hot key (one country holding a large share of
rows) is pre-combined in every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.functions.numeric import chi2_upper_tail
from canvass.operators.clean import null_key_filter


def group_count(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per observed combination of non-null ``keys``."""
    return df.filter(null_key_filter(*keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_means(df: DataFrame, keys: Sequence[str], cols: Sequence[str], prefix: str = "mean_") -> DataFrame:
    """Mean of each measure per group (a 0/1 mean is a rate); null when a group has no values."""
    return df.filter(null_key_filter(*keys)).groupBy(*keys).agg(*[F.avg(c).alias(f"{prefix}{c}") for c in cols])


def _sem(std: Column, n: Column) -> Column:
    return F.try_divide(std, F.sqrt(n.cast("double")))


def group_stats(df: DataFrame, keys: Sequence[str], cols: Sequence[str], measure_name: str = "measure") -> DataFrame:
    """Long form: one row per group x measure with ``n`` (non-null values), ``mean`` and ``std`` (sample).

    All measures are aggregated in one pass; ``inline`` then turns the wide row into one
    row per measure.
    """
    wide = df.filter(null_key_filter(*keys)).groupBy(*keys).agg(
        *[
            F.struct(
                F.lit(c).alias(measure_name),
                F.count(c).alias("n"),
                F.avg(c).alias("mean"),
                F.stddev_samp(c).alias("std"),
            ).alias(f"_s{i}")
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(*keys, F.inline(F.array(*[F.col(f"_s{i}") for i in range(len(cols))])))


def group_sem(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Per group: ``n``, ``mean``, ``std``, ``sem`` = std / sqrt(n) and ``sem_by_groups`` = std / sqrt(groups).

    ``sem_by_groups`` divides by the root of the number of groups in the result, a variant
    some reports use; the group count enters as a scalar subquery over the aggregated rows.  It refers to all of
    their figures, so that both plans stay the same up to the shuffle and Spark reads the table once.
    """
    agg = df.filter(null_key_filter(*keys)).groupBy(*keys).agg(
        F.count(col).alias("n"), F.avg(col).alias("mean"), F.stddev_samp(col).alias("std")
    )
    groups = agg.agg(F.count_if((F.col("n") >= 0) | (F.col("mean") > F.col("std")))).scalar()  # n is never below 0
    return agg.select(
        *keys,
        "n",
        "mean",
        "std",
        _sem(F.col("std"), F.col("n")).alias("sem"),
        _sem(F.col("std"), groups).alias("sem_by_groups"),
    )


def confidence_margin(df: DataFrame, keys: Sequence[str], col: str, z: Sequence[float] = (1.96, 1.0)) -> DataFrame:
    """Per group: mean, sem and one ``margin`` column per z value (``z * sem``)."""
    agg = df.filter(null_key_filter(*keys)).groupBy(*keys).agg(
        F.avg(col).alias("mean"), _sem(F.stddev_samp(col), F.count(col)).alias("sem")
    )
    return agg.select(*keys, "mean", "sem", *[(F.lit(float(v)) * F.col("sem")).alias(f"margin_{i}") for i, v in enumerate(z)])


def chi_square_from_counts(
    counts: DataFrame,
    group_keys: Sequence[str],
    a: str,
    b: str,
    n: str = "n",
    correction: bool = True,
) -> DataFrame:
    """Pearson chi-square test of independence of ``a`` and ``b`` per group, from cell counts.

    ``counts`` holds one row per observed (group, a, b) cell with a positive count ``n``.
    Empty cells of the observed-levels grid count as 0 without being materialised: their
    expected counts sum to ``N - sum(E over observed cells)``, and for a 2 x 2 table (one
    degree of freedom) Yates' correction uses the closed form
    ``N^3 * max(|O - E| - 0.5, 0)^2 / (R1 R2 C1 C2)``, since |O - E| is equal in all four
    cells.  So the test needs only aggregates and equi-joins on the (small) margins.

    Returns per group: ``n`` (rows used), ``chi2``, ``dof``, ``levels_a``, ``levels_b`` and
    ``p_value``; zero degrees of freedom give chi2 0 and p_value 1.
    """
    g = list(group_keys) or ["_all"]
    if not group_keys:
        counts = counts.withColumn("_all", F.lit(0))
    cells = counts.select(*g, a, b, F.col(n).cast("double").alias("_o"))
    rows = cells.groupBy(*g, a).agg(F.sum("_o").alias("_r"))
    cols = cells.groupBy(*g, b).agg(F.sum("_o").alias("_c"))
    row_margin = rows.groupBy(*g).agg(F.count(F.lit(1)).alias("_nr"), F.product("_r").alias("_pr"), F.sum("_r").alias("_n"))
    col_margin = cols.groupBy(*g).agg(F.count(F.lit(1)).alias("_nc"), F.product("_c").alias("_pc"))
    expected = (
        cells.join(rows, [*g, a])
        .join(cols, [*g, b])
        .join(row_margin.join(col_margin, g), g)
        .withColumn("_e", F.col("_r") * F.col("_c") / F.col("_n"))
    )
    per_group = expected.groupBy(*g).agg(
        F.first("_n").alias("_n"),
        F.first("_nr").alias("_nr"),
        F.first("_nc").alias("_nc"),
        F.first("_pr").alias("_pr"),
        F.first("_pc").alias("_pc"),
        F.sum((F.col("_o") - F.col("_e")) ** 2 / F.col("_e")).alias("_obs_terms"),
        F.sum("_e").alias("_obs_expected"),
        F.max(F.abs(F.col("_o") - F.col("_e"))).alias("_dev"),
    )
    dof = ((F.col("_nr") - 1) * (F.col("_nc") - 1)).cast("int")
    plain = F.col("_obs_terms") + F.greatest(F.col("_n") - F.col("_obs_expected"), F.lit(0.0))
    yates = F.col("_n") ** 3 * F.greatest(F.col("_dev") - F.lit(0.5), F.lit(0.0)) ** 2 / (F.col("_pr") * F.col("_pc"))
    chi2 = F.when(dof == 0, F.lit(0.0)).when((dof == 1) & F.lit(correction), yates).otherwise(plain)
    return per_group.select(
        *list(group_keys),
        F.col("_n").cast("bigint").alias("n"),
        chi2.alias("chi2"),
        dof.alias("dof"),
        F.col("_nr").cast("int").alias("levels_a"),
        F.col("_nc").cast("int").alias("levels_b"),
    ).withColumn("p_value", chi2_upper_tail(F.col("chi2"), F.col("dof")))


def chi_square(df: DataFrame, a: str, b: str, group_keys: Sequence[str] = (), correction: bool = True) -> DataFrame:
    """Chi-square test of ``a`` against ``b`` (per group when ``group_keys`` is given).

    Rows with a null in ``a``, ``b`` or a group key are left out.  Columns: group keys,
    ``n``, ``chi2``, ``dof``, ``p_value``.  Without group keys there is always one row; if no
    row could be used, it has n 0, chi2 0, dof 0 and p_value 1.
    """
    counts = group_count(df, [*group_keys, a, b])
    tests = chi_square_from_counts(counts, group_keys, a, b, correction=correction)
    if group_keys:
        return tests
    return tests.agg(*[F.first(c).alias(c) for c in tests.columns]).select(*or_untested(tests.columns))


def or_untested(columns: Sequence[str]) -> list[Column]:
    """Columns of a test, with the values of a test without any rows in place of nulls."""
    empty = {"n": F.lit(0).cast("bigint"), "chi2": F.lit(0.0), "dof": F.lit(0), "levels_a": F.lit(0), "levels_b": F.lit(0), "p_value": F.lit(1.0)}
    return [F.coalesce(F.col(c), empty[c]).alias(c) if c in empty else F.col(c) for c in columns]


def cramers_v(chi2: Column, n: Column, levels_a: Column, levels_b: Column) -> Column:
    """Cramer's V = sqrt(chi2 / (n * (min(levels) - 1))); null when a variable has one level."""
    k = F.least(levels_a, levels_b) - 1
    return F.when(k > 0, F.sqrt(chi2 / (n.cast("double") * k)))
