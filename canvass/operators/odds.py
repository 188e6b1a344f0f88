"""Odds ratios: how much each answer goes with a yes when all other answers are held equal."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Standard errors on either side of an estimate that make a 95% interval.
Z = 1.96

#: Steps of the fit at most.  A finite maximum takes about ten; without one the steps never settle.
STEPS = 40


def odds_ratios(df: DataFrame, target: str, columns: Sequence[str]) -> DataFrame:
    """Odds ratio and 95% interval of each coded answer against its column's lowest code.

    A logistic regression without penalty for the 0/1 column ``target``, over the rows where it and all ``columns`` are
    known, with an intercept and one term for each column and code but the lowest.  Returns column_name, code,
    n (rows with that code), odds_ratio, ci_low and ci_high.  The last three are null if no single finite fit exists: when one
    answer follows from others, or decides the target alone.

    Rows with equal answers are added up first.  Each step then reads one row for each combination of answers in
    use, however many responses there are.
    """
    used = df.filter(" and ".join(f"{c} is not null" for c in (target, *columns)))
    patterns = used.groupBy(*columns).agg(F.count(F.lit(1)).cast("double").alias("_n"), F.avg(target).alias("_rate")).persist()
    pairs = ", ".join(f"'{c}', {c}" for c in columns)
    codes = patterns.select("_n", F.expr(f"stack({len(columns)}, {pairs}) as (column_name, code)")).groupBy("column_name", "code").agg(F.sum("_n"))
    found = sorted(codes.collect(), key=lambda r: (columns.index(r[0]), r[1]))  # one row for each answer there is
    terms = [(column, code, int(n)) for i, (column, code, n) in enumerate(found) if i and found[i - 1][0] == column]
    estimates: list[tuple] = [(None, None, None)] * len(terms)
    if terms:
        flags = [(F.col(column) == code).cast("double").alias(f"_{i}") for i, (column, code, _) in enumerate(terms)]
        features = VectorAssembler(inputCols=[f"_{i}" for i in range(len(terms))], outputCol="features").transform(patterns.select("_n", "_rate", *flags))
        model = GeneralizedLinearRegression(family="binomial", link="logit", labelCol="_rate", weightCol="_n", maxIter=STEPS, tol=1e-12).fit(features)
        # Where terms depend on each other, Spark fits by another solver, which knows no standard errors.
        if model.summary.numIterations < STEPS and _has_errors(model):
            errors = model.summary.coefficientStandardErrors  # the intercept's comes last
            estimates = [tuple(math.exp(b + k * Z * e) for k in (0, -1, 1)) for b, e in zip(model.coefficients.tolist(), errors, strict=False)]
    patterns.unpersist()
    rows = [(*term, *estimate) for term, estimate in zip(terms, estimates, strict=True)]
    return df.sparkSession.createDataFrame(rows, "column_name string, code int, n bigint, odds_ratio double, ci_low double, ci_high double")


def _has_errors(model) -> bool:
    try:
        return len(model.summary.coefficientStandardErrors) > 0
    except Exception as error:  # the JVM's message is all there is to tell it by
        if "No Std. Error" not in str(error):
            raise
        return False
