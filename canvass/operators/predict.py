"""Predict one coded answer from the others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One response in this many is held out of learning.
HELD_OUT = 5

# Room for the answers' indicators; a few dozen are in use, so hardly any share a place.
FEATURES = 1 << 14


def score_answer(df: DataFrame, target: str, cols: Sequence[str], name: str = "probability") -> DataFrame:
    """Add ``held_out`` and ``name``, the probability that the 0/1 answer ``target`` is 1, to every row.

    A logistic regression on indicators of each answer in ``cols``; an unanswered question adds
    nothing.  A fifth of the rows, chosen by a hash of all their columns so that equal rows stay
    together, is held out: accuracy is the share of held-out rows with a known ``target`` where it
    equals whether the probability is at least 0.5.  If the rows learned from do not hold
    both answers, the probability is null.
    """
    split = df.withColumn("held_out", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(HELD_OUT)) == 0)
    hasher = FeatureHasher(inputCols=list(cols), categoricalCols=list(cols), outputCol="_features", numFeatures=FEATURES)
    learn = split.filter(F.col(target).isin(0, 1) & ~F.col("held_out"))
    if learn.agg(F.count_distinct(target)).first()[0] < 2:
        return split.withColumn(name, F.lit(None).cast("double"))
    model = LogisticRegression(featuresCol="_features", labelCol=target, maxIter=25, regParam=1e-4).fit(hasher.transform(learn).select("_features", target))
    scored = model.transform(hasher.transform(split))
    return scored.select(*[F.col(f"`{c}`") for c in split.columns], vector_to_array("probability")[1].alias(name))
