"""Approximate and sampled estimates over the survey, bounded in memory at any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.operators import estimates
from canvass.sources.tables import read_coded, read_raw_survey

# Bernoulli sampling fraction and seed of the sampled preview.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101


def approx_distinct_occupations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct occupation texts per country (HLL sketch)."""
    return estimates.approx_distinct(read_coded(spark, base_dir), ["country"], "occupation", "occupations")


def approx_top_occupations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most common raw occupation texts with estimated counts, from one frequent-items sketch."""
    return estimates.approx_top_values(read_raw_survey(spark, base_dir), "occupation", 10)


def approx_submission_hour_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of submission hour (hour + minute / 60) per country."""
    coded = read_coded(spark, base_dir).filter(F.col("country").isNotNull() & F.col("submitted_at").isNotNull())
    hour = F.hour("submitted_at") + F.minute("submitted_at") / F.lit(60.0)
    return estimates.approx_quantiles(coded, ["country"], hour, [0.25, 0.5, 0.75], ["q25", "q50", "q75"])


def sampled_treatment_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Treatment share per country from a 1% Bernoulli sample of responses."""
    out = estimates.sampled_share(read_coded(spark, base_dir), "country", "treatment", 1, SAMPLE_FRACTION, SAMPLE_SEED)
    return out.select("country", "sampled", F.col("share").alias("yes_pct"))
