"""Report jobs: read the encoded survey table under ``base_dir`` and build one chart table each.

``survey_report`` runs the whole chain: raw survey -> encoded table (written once, then
re-read so the reports do not recompute the cleaning) -> all fourteen report tables,
each written as its own Parquet table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.operators import reports
from canvass.operators.clean import preprocess
from canvass.plans.workspace import new_output_dir
from canvass.schema import ENCODED_SCHEMA
from canvass.sources.tables import read_codebook, read_coded, read_raw_survey


def treatment_by_interest_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Treatment rate per work-interest x family-history label, ranked, with a 95% margin."""
    return reports.treatment_by_interest_history(read_coded(spark, base_dir))


def outcomes_by_family_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean coping struggles, mood score and treatment rate with and without family history."""
    return reports.outcomes_by_family_history(read_coded(spark, base_dir))


def treatment_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Treatment rate by gender with spread, standard error and the chi-square test."""
    return reports.treatment_by_gender(read_coded(spark, base_dir))


def outcomes_by_days_indoors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, spread and standard errors of five outcomes per days-indoors level."""
    return reports.outcomes_by_days_indoors(read_coded(spark, base_dir), read_codebook(spark, base_dir))


def history_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mental-health-history counts and rounded shares per country, for a map."""
    return reports.history_by_country(read_coded(spark, base_dir))


def treatment_by_season(spark: SparkSession, base_dir: str) -> DataFrame:
    """Treatment shares per season, Spring to Winter."""
    return reports.treatment_by_season(read_coded(spark, base_dir))


def days_indoors_by_season(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days-indoors answer shares per season, for a heat map."""
    return reports.days_indoors_by_season(read_coded(spark, base_dir))


def gender_by_occupation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Female and male shares per occupation."""
    return reports.gender_by_occupation(read_coded(spark, base_dir))


def work_interest_by_occupation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Work-interest answer shares per occupation."""
    return reports.work_interest_by_occupation(read_coded(spark, base_dir))


def treatment_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Treatment shares per country."""
    return reports.treatment_by_country(read_coded(spark, base_dir))


def stress_by_self_employment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Growing-stress answer shares for employed and self-employed respondents."""
    return reports.stress_by_self_employment(read_coded(spark, base_dir))


def social_weakness_by_mood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Social-weakness answer shares within each mood level, long form."""
    return reports.social_weakness_by_mood(read_coded(spark, base_dir))


def treatment_by_coping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Treatment shares for respondents who do and do not struggle to cope."""
    return reports.treatment_by_coping(read_coded(spark, base_dir))


def gender_counts_by_occupation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Female and male counts, totals and half-up rounded shares per occupation."""
    return reports.gender_counts_by_occupation(read_coded(spark, base_dir))


def build_reports(coded: DataFrame, codebook: DataFrame) -> dict[str, DataFrame]:
    """All fourteen report tables from one encoded table."""
    return {
        "treatment_by_interest_history": reports.treatment_by_interest_history(coded),
        "outcomes_by_family_history": reports.outcomes_by_family_history(coded),
        "treatment_by_gender": reports.treatment_by_gender(coded),
        "outcomes_by_days_indoors": reports.outcomes_by_days_indoors(coded, codebook),
        "history_by_country": reports.history_by_country(coded),
        "treatment_by_season": reports.treatment_by_season(coded),
        "days_indoors_by_season": reports.days_indoors_by_season(coded),
        "gender_by_occupation": reports.gender_by_occupation(coded),
        "work_interest_by_occupation": reports.work_interest_by_occupation(coded),
        "treatment_by_country": reports.treatment_by_country(coded),
        "stress_by_self_employment": reports.stress_by_self_employment(coded),
        "social_weakness_by_mood": reports.social_weakness_by_mood(coded),
        "treatment_by_coping": reports.treatment_by_coping(coded),
        "gender_counts_by_occupation": reports.gender_counts_by_occupation(coded),
    }


def run_survey_report(spark: SparkSession, raw: DataFrame, codebook: DataFrame, out_dir: str) -> DataFrame:
    """Raw survey -> encoded table -> fourteen report tables, all written under ``out_dir``.

    The encoded table is written once as Parquet and re-read: that cuts the lineage (a
    lost executor recomputes from the written table, not from the raw scan and the
    deduplication shuffle) and lets every report scan only the columns it needs.  Returns
    a manifest: one row per written table with its path and row count.
    """
    encoded_path = os.path.join(out_dir, "encoded")
    preprocess(raw, codebook).write.mode("overwrite").parquet(encoded_path)
    coded = spark.read.schema(ENCODED_SCHEMA).parquet(encoded_path)
    written = [("encoded", encoded_path)]
    for name, table in build_reports(coded, codebook).items():
        path = os.path.join(out_dir, name)
        table.write.mode("overwrite").parquet(path)
        written.append((name, path))
    manifest = None
    for name, path in written:
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.lit(path).alias("path"), "rows"
        )
        manifest = part if manifest is None else manifest.unionByName(part)
    return manifest


def survey_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """End-to-end run over the raw survey: encoded table and all report tables, written for charts."""
    out_dir = new_output_dir(spark, "survey_report")
    return run_survey_report(spark, read_raw_survey(spark, base_dir), read_codebook(spark, base_dir), out_dir)
