"""Jobs that weight the responses to the population."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.operators import weighting
from canvass.schema import CODED_COLUMNS
from canvass.sources.tables import read_codebook, read_coded, read_table


def raking_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every response with the weight that makes country and gender shares match the table ``target_margins``."""
    margins = read_table(spark, base_dir, "target_margins")
    codes = read_codebook(spark, base_dir).filter("column_name = 'gender'").select(F.col("label").alias("value"), "code")
    rows = margins.join(codes, "value", "left").select("column_name", "value", "code", "share").collect()  # one row for each target
    country = {r["value"]: r["share"] for r in rows if r["column_name"] == "country"}
    gender = {r["code"]: r["share"] for r in rows if r["column_name"] == "gender" and r["code"] is not None}
    return weighting.raking_weights(read_coded(spark, base_dir), {"country": country, "gender": gender})


def weighted_answer_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of every answer before and after weighting, to see how far the sample's make-up skews results."""
    return weighting.weighted_shares(raking_weights(spark, base_dir), read_codebook(spark, base_dir), CODED_COLUMNS)
