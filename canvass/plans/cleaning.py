"""Cleaning and encoding jobs over the raw survey, the encoded table and their CSV exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.functions.calendar import day_name_of, parse_submitted_at, season_of, try_parse_submitted_at
from canvass.functions.labels import conditional_label as gender_label
from canvass.functions.labels import interaction_label as interest_history_label
from canvass.operators import clean, profile
from canvass.operators.privacy import suppress_rare
from canvass.operators.repair import repair_answers
from canvass.plans.workspace import new_output_dir, written
from canvass.schema import CODED_COLUMNS, ENCODED_SCHEMA, NO_MAYBE_YES_CODES, RAW_COLUMNS
from canvass.sources.csv import inferred_schema_profile, read_csv_by_name, read_csv_inferred, write_csv
from canvass.sources.tables import read_codebook, read_coded, read_raw_survey, read_table

# Sentinel that never occurs in survey text, so CSV round trips read an empty unquoted
# field as null and a quoted empty field as the empty string.
ROUND_TRIP_NULL = "\u0000"


def drop_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows with exact repeats removed (missing tokens count as null, null equals null)."""
    return clean.drop_duplicates(read_raw_survey(spark, base_dir))


def impute_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated raw rows with missing self_employed filled by its mode over those rows."""
    return clean.impute_mode(clean.drop_duplicates(read_raw_survey(spark, base_dir)), ["self_employed"])


def parse_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct submission-time text with its parsed timestamp; unparseable text fails the job."""
    texts = read_raw_survey(spark, base_dir).select("submitted_at").filter(F.col("submitted_at").isNotNull()).distinct()
    return texts.select("submitted_at", parse_submitted_at("submitted_at").alias("submitted_ts"))


def day_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct submission-time text with the English weekday of its date."""
    texts = read_raw_survey(spark, base_dir).select("submitted_at").filter(F.col("submitted_at").isNotNull()).distinct()
    return texts.select("submitted_at", day_name_of(parse_submitted_at("submitted_at")).alias("day_name"))


def season(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct submission-time text (null included) with its season; a null time is Winter."""
    texts = read_raw_survey(spark, base_dir).select("submitted_at").distinct()
    return texts.select("submitted_at", season_of(try_parse_submitted_at("submitted_at")).alias("season"))


def encode_binary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows with the two-answer columns encoded 0/1; any other label becomes null."""
    return clean.encode_binary(read_raw_survey(spark, base_dir)).select(*RAW_COLUMNS)


def encode_ordinal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows with the ordered-answer columns encoded by the codebook; unknown labels become null."""
    return clean.encode_ordinal(read_raw_survey(spark, base_dir), read_codebook(spark, base_dir)).select(*RAW_COLUMNS)


def recode_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mental-health-history answers with No/Maybe/Yes replaced by their codes as text, other values kept."""
    mapping = {label: str(code) for label, code in NO_MAYBE_YES_CODES.items()}
    raw = read_raw_survey(spark, base_dir).select("mental_health_history")
    return clean.recode_values(raw, "mental_health_history", mapping)


def decode_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encoded rows with every codebook column turned back into its answer label."""
    return clean.decode_labels(read_coded(spark, base_dir), read_codebook(spark, base_dir))


def conditional_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gender with a female/male label where anything but 0 (null included) counts as male."""
    coded = read_coded(spark, base_dir)
    return coded.select("gender", gender_label("gender", [(0, "female")], "male").alias("gender_label"))


def interaction_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Work interest and family history with their combined label."""
    coded = read_coded(spark, base_dir)
    return coded.select("work_interest", "family_history", interest_history_label("work_interest", "family_history").alias("interaction"))


def select_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occupation and gender in that order; fails naming any missing column before reading data."""
    return clean.select_columns(read_coded(spark, base_dir), ["occupation", "gender"])


def write_encoded_csv(spark: SparkSession, encoded: DataFrame, path: str) -> DataFrame:
    """Write an encoded table as CSV (header, overwrite) and return it read back by header name."""
    write_csv(encoded, path)
    return read_csv_by_name(spark, path, ENCODED_SCHEMA, na_values=[], null_value=ROUND_TRIP_NULL, multi_line=True, header=encoded.columns)


def preprocess_survey(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean and encode the raw survey, write the 19-column table as CSV and return what was written."""
    encoded = clean.preprocess(read_raw_survey(spark, base_dir), read_codebook(spark, base_dir))
    return write_encoded_csv(spark, encoded, os.path.join(new_output_dir(spark, "preprocess_survey"), "encoded_csv"))


def cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row audit: raw and duplicate rows, self_employed gaps and mode, and time span."""
    return profile.cleaning_audit(read_raw_survey(spark, base_dir))


def export_encoded_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the encoded table as CSV with a header and return the files read back with its schema."""
    coded = read_coded(spark, base_dir)
    return write_encoded_csv(spark, coded, os.path.join(new_output_dir(spark, "export_encoded_csv"), "encoded_csv"))


def reread_encoded_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the encoded table as CSV, re-read it with inferred types and list the inferred column types."""
    path = os.path.join(new_output_dir(spark, "reread_encoded_csv"), "encoded_csv")
    write_csv(read_coded(spark, base_dir), path)
    return inferred_schema_profile(spark, read_csv_inferred(spark, path, multi_line=True))


def repair_answer_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw responses with each answer in one spelling, so that encoding doesn't lose it and reports don't split it."""
    raw = read_table(spark, base_dir, "survey_raw").select(*RAW_COLUMNS)
    return repair_answers(raw, read_codebook(spark, base_dir), CODED_COLUMNS, ["country", "occupation"], ["submitted_at"])


def anonymised_release(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the encoded responses without times and without rare combinations of gender, country and occupation."""
    answers = read_coded(spark, base_dir).select(*RAW_COLUMNS[1:])
    released = suppress_rare(answers, ["gender", "country", "occupation"], drop=["occupation", "country"])
    return written(released, new_output_dir(spark, "anonymised_release"))
