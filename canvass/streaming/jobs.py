"""Streaming jobs over the upload-line table under a folder, run to completion with an available-now trigger.

Each job reads the ``csv_lines`` table as a file stream, so the same code serves a
landing folder that keeps receiving upload files; state and progress live in checkpoints
under the shared output folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from canvass.plans.workspace import new_output_dir
from canvass.sources.tables import table_path
from canvass.streaming.uploads import (
    read_daily_counts,
    read_ingested,
    read_upload_stream,
    start_daily_counts,
    start_treatment_counts,
    start_upload_ingest,
    stream_paths,
)


def upload_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``csv_lines`` table under ``base_dir`` as a stream of upload lines."""
    path = table_path(base_dir, "csv_lines")
    if os.path.isfile(path):
        return read_upload_stream(spark, base_dir, file_glob=os.path.basename(path))
    return read_upload_stream(spark, path)


def _ingest(spark: SparkSession, base_dir: str, name: str) -> dict[str, str]:
    paths = stream_paths(new_output_dir(spark, name))
    start_upload_ingest(upload_stream(spark, base_dir), paths["table"], paths["ingest_checkpoint"]).awaitTermination()
    return paths


def streaming_ingest_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest all uploads through the checkpointed stream and return the accepted records."""
    paths = _ingest(spark, base_dir, "streaming_ingest_uploads")
    return read_ingested(spark, paths["table"])


def streaming_treatment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running counts per country and treatment answer over the ingested upload stream."""
    paths = _ingest(spark, base_dir, "streaming_treatment_counts")
    start_treatment_counts(spark, paths["table"], paths["treatment_counts"], paths["treatment_checkpoint"]).awaitTermination()
    return spark.read.parquet(paths["treatment_counts"]).select("country", "treatment", "n")


def daily_responses_with_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """On-time responses per submission day from the upload stream; late records are counted apart."""
    paths = _ingest(spark, base_dir, "daily_responses_with_watermark")
    start_daily_counts(spark, paths["table"], paths["daily_counts"], paths["daily_checkpoint"]).awaitTermination()
    return read_daily_counts(spark, paths["daily_counts"])
