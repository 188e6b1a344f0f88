"""Jobs over raw CSV uploads: ingest, validation, re-sent file detection and an idempotent load."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.plans.workspace import new_output_dir, stored
from canvass.schema import RAW_COLUMNS
from canvass.sources.tables import read_uploads
from canvass.sources.uploads import parse_uploads, validation_report

ACCEPTED = "accepted"
REJECTED = "rejected"


def write_parsed_uploads(parsed: DataFrame, path: str) -> None:
    """Write parsed records as one Parquet table partitioned by ``outcome`` (accepted / rejected).

    One pass writes both the accepted rows and the quarantine; accepted rows keep the
    survey columns and rejected rows keep the line as received and the reason.
    """
    accepted = F.col("reason").isNull()
    out = parsed.select(
        "upload_id",
        "line_no",
        F.when(~accepted, F.col("line")).alias("line"),
        "reason",
        *RAW_COLUMNS,
        F.when(accepted, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("outcome"),
    )
    out.write.mode("overwrite").partitionBy("outcome").parquet(path)


def read_accepted(spark: SparkSession, path: str) -> DataFrame:
    """Accepted records of a table written by :func:`write_parsed_uploads`."""
    return spark.read.parquet(path).filter(F.col("outcome") == ACCEPTED).select("upload_id", "line_no", *RAW_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rejected records (upload_id, line_no, line, reason) of a table written by :func:`write_parsed_uploads`."""
    return spark.read.parquet(path).filter(F.col("outcome") == REJECTED).select("upload_id", "line_no", "line", "reason")


def ingest_survey_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse every upload into raw survey rows; rejected records go to a quarantine partition."""
    path = os.path.join(new_output_dir(spark, "ingest_survey_csv"), "records")
    write_parsed_uploads(parse_uploads(read_uploads(spark, base_dir)), path)
    return read_accepted(spark, path)


def upload_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per upload: lines, empty lines, accepted and rejected records by reason, header problems."""
    return validation_report(read_uploads(spark, base_dir))


def upload_fingerprints(lines: DataFrame) -> DataFrame:
    """One row per upload: file_name, received_at and a content fingerprint of its lines.

    The fingerprint is the line count plus two independent 64-bit hash sums over
    ``(line_no, line)`` pairs, so it captures every line and its position; combining
    sums is order-free, which keeps it a partial aggregate even for a huge upload.
    """
    h1 = F.xxhash64(F.col("line_no"), F.col("line"))
    h2 = F.xxhash64(F.lit("canvass"), F.col("line"), F.col("line_no"))
    return lines.groupBy("upload_id").agg(
        F.min("file_name").alias("file_name"),
        F.min("received_at").alias("received_at"),
        F.struct(F.count(F.lit(1)).alias("lines"), F.sum(h1.cast("decimal(38,0)")).alias("h1"), F.sum(h2.cast("decimal(38,0)")).alias("h2")).alias("fingerprint"),
    )


def resent_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files uploaded more than once, how many distinct contents the copies have, and their time span."""
    per_upload = upload_fingerprints(read_uploads(spark, base_dir))
    return (
        per_upload.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("uploads"),
            F.count_distinct("fingerprint").cast("bigint").alias("distinct_contents"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter(F.col("uploads") >= 2)
    )


def first_uploads(lines: DataFrame, loaded: DataFrame | None) -> DataFrame:
    """file_name and upload_id of the first upload, by arrival and then id, of each file name that ``loaded`` lacks."""
    uploads = lines.groupBy("upload_id").agg(F.min("file_name").alias("file_name"), F.min("received_at").alias("received_at"))
    if loaded is not None:
        uploads = uploads.join(loaded.select("file_name"), "file_name", "left_anti")
    return uploads.groupBy("file_name").agg(F.min(F.struct("received_at", "upload_id")).getField("upload_id").alias("upload_id"))


def load_new_uploads(spark: SparkSession, lines: DataFrame, table_dir: str) -> DataFrame:
    """Load each file name's first upload once into ``table_dir``; re-sent and already loaded files are skipped.

    Uploads are taken in (received_at, upload_id) order.  Layout under ``table_dir``:

    * ``records`` - accepted records, partitioned by ``load_id`` (one id per run);
    * ``loaded`` - one row per loaded file (file_name, upload_id, load_id), written only
      after that run's records are committed.

    The ``loaded`` table is the commit record: readers see only records of load ids found
    there, so a run stopped between the two writes leaves nothing visible and the next run
    loads those files again under a new id.  Returns the visible table.
    """
    loaded_path = os.path.join(table_dir, "loaded")
    records_path = os.path.join(table_dir, "records")
    first = first_uploads(lines, stored(spark, loaded_path))
    load_id = uuid.uuid4().hex
    chosen = lines.join(first.select("upload_id"), "upload_id", "left_semi")
    parsed = parse_uploads(chosen).filter(F.col("reason").isNull())
    parsed.select("upload_id", "line_no", "file_name", *RAW_COLUMNS, F.lit(load_id).alias("load_id")).write.mode(
        "append"
    ).partitionBy("load_id").parquet(records_path)
    first.select("file_name", "upload_id", F.lit(load_id).alias("load_id")).write.mode("append").parquet(loaded_path)
    return read_loaded_table(spark, table_dir)


def read_loaded_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Committed records of an idempotently loaded table (see :func:`load_new_uploads`)."""
    loaded = spark.read.parquet(os.path.join(table_dir, "loaded")).select("load_id", "upload_id")
    records = spark.read.parquet(os.path.join(table_dir, "records"))
    return records.join(loaded, ["load_id", "upload_id"], "left_semi").select("upload_id", "line_no", "file_name", *RAW_COLUMNS)


def idempotent_upload_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load uploads into a fresh table, then run the load again: the rerun adds nothing."""
    table_dir = new_output_dir(spark, "idempotent_upload_load")
    lines = read_uploads(spark, base_dir)
    load_new_uploads(spark, lines, table_dir)
    return load_new_uploads(spark, lines, table_dir)
