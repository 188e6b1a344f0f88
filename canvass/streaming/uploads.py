"""Streaming ingest of CSV upload lines and running aggregates over the ingested records.

Flow:

1. :func:`start_upload_ingest` - upload lines -> parsed records.  Each micro-batch stores its
   header lines, parses all record lines whose header is known with the same parser as the
   batch jobs, and parks the others until their header comes, however late that is.  A batch
   writes to folders named by its number, so a batch that runs again after a stop adds nothing twice.
2. :func:`start_treatment_counts` and :func:`start_daily_counts` read the ingested table
   as a stream and keep running counts in checkpointed state, writing a full snapshot per micro-batch.
   Run them when the ingest isn't in the middle of a batch: they take in files as soon as they see them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from canvass.functions.calendar import try_parse_submitted_at
from canvass.plans.workspace import stored
from canvass.schema import RAW_COLUMNS, UPLOAD_SCHEMA
from canvass.sources.uploads import parse_uploads

ACCEPTED = "accepted"
REJECTED = "rejected"

#: Files that one micro-batch takes at most, so that a first run over a large backlog is many batches.
FILES_PER_TRIGGER = 200

INGESTED_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
    + [T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS]
    + [T.StructField("batch", T.LongType(), True), T.StructField("outcome", T.StringType(), True)]
)


def read_upload_stream(spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Upload lines arriving as Parquet files in ``folder`` (optionally only files matching ``file_glob``)."""
    reader = spark.readStream.schema(UPLOAD_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def _ingest_writer(table_path: str):
    """Parses one micro-batch; headers, parked lines and marks of finished batches lie beside the table.

    A batch counts as written once its mark is there, a single file that comes last.  A batch that stopped before, however far it
    had come, is written again from the start.
    """
    headers_path, parked_path, finished_path = f"{table_path}_headers", f"{table_path}_parked", f"{table_path}_finished"

    def write(batch: DataFrame, number: int) -> None:
        spark, batch = batch.sparkSession, batch.select(UPLOAD_SCHEMA.names)
        if stored(spark, f"{finished_path}/batch={number}") is not None:
            return  # jobs that follow the table may have seen it
        batch.filter("line_no = 1").write.mode("overwrite").parquet(f"{headers_path}/batch={number}")
        headers = spark.read.schema(UPLOAD_SCHEMA).parquet(headers_path).select(UPLOAD_SCHEMA.names)
        lines = batch.filter("line_no > 1")
        parked = stored(spark, f"{parked_path}/batch={number - 1}")
        if parked is not None:
            lines = lines.unionByName(parked)
        known = headers.select("upload_id").distinct()
        lines.join(known, "upload_id", "left_anti").write.mode("overwrite").parquet(f"{parked_path}/batch={number}")
        ready = lines.join(known, "upload_id", "left_semi").select(UPLOAD_SCHEMA.names)
        accepted = F.col("reason").isNull()
        parsed = parse_uploads(ready.unionByName(headers))
        parsed.withColumns({"line": F.when(~accepted, F.col("line")), "outcome": F.when(accepted, ACCEPTED).otherwise(REJECTED)}).write.mode(
            "overwrite"
        ).partitionBy("outcome").parquet(f"{table_path}/batch={number}")
        spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{finished_path}/batch={number}")

    return write


def start_upload_ingest(
    lines: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the ingest stream writing parsed records to ``table_path`` (partitioned by batch and outcome)."""
    writer = lines.writeStream.foreachBatch(_ingest_writer(table_path)).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def _ingested(spark: SparkSession, table_path: str, outcome: str) -> DataFrame:
    """Records of finished batches."""
    table = spark.read.schema(INGESTED_SCHEMA).parquet(table_path).filter(F.col("outcome") == outcome)
    finished = stored(spark, f"{table_path}_finished")
    return table.limit(0) if finished is None else table.join(finished.select(F.col("batch").cast("bigint")), "batch", "left_semi")


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """Accepted records ingested so far: upload_id, line_no and the 17 survey columns as text."""
    return _ingested(spark, table_path, ACCEPTED).select("upload_id", "line_no", *RAW_COLUMNS)


def read_ingest_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    """Rejected records ingested so far: upload_id, line_no, line and reason."""
    return _ingested(spark, table_path, REJECTED).select("upload_id", "line_no", "line", "reason")


def _accepted_stream(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.readStream.schema(INGESTED_SCHEMA).parquet(table_path).filter(F.col("outcome") == ACCEPTED)


def _snapshot_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole result; overwriting keeps a replayed batch idempotent.
        batch.write.mode("overwrite").parquet(path)

    return write


def start_treatment_counts(spark: SparkSession, table_path: str, snapshot_path: str, checkpoint_path: str) -> StreamingQuery:
    """Running counts per (country, treatment text) of accepted records with a country.

    State holds one row per observed (country, treatment) pair and lives in the checkpoint,
    so a restart resumes the counts without losing or repeating records.
    """
    counts = (
        _accepted_stream(spark, table_path)
        .filter(F.col("country").isNotNull())
        .groupBy("country", "treatment")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_snapshot_writer(snapshot_path))
        .trigger(availableNow=True)
        .start()
    )


def start_daily_counts(
    spark: SparkSession,
    table_path: str,
    snapshot_path: str,
    checkpoint_path: str,
    max_lateness_days: int = 30,
) -> StreamingQuery:
    """Responses per submission day, dropping records that arrived too long after submission.

    A record is late when its upload arrived more than ``max_lateness_days`` after its
    submission time; late records and records without a time are dropped.  The rule is
    judged per record from its own upload's arrival time, so the result does not depend on
    how arrivals are split into micro-batches (Spark's event-time watermark advances with
    the largest time seen and would drop a different, batch-dependent set).  Counts are kept
    per (day, late) so the dropped records stay visible as a side output.
    """
    records = _accepted_stream(spark, table_path).withColumn("_ts", try_parse_submitted_at("submitted_at"))
    late = F.col("received_at") > F.col("_ts") + F.expr(f"INTERVAL {int(max_lateness_days)} DAYS")
    counts = (
        records.filter(F.col("_ts").isNotNull())
        .groupBy(F.to_date("_ts").alias("day"), late.alias("late"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_snapshot_writer(snapshot_path))
        .trigger(availableNow=True)
        .start()
    )


def read_daily_counts(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """On-time responses per submission day from a daily-count snapshot."""
    return spark.read.parquet(snapshot_path).filter(~F.col("late")).select("day", F.col("n").cast("bigint").alias("n"))


def read_late_counts(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """Dropped late records per submission day (the side output) from a daily-count snapshot."""
    return spark.read.parquet(snapshot_path).filter(F.col("late")).select("day", F.col("n").cast("bigint").alias("late_records"))


def stream_paths(root: str) -> dict[str, str]:
    """Standard layout of one streaming deployment under ``root``."""
    return {
        "table": os.path.join(root, "ingested"),
        "ingest_checkpoint": os.path.join(root, "checkpoints", "ingest"),
        "treatment_counts": os.path.join(root, "treatment_counts"),
        "treatment_checkpoint": os.path.join(root, "checkpoints", "treatment_counts"),
        "daily_counts": os.path.join(root, "daily_counts"),
        "daily_checkpoint": os.path.join(root, "checkpoints", "daily_counts"),
    }
