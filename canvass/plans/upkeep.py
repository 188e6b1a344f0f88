"""The encoded survey table, kept up to date as uploads arrive.

A refresh parses and encodes only files that are new, and leaves out records that the table has already.  One
rule looks back: a missing ``self_employed`` takes the most frequent answer of *all* records, which may change with every
upload.  So gaps are stored as gaps, beside a small count of answers, and are filled when the table is read.

Layout of a table's folder, each part with one subfolder for every run:

* ``rows``: encoded records, the digest of each raw record, and the ``self_employed`` answer as text;
* ``answers``: how often each ``self_employed`` answer occurs among them;
* ``files``: the files that the run loaded;
* ``finished``: written last.  Other parts of a run count only once it is there, so a run that stops
  leaves nothing behind that is seen, and the next one loads its files again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.functions.codes import encode_column
from canvass.operators.clean import encode_responses
from canvass.plans.uploads import first_uploads
from canvass.plans.workspace import new_output_dir, stored, written
from canvass.schema import ENCODED_COLUMNS, RAW_COLUMNS, YES_NO_CODES
from canvass.sources.tables import read_codebook, read_uploads
from canvass.sources.uploads import parse_uploads


def _finished(spark: SparkSession, table_dir: str, part: str) -> DataFrame | None:
    """One part of the table, of finished runs only."""
    runs = stored(spark, f"{table_dir}/finished")
    return None if runs is None else spark.read.parquet(f"{table_dir}/{part}").join(runs.select("run"), "run", "left_semi")


def refresh_encoded(spark: SparkSession, lines: DataFrame, codebook: DataFrame, table_dir: str) -> DataFrame:
    """Take in the uploads among ``lines`` whose file names are new to the table, and return the whole table.

    Of several uploads of one file the first counts, by arrival and then id.  However the uploads are spread over runs,
    and whichever runs stop on the way, the table equals one that is built from all of them at once, as long
    as they come in the order of arrival.  One run at a time may write to a table.
    """
    run = uuid.uuid4().hex
    files = written(first_uploads(lines, _finished(spark, table_dir, "files")), f"{table_dir}/files/run={run}")
    parsed = parse_uploads(lines.join(files, ["upload_id", "file_name"], "left_semi"))
    records = parsed.filter("reason is null").select(*RAW_COLUMNS).distinct()
    records = records.withColumns({"record": F.sha2(F.to_json(F.struct(*RAW_COLUMNS)), 256), "answer": F.col("self_employed")})
    known = _finished(spark, table_dir, "rows")
    if known is not None:
        records = records.join(known.select("record"), "record", "left_anti")
    rows = written(encode_responses(records, codebook).select(*ENCODED_COLUMNS, "record", "answer"), f"{table_dir}/rows/run={run}")
    rows.groupBy("answer").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{table_dir}/answers/run={run}")
    spark.range(1).select(F.lit(run).alias("run")).coalesce(1).write.mode("append").parquet(f"{table_dir}/finished")
    return read_encoded(spark, table_dir)


def read_encoded(spark: SparkSession, table_dir: str) -> DataFrame:
    """The encoded table as of the last finished run, one row for each distinct record."""
    counts = _finished(spark, table_dir, "answers").filter("answer is not null").groupBy("answer").agg(F.sum("n").alias("n"))
    usual = counts.agg(F.min(F.struct((-F.col("n")).alias("rank"), "answer")).getField("answer").alias("answer"))
    fill = usual.select(encode_column("answer", YES_NO_CODES)).scalar()
    answer = F.when(F.col("answer").isNull(), fill).otherwise(F.col("self_employed"))
    return _finished(spark, table_dir, "rows").withColumn("self_employed", answer).select(*ENCODED_COLUMNS)


def refresh_encoded_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the encoded table from the uploads in two refreshes: the earlier half first, then all that have arrived."""
    lines, codebook, table_dir = read_uploads(spark, base_dir), read_codebook(spark, base_dir), new_output_dir(spark, "refresh_encoded_table")
    half = lines.filter("line_no = 1").agg(F.percentile_approx("received_at", 0.5)).scalar()
    refresh_encoded(spark, lines.filter(F.col("received_at") <= half), codebook, table_dir)
    return refresh_encoded(spark, lines, codebook, table_dir)
