"""CSV sources and sinks, upload parsing against a brute-force parser, idempotent loads and stream restarts."""

from __future__ import annotations

import contextlib
import csv
import datetime as dt
import glob
import os
import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from canvass.plans import cleaning
from canvass.plans import uploads as upload_jobs
from canvass.schema import ENCODED_SCHEMA, EXPORT_NAMES, MISSING_TOKENS, RAW_COLUMNS, UPLOAD_SCHEMA
from canvass.sources.csv import read_csv_by_name, write_csv
from canvass.sources.uploads import parse_uploads
from canvass.streaming import uploads as streams

_TS = re.compile(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$")


def brute_parse(lines):
    """Reference parser in plain Python: accepted records as (upload_id, line_no, 17 values)."""
    by_upload = {}
    for upload_id, _, _, line_no, line in lines:
        by_upload.setdefault(upload_id, {})[line_no] = line
    out = []
    for upload_id, rows in by_upload.items():
        header_line = rows.get(1)
        if header_line is None:
            continue
        header_line = header_line[:-1] if header_line.endswith("\r") else header_line
        header = next(csv.reader([header_line]))
        names = ["submitted_at" if h == "Timestamp" else h.lower() for h in header]
        for line_no, line in rows.items():
            if line_no == 1:
                continue
            text = line[:-1] if line.endswith("\r") else line
            if text == "":
                continue
            fields = next(csv.reader([text]))
            if len(fields) != len(header):
                continue
            record = {}
            for name, value in zip(names, fields):
                if name in RAW_COLUMNS and name not in record:
                    record[name] = None if value in MISSING_TOKENS else value
            ts = record.get("submitted_at")
            if ts is not None:
                m = _TS.match(ts)
                try:
                    ok = m is not None and dt.datetime(int(m[3]), int(m[1]), int(m[2]), int(m[4]), int(m[5])) is not None
                except ValueError:
                    ok = False
                if not ok:
                    continue
            out.append((upload_id, line_no, *[record.get(c) for c in RAW_COLUMNS]))
    return out


def test_upload_parser_matches_brute_force(spark, odd_dir):
    lines = spark.read.parquet(os.path.join(odd_dir, "csv_lines.parquet"))
    got = Counter(tuple(r) for r in parse_uploads(lines).filter(F.col("reason").isNull()).select("upload_id", "line_no", *RAW_COLUMNS).collect())
    want = Counter(brute_parse([tuple(r) for r in lines.collect()]))
    assert got == want


def test_upload_parser_edge_lines(spark):
    # Made-up upload lines for the test: reordered header, a quoted comma and quote, a CR, an empty line, short and bad-time records.
    header = ",".join(reversed(EXPORT_NAMES)) + ",Comments\r"
    good = ["x", "Yes", "No", "Yes", "No", "Maybe", "Low", "Yes", "No", "15-30 days", "No", "Yes", "No", '"Office, ""night"" shift"', "Canada", "Male", "8/5/2022 9:05"]
    rows = [
        (7, "f.csv", dt.datetime(2024, 1, 1), 1, header),
        (7, "f.csv", dt.datetime(2024, 1, 1), 2, ",".join(good) + ",hello\r"),
        (7, "f.csv", dt.datetime(2024, 1, 1), 3, ""),
        (7, "f.csv", dt.datetime(2024, 1, 1), 4, "only,three,fields"),
        (7, "f.csv", dt.datetime(2024, 1, 1), 5, ",".join(good[:-1] + ["2/30/2022 1:00"]) + ",x"),
        (7, "f.csv", dt.datetime(2024, 1, 1), 6, ",".join(good[:-1] + ["NA"]) + ",x"),
    ]
    parsed = {r["line_no"]: r for r in parse_uploads(spark.createDataFrame(rows, UPLOAD_SCHEMA)).collect()}
    assert sorted(parsed) == [2, 4, 5, 6]
    assert parsed[2]["reason"] is None
    assert parsed[2]["occupation"] == 'Office, "night" shift'
    assert parsed[2]["submitted_at"] == "8/5/2022 9:05" and parsed[2]["care_options"] == "x"
    assert parsed[4]["reason"] == "field_count"
    assert parsed[5]["reason"] == "bad_timestamp"
    assert parsed[6]["reason"] is None and parsed[6]["submitted_at"] is None


def test_csv_scan_binds_by_name_and_nulls_tokens(spark):
    folder = tempfile.mkdtemp(prefix="canvass-csv-")
    path = os.path.join(folder, "in.csv")
    with open(path, "w") as f:
        f.write('b,a,c\nB,A,NA\n"say ""hi"", ok",,x\n')
    df = read_csv_by_name(spark, path, spark.createDataFrame([], "a string, b string, c string, d string").schema)
    rows = df.collect()
    assert (rows[0]["a"], rows[0]["b"], rows[0]["c"], rows[0]["d"]) == ("A", "B", None, None)
    assert (rows[1]["a"], rows[1]["b"], rows[1]["c"]) == (None, 'say "hi", ok', "x")


def test_csv_round_trip_keeps_text(spark):
    # Made-up values for the test: edge spaces, a line break, quotes, commas, non-ASCII and an empty string.
    values = [(" padded ", 1), ("two\nlines", 2), ('quote "q", comma', 3), ("Åland Islands", None), ("", 5), (None, 6)]
    df = spark.createDataFrame(values, "t string, n int")
    path = os.path.join(tempfile.mkdtemp(prefix="canvass-csv-"), "out")
    write_csv(df, path)
    back = read_csv_by_name(spark, path, df.schema, na_values=[], null_value="\u0000", multi_line=True)
    assert Counter(tuple(r) for r in back.collect()) == Counter(values)
    text = "".join(open(part, newline="").read() for part in sorted(glob.glob(f"{path}/part-*")))
    assert '" padded ",1\n' in text and '"quote ""q"", comma",3\n' in text and '"",5\n' in text and "\n,6\n" in text


def test_csv_files_with_different_header_orders(spark):
    folder = tempfile.mkdtemp(prefix="canvass csv ")
    for name, content in {"one.csv": "gender,country\nMale,Chile\n", "two.csv": "country,gender\nPeru,Female\n", "three.csv": "country\nCuba\n", "none.csv": ""}.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(content)
    rows = read_csv_by_name(spark, folder, spark.createDataFrame([], "gender string, country string").schema).collect()
    assert {tuple(r) for r in rows} == {("Male", "Chile"), ("Female", "Peru"), (None, "Cuba")}


def test_inferred_types_of_an_export(spark, small_dir):
    rows = cleaning.reread_encoded_csv(spark, small_dir).collect()
    kinds = {r["column_name"]: r["data_type"] for r in rows}
    assert [r["position"] for r in rows] == list(range(1, 20)) and list(kinds) == ENCODED_SCHEMA.fieldNames()
    assert {c for c, kind in kinds.items() if kind == "string"} == {"country", "occupation", "day_name", "season"}
    assert kinds["submitted_at"] == "timestamp" and kinds["gender"] == "int"


def test_idempotent_load_survives_a_stop_between_writes(spark, small_dir):
    lines = spark.read.parquet(os.path.join(small_dir, "csv_lines.parquet"))
    table_dir = tempfile.mkdtemp(prefix="canvass-load-")
    first = upload_jobs.load_new_uploads(spark, lines, table_dir)
    expected = Counter(tuple(r) for r in first.collect())
    # A stopped run: records written under a new load id, but no entry in the loaded-files table.
    orphan = first.limit(5).withColumn("load_id", F.lit("stopped-run"))
    orphan.write.mode("append").partitionBy("load_id").parquet(os.path.join(table_dir, "records"))
    again = upload_jobs.load_new_uploads(spark, lines, table_dir)
    assert Counter(tuple(r) for r in again.collect()) == expected
    keys = again.groupBy("upload_id", "line_no").count().filter("count > 1").count()
    assert keys == 0
    files = first.select("file_name").distinct().count()
    chosen = first.select("upload_id").distinct().count()
    assert files == chosen


WAVES = {
    "in order of arrival": "received_at <= timestamp_ntz '{middle}'",
    "late uploads last": "received_at > timestamp_ntz '{middle}'",
    "headers after half of the lines": "line_no > 1 and line_no % 2 = 0",
}


@pytest.mark.parametrize("first", WAVES.values(), ids=WAVES.keys())
def test_stream_restart_matches_batch(spark, small_dir, first):
    lines = spark.read.parquet(os.path.join(small_dir, "csv_lines.parquet"))
    root = tempfile.mkdtemp(prefix="canvass-stream-")
    landing = os.path.join(root, "landing")
    paths = streams.stream_paths(os.path.join(root, "out"))
    middle = lines.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    first = first.format(middle=middle)
    waves = [lines.filter(first), lines.filter(~F.expr(first))]
    assert all(wave.count() for wave in waves)
    for i, wave in enumerate(waves):
        wave.write.mode("overwrite").parquet(os.path.join(landing, f"wave={i}"))
        source = streams.read_upload_stream(spark, landing)
        streams.start_upload_ingest(source, paths["table"], paths["ingest_checkpoint"]).awaitTermination()
        streams.start_treatment_counts(spark, paths["table"], paths["treatment_counts"], paths["treatment_checkpoint"]).awaitTermination()
    # A third run with no new files changes nothing.
    streams.start_upload_ingest(streams.read_upload_stream(spark, landing), paths["table"], paths["ingest_checkpoint"]).awaitTermination()
    batch = parse_uploads(lines).filter(F.col("reason").isNull()).select("upload_id", "line_no", *RAW_COLUMNS)
    streamed = streams.read_ingested(spark, paths["table"])
    assert Counter(tuple(r) for r in streamed.collect()) == Counter(tuple(r) for r in batch.collect())
    counts = {(r["country"], r["treatment"]): r["n"] for r in spark.read.parquet(paths["treatment_counts"]).collect()}
    want = {(r["country"], r["treatment"]): r["count"] for r in batch.filter(F.col("country").isNotNull()).groupBy("country", "treatment").count().collect()}
    assert counts == want


@pytest.mark.parametrize(
    "first,stopped",
    [("line_no <= 2", "before the table is written"), ("line_no <= 2", "in the middle of the write"), ("line_no = 1", "before the mark"), ("line_no <= 2", "after the mark")],
)
def test_a_stopped_batch_runs_again(spark, small_dir, tmp_path, monkeypatch, first, stopped):
    lines = spark.read.parquet(os.path.join(small_dir, "csv_lines.parquet")).filter("upload_id % 4 = 0")
    table = str(tmp_path / "table")
    write = streams._ingest_writer(table)
    with monkeypatch.context() as patch:
        if stopped == "before the table is written":
            patch.setattr(streams, "parse_uploads", lambda _: 1 / 0)
        elif stopped in ("in the middle of the write", "before the mark"):
            patch.setattr(type(spark), "range", lambda *_: 1 / 0)
        with contextlib.suppress(ZeroDivisionError):
            write(lines.filter(first), 0)
    if stopped == "in the middle of the write":  # some files are there, others not yet
        for file in sorted(glob.glob(f"{table}/batch=0/outcome=*/part-*"))[::2] + glob.glob(f"{table}/batch=0/_SUCCESS"):
            os.remove(file)
    write(lines.filter(first), 0)
    write(lines.filter(f"not ({first})"), 1)
    want = parse_uploads(lines).filter("reason is null").select("upload_id", "line_no", *RAW_COLUMNS)
    assert Counter(map(tuple, streams.read_ingested(spark, table).collect())) == Counter(map(tuple, want.collect()))


@pytest.mark.parametrize("query", ["approx_distinct_occupations", "approx_top_occupations", "approx_submission_hour_quantiles"])
def test_estimates_within_bounds(spark, odd_dir, query):
    from canvass.plans import estimates
    from canvass.sources.tables import read_coded, read_raw_survey

    result = getattr(estimates, query)(spark, odd_dir).collect()
    if query == "approx_distinct_occupations":
        coded = read_coded(spark, odd_dir).filter(F.col("country").isNotNull() & F.col("occupation").isNotNull())
        exact = {r[0]: r[1] for r in coded.groupBy("country").agg(F.count_distinct("occupation")).collect()}
        for r in result:
            true = exact[r["country"]]
            assert r["occupations"] == true if true < 100 else abs(r["occupations"] - true) <= 0.05 * true
    elif query == "approx_top_occupations":
        raw = read_raw_survey(spark, odd_dir).filter(F.col("occupation").isNotNull())
        total = read_raw_survey(spark, odd_dir).count()
        exact = {r[0]: r[1] for r in raw.groupBy("occupation").count().collect()}
        assert len(result) == 10
        for r in result:
            assert abs(r["n_estimate"] - exact[r["occupation"]]) <= 0.001 * total
        tenth = sorted(exact.values(), reverse=True)[9]
        must = {k for k, v in exact.items() if v > tenth + 0.002 * total}
        assert must <= {r["occupation"] for r in result}
    else:
        coded = read_coded(spark, odd_dir).filter(F.col("country").isNotNull() & F.col("submitted_at").isNotNull())
        values = {}
        for r in coded.select("country", (F.hour("submitted_at") + F.minute("submitted_at") / 60.0).alias("h")).collect():
            values.setdefault(r["country"], []).append(r["h"])
        for r in result:
            v = sorted(values[r["country"]])
            for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
                ranks = [i for i, x in enumerate(v) if x == r[name]]
                assert ranks and min(abs(i + 1 - q * len(v)) for i in ranks) <= 0.01 * len(v) + 1
