"""The encoded table kept by refreshes equals one built from all uploads at once."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from canvass.operators.clean import preprocess
from canvass.plans import upkeep
from canvass.plans.uploads import first_uploads
from canvass.plans.workspace import new_output_dir
from canvass.schema import RAW_COLUMNS
from canvass.sources.tables import read_codebook, read_uploads
from canvass.sources.uploads import parse_uploads


def rows(df):
    return Counter(map(tuple, df.collect()))


def rebuilt(lines, codebook):
    first = first_uploads(lines, None)
    parsed = parse_uploads(lines.join(first.select("upload_id"), "upload_id", "left_semi")).filter("reason is null")
    return rows(preprocess(parsed.select(*RAW_COLUMNS), codebook))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_refreshed_table_equals_a_rebuild(spark, request, which):
    base_dir = request.getfixturevalue(which)
    assert rows(upkeep.refresh_encoded_table(spark, base_dir)) == rebuilt(read_uploads(spark, base_dir), read_codebook(spark, base_dir))


def made_up_uploads(spark):
    """Three files, one sent twice, in which the usual answer turns from No to Yes; all rows are made up."""
    files = [("a", ["No", "No", "", "Yes"]), ("b", ["Yes", "Yes", ""]), ("a", ["Yes"] * 9), ("c", ["Yes", "other", ""])]
    out = []
    for i, (name, answers) in enumerate(files):
        lines = ["Timestamp,self_employed,Country", *(f"1/{k + 1}/2024 9:05,{a},X{i if a != 'No' else ''}" for k, a in enumerate(answers))]
        out += [(i, name, i, n + 1, line) for n, line in enumerate(lines)]
    df = spark.createDataFrame(out, "upload_id bigint, file_name string, day int, line_no int, line string")
    return df.select("upload_id", "file_name", F.expr("timestamp_ntz '2024-02-01 00:00:00' + make_interval(0, 0, 0, day)").alias("received_at"), "line_no", "line")


def test_the_fill_value_follows_all_records_and_stopped_runs_leave_nothing(spark, small_dir, monkeypatch):
    lines, codebook, table = made_up_uploads(spark), read_codebook(spark, small_dir), new_output_dir(spark, "test")
    filled = lambda df: [r[0] for r in df.filter("country = 'X0' and day(submitted_at) = 3").select("self_employed").collect()]
    assert filled(upkeep.refresh_encoded(spark, lines.filter("upload_id < 1"), codebook, table)) == [0]

    class Stop(Exception):
        pass

    def stop(*_):
        raise Stop

    with monkeypatch.context() as patch:  # stops after the files are listed, before any record is written
        patch.setattr(upkeep, "encode_responses", stop)
        with pytest.raises(Stop):
            upkeep.refresh_encoded(spark, lines.filter("upload_id < 2"), codebook, table)
    assert filled(upkeep.read_encoded(spark, table)) == [0]
    for last in (2, 4):
        now = upkeep.refresh_encoded(spark, lines.filter(F.col("upload_id") < last), codebook, table)
        assert rows(now) == rebuilt(lines.filter(F.col("upload_id") < last), codebook)
    assert filled(now) == [1]
