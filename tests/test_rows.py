"""What grouping whole rows and repairing answers moves between tasks, and that packed rows stay apart."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from canvass.operators.clean import drop_duplicates
from canvass.operators.profile import cleaning_audit, duplicate_count
from canvass.operators.repair import repair_answers
from canvass.operators.rows import packed, unpacked


def plan_of(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return plan.getvalue()


def test_packed_rows_are_told_apart(spark):
    texts = [None, "", "a", "\u0001", "\u0002", "\u0002a", "\u0002b", "\u0002n", "\u0001\u0002", "NA"]
    rows = {(n, x, y) for n in (1, None) for x in texts for y in texts}
    df = spark.createDataFrame([*rows, *rows], "n int, x string, y string")
    assert sorted(map(repr, map(tuple, unpacked(packed(df).distinct(), df).collect()))) == sorted(map(repr, rows))
    assert duplicate_count(df).first()[0] == len(rows)


def test_duplicates_are_counted_by_packed_rows(spark):
    df = spark.createDataFrame([("x", None, "y")] * 3 + [("x", "", "y")], "a string, b string, c string")
    assert duplicate_count(df).first()[0] == 2
    assert "hashpartitioning(_texts" in plan_of(duplicate_count(df))


def test_copies_are_removed_after_packed_rows_were_dealt_out(spark):
    rows = [(1, "x", None), (1, "x", ""), (None, "x", None), (1, "\u0001", "\u0002n")]
    once = drop_duplicates(spark.createDataFrame(rows * 3, "n int, a string, b string"))
    assert once.columns == ["n", "a", "b"] and sorted(map(repr, map(tuple, once.collect()))) == sorted(map(repr, rows))
    steps = [line for line in plan_of(once).split("Initial Plan")[0].splitlines() if "Exchange" in line or "Aggregate" in line]
    assert "Exchange hashpartitioning(n" in steps[-1] and "_texts" in steps[-1]  # the first step stands last
    assert sum("Exchange" in line for line in steps) == 1


def test_the_audit_groups_packed_rows(spark):
    df = spark.createDataFrame([("1/2/2020 3:04", "No")] * 3 + [("1/2/2020 3:04", None)], "submitted_at string, self_employed string")
    audit = cleaning_audit(df)
    assert tuple(audit.first())[:6] == (4, 2, 2, 1, "No", 0)
    assert "hashpartitioning(_texts" in plan_of(audit)


def test_rows_with_a_common_answer_stay_where_they_are(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 100 == 0, "north  land").otherwise("North Land").alias("country"))
    codebook = spark.createDataFrame([], "column_name string, label string, display_label string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        repaired = repair_answers(rows, codebook, [], ["country"])
        assert "hashpartitioning" not in plan_of(repaired)
        assert [tuple(r) for r in repaired.distinct().collect()] == [("North Land",)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
