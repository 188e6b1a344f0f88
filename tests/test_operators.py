"""Operator semantics on small rows built here, including the odd cases (nulls, ties, empty cells)."""

from __future__ import annotations

import datetime as dt
from collections import Counter
import math
import random

import pytest
from pyspark.sql import functions as F

from canvass.functions.calendar import day_name_of, parse_submitted_at, season_of, try_parse_submitted_at
from canvass.functions.labels import interaction_label
from canvass.functions.numeric import round_half_even, round_half_up
from canvass.operators import association, clean, predict, reports, stats, tables
from canvass.plans.workspace import new_output_dir
from canvass.schema import CODEBOOK_SCHEMA, CODED_COLUMNS, ENCODED_SCHEMA, RAW_SCHEMA, default_codebook_rows


def raw_rows(spark, rows):
    """Raw survey rows from dicts; missing columns are null."""
    cols = RAW_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], RAW_SCHEMA)


def coded_rows(spark, rows):
    cols = ENCODED_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], ENCODED_SCHEMA)


@pytest.fixture(scope="module")
def codebook(spark):
    return spark.createDataFrame(default_codebook_rows(), CODEBOOK_SCHEMA)


BASE = {"submitted_at": "8/27/2014 11:29", "gender": "Male", "country": "X", "occupation": "Y", "treatment": "Yes"}


def test_dedup_before_impute_keeps_rows_that_become_equal(spark, codebook):
    raw = raw_rows(spark, [dict(BASE, self_employed="No"), dict(BASE, self_employed="No"), dict(BASE, self_employed=None)])
    out = clean.preprocess(raw, codebook).collect()
    assert len(out) == 2
    assert out[0] == out[1]
    assert out[0]["self_employed"] == 0


def test_mode_ties_to_smallest_and_all_null_stays_null(spark):
    df = spark.createDataFrame([("Yes",), ("No",), (None,), (None,), (None,)], "v string")
    assert clean.column_mode(df, "v").collect()[0]["mode"] == "No"
    nulls = spark.createDataFrame([(None,), (None,)], "v string")
    assert clean.column_mode(nulls, "v").collect()[0]["mode"] is None
    assert [r["v"] for r in clean.impute_mode(nulls, ["v"]).collect()] == [None, None]


def test_season_bounds_and_null_time(spark):
    months = [2, 3, 5, 6, 8, 9, 11, 12, None]
    df = spark.createDataFrame([(None if m is None else dt.datetime(2020, m, 1),) for m in months], "t timestamp_ntz")
    got = [r[0] for r in df.select(season_of("t")).collect()]
    assert got == ["Winter", "Spring", "Spring", "Summer", "Summer", "Autumn", "Autumn", "Winter", "Winter"]


def test_null_interaction_label(spark):
    df = spark.createDataFrame([(None, None), (1, 1), (2, 0), (3, None)], "w int, f int")
    got = [r[0] for r in df.select(interaction_label("w", "f")).collect()]
    assert got == ["Interest & No Family History", "No Interest & Family History", "Maybe Interest & No Family History", "Interest & No Family History"]


def test_unknown_labels_become_null(spark):
    raw = raw_rows(spark, [dict(treatment="yes"), dict(treatment="Other"), dict(treatment="Yes"), dict(treatment="Yes ")])
    assert [r["treatment"] for r in clean.encode_binary(raw).collect()] == [None, None, 1, None]


def test_null_gender_rules_differ_between_reports(spark):
    coded = coded_rows(spark, [dict(occupation="A", gender=0), dict(occupation="A", gender=1), dict(occupation="A", gender=None)])
    shares = reports.gender_by_occupation(coded).collect()[0]
    assert (shares["female_pct"], shares["male_pct"]) == (50.0, 50.0)
    counts = reports.gender_counts_by_occupation(coded).collect()[0]
    assert (counts["female"], counts["male"], counts["total"], counts["female_pct"], counts["male_pct"]) == (1, 2, 3, 33.33, 66.67)


def test_empty_cell_rules(spark):
    coded = coded_rows(spark, [dict(occupation="A", gender=1), dict(occupation="B", gender=0), dict(occupation="B", gender=1)])
    a = {r["occupation"]: r for r in reports.gender_by_occupation(coded).collect()}["A"]
    assert a["female_pct"] is None and a["male_pct"] == 100.0
    b = {r["occupation"]: r for r in reports.gender_counts_by_occupation(coded).collect()}["A"]
    assert (b["female"], b["male"], b["total"], b["female_pct"], b["male_pct"]) == (None, 1, None, None, None)


def test_standard_errors(spark):
    df = spark.createDataFrame([("a", 1), ("a", 0), ("a", 1), ("a", 1), ("b", 1)], "g string, v int")
    got = {r["g"]: r for r in stats.group_sem(df, ["g"], "v").collect()}
    assert got["a"]["std"] == pytest.approx(0.5)
    assert got["a"]["sem"] == pytest.approx(0.25)
    assert got["a"]["sem_by_groups"] == pytest.approx(0.353553, abs=1e-6)
    assert got["b"]["std"] is None and got["b"]["sem"] is None and got["b"]["sem_by_groups"] is None


def counts_frame(spark, table):
    return spark.createDataFrame(
        [(a, b, n) for a, row in enumerate(table) for b, n in enumerate(row) if n > 0], "a int, b int, n bigint"
    )


def test_chi_square_vectors(spark):
    corrected = stats.chi_square_from_counts(counts_frame(spark, [[10, 20], [30, 40]]), [], "a", "b").collect()[0]
    assert corrected["chi2"] == pytest.approx(0.446429, abs=1e-6)
    assert corrected["p_value"] == pytest.approx(0.504036, abs=1e-6)
    plain = stats.chi_square_from_counts(counts_frame(spark, [[10, 20], [30, 40]]), [], "a", "b", correction=False).collect()[0]
    assert plain["chi2"] == pytest.approx(0.793651, abs=1e-6)
    assert plain["p_value"] == pytest.approx(0.372998, abs=1e-6)
    empty = stats.chi_square_from_counts(counts_frame(spark, [[5, 0], [0, 5]]), [], "a", "b").collect()[0]
    assert empty["chi2"] == pytest.approx(6.4)
    one = stats.chi_square_from_counts(counts_frame(spark, [[7, 3]]), [], "a", "b").collect()[0]
    assert (one["dof"], one["chi2"], one["p_value"]) == (0, 0.0, 1.0)


def brute_chi2(table):
    rows = [sum(r) for r in table]
    cols = [sum(c) for c in zip(*table)]
    keep_r = [i for i, r in enumerate(rows) if r > 0]
    keep_c = [j for j, c in enumerate(cols) if c > 0]
    n = sum(rows)
    dof = (len(keep_r) - 1) * (len(keep_c) - 1)
    total = 0.0
    for i in keep_r:
        for j in keep_c:
            e = rows[i] * cols[j] / n
            d = abs(table[i][j] - e)
            if dof == 1:
                d = max(d - 0.5, 0.0)
            total += d * d / e
    return (0.0 if dof == 0 else total), dof


def test_chi_square_matches_brute_force_on_random_tables(spark):
    rnd = random.Random(7)
    for _ in range(6):
        r, c = rnd.randint(2, 4), rnd.randint(2, 5)
        table = [[rnd.choice([0, 0, 1, 3, 8, 20]) for _ in range(c)] for _ in range(r)]
        if sum(map(sum, table)) == 0:
            continue
        got = stats.chi_square_from_counts(counts_frame(spark, table), [], "a", "b").collect()[0]
        want, dof = brute_chi2(table)
        assert got["dof"] == dof
        assert got["chi2"] == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_chi_square_is_symmetric(spark):
    df = spark.createDataFrame([(i % 3, (i * 7) % 4) for i in range(200)], "a int, b int")
    ab = stats.chi_square(df, "a", "b").collect()[0]
    ba = stats.chi_square(df, "b", "a").collect()[0]
    assert ab["chi2"] == pytest.approx(ba["chi2"]) and ab["dof"] == ba["dof"]


def test_absent_season_and_absent_level(spark):
    coded = coded_rows(spark, [dict(season="Summer", treatment=1, country="C", mental_health_history=1)])
    seasons = {r["season"]: r for r in reports.treatment_by_season(coded).collect()}
    assert seasons["Spring"]["no_pct"] is None and seasons["Spring"]["yes_pct"] is None
    assert (seasons["Summer"]["no_pct"], seasons["Summer"]["yes_pct"]) == (0.0, 100.0)
    hist = reports.history_by_country(coded).collect()[0]
    assert hist["maybe_count"] == 0 and hist["no_pct"] == 100.0


def test_rounding_ties(spark):
    df = spark.createDataFrame([(1 / 32 * 100,)], "x double")
    row = df.select(round_half_even("x").alias("e"), round_half_up("x").alias("u")).collect()[0]
    assert (row["e"], row["u"]) == (3.12, 3.13)


def test_timestamp_parse_and_failure(spark):
    df = spark.createDataFrame([("8/27/2014 11:29",)], "s string")
    row = df.select(day_name_of(parse_submitted_at("s")).alias("d"), season_of(parse_submitted_at("s")).alias("s")).collect()[0]
    assert (row["d"], row["s"]) == ("Wednesday", "Summer")
    bad = spark.createDataFrame([("bad",)], "s string")
    with pytest.raises(Exception):
        bad.select(parse_submitted_at("s")).collect()
    lax = spark.createDataFrame([("2/30/2022 1:00",), ("8/5/2022 9:5",), ("08/05/2022 09:05",)], "s string")
    assert [r[0] for r in lax.select(try_parse_submitted_at("s")).collect()] == [None, None, dt.datetime(2022, 8, 5, 9, 5)]


def test_select_columns_fails_before_reading(spark):
    coded = coded_rows(spark, [dict(occupation="A", gender=0)])
    with pytest.raises(ValueError, match="occupation"):
        clean.select_columns(coded.drop("occupation"), ["occupation", "gender"])
    with pytest.raises(ValueError, match="gender"):
        reports.gender_counts_by_occupation(coded.drop("gender"))


def test_decode_inverts_encode(spark, codebook):
    raw = raw_rows(spark, [dict(days_indoors="Go out Every day", care_options="Not sure", mood_swings="High"), dict(days_indoors="bad")])
    enc = clean.encode_ordinal(clean.encode_binary(raw), codebook)
    dec = clean.decode_labels(enc, codebook).collect()
    assert dec[0]["days_indoors"] == "Go out Every day" and dec[0]["care_options"] == "Not sure" and dec[0]["mood_swings"] == "High"
    assert dec[1]["days_indoors"] is None


def test_a_large_codebook_works_like_a_small_one(spark, codebook):
    made_up = spark.range(20_000).select(F.lit("mood_swings").alias("column_name"), F.concat(F.lit("mood "), "id").alias("label"), (F.col("id") + 10).cast("int").alias("code"))
    large = codebook.unionByName(made_up, allowMissingColumns=True)
    raw = raw_rows(spark, [dict(mood_swings="mood 19999", care_options="Yes"), dict(mood_swings="Low"), dict(mood_swings="low")])
    encoded = clean.encode_ordinal(raw, large)
    assert Counter((r["mood_swings"], r["care_options"]) for r in encoded.collect()) == Counter([(20_009, 3), (1, None), (None, None)])
    assert {r["mood_swings"] for r in clean.decode_labels(clean.encode_binary(encoded), large).collect()} == {"mood 19999", "Low", None}


def test_every_pair_has_a_test_even_without_answers(spark):
    coded = coded_rows(spark, [dict(gender=i % 2, treatment=i % 3 % 2, mood_swings=1 + i % 3) for i in range(30)])
    tests = association.pairwise_chi_square(coded, association.column_pairs(CODED_COLUMNS)).collect()
    assert len(tests) == 91
    assert {(r["n"], r["chi2"], r["dof"], r["p_value"]) for r in tests if "days_indoors" in (r["column_a"], r["column_b"])} == {(0, 0.0, 0, 1.0)}
    assert len(association.association_ranking(coded, CODED_COLUMNS, "treatment").collect()) == 13
    none = stats.chi_square(coded, "gender", "days_indoors").collect()
    assert [(r["n"], r["chi2"], r["dof"], r["p_value"]) for r in none] == [(0, 0.0, 0, 1.0)]


def test_predicted_treatment_beats_the_majority_on_held_out_rows(spark):
    rnd = random.Random(3)
    rows = []
    for _ in range(3000):
        history, mood = rnd.choice([0, 1, None]), rnd.choice([1, 2, 3])
        likely = 0.85 if history == 1 else 0.15 if history == 0 else 0.5
        rows.append(dict(country=f"c{rnd.random()}", family_history=history, mood_swings=mood, treatment=int(rnd.random() < likely)))
    rows += [dict(country="unknown", family_history=1), dict()]
    others = [c for c in CODED_COLUMNS if c != "treatment"]
    scored = predict.score_answer(coded_rows(spark, rows), "treatment", others).collect()
    assert len(scored) == len(rows) and all(0 <= r["probability"] <= 1 for r in scored)
    held = [r for r in scored if r["held_out"] and r["treatment"] is not None]
    right = sum((r["probability"] >= 0.5) == (r["treatment"] == 1) for r in held) / len(held)
    share = sum(r["treatment"] for r in held) / len(held)
    assert 450 < len(held) < 750 and right > max(share, 1 - share) + 0.1
    one_sided = predict.score_answer(coded_rows(spark, [dict(treatment=1), dict(gender=1)]), "treatment", others).collect()
    assert [r["probability"] for r in one_sided] == [None, None]


def test_dedup_is_idempotent_and_partition_independent(spark):
    rows = [(i % 5, None if i % 7 == 0 else f"v{i % 3}") for i in range(300)]
    df = spark.createDataFrame(rows, "a int, b string")
    once = clean.drop_duplicates(df)

    def bag(frame):
        return Counter(tuple(r) for r in frame.collect())

    assert bag(once) == bag(clean.drop_duplicates(once))
    assert bag(once) == bag(clean.drop_duplicates(df.repartition(13)))
    assert bag(once) == Counter(set(rows))


def test_ranks_match_sorting(spark):
    values = spark.range(400_000).select(F.concat(F.lit("k"), "id").alias("k"), F.when(F.col("id") % 7 > 0, F.col("id") % 1000).alias("v"), (-F.col("id")).alias("further"))
    order = [F.desc_nulls_last("v"), F.asc("k")]
    got = tables.rank_rows(values.repartition(7), order, new_output_dir(spark, "test_ranks")).toPandas()
    want = values.toPandas().sort_values(["v", "k"], ascending=[False, True], na_position="last")
    got = got.sort_values("rank")
    assert got["rank"].tolist() == list(range(1, 400_001))
    assert got["k"].tolist() == want["k"].tolist() and got["further"].tolist() == want["further"].tolist()
    few = tables.rank_few(values.limit(50), order).toPandas().sort_values("rank")
    assert few["k"].tolist() == few.sort_values(["v", "k"], ascending=[False, True], na_position="last")["k"].tolist()


def test_a_line_break_after_a_time_is_not_part_of_it(spark):
    # A made-up time with a stray carriage return, as damaged exports have.
    rows = spark.createDataFrame([("8/5/2022 9:05",), ("8/5/2022 9:05\r",), ("8/5/2022 9:05\n",)], "t string")
    assert [r[0] is None for r in rows.select(try_parse_submitted_at("t")).collect()] == [False, True, True]


def test_shares_sum_to_one_hundred(spark):
    rnd = random.Random(11)
    coded = coded_rows(spark, [dict(country=rnd.choice("ABC"), treatment=rnd.choice([0, 1, None])) for _ in range(400)])
    for r in reports.treatment_by_country(coded).collect():
        assert math.isclose(r["no_pct"] + r["yes_pct"], 100.0)
