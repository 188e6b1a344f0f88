"""Weights, odds ratios, segments and suppression against plain computations and the laws they keep.  All small tables are made up."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from canvass.operators.odds import odds_ratios
from canvass.operators.privacy import suppress_rare
from canvass.operators.repair import repair_answers
from canvass.operators.weighting import raking_weights, weighted_shares
from canvass.plans import cleaning, weighting
from canvass.plans.workspace import new_output_dir, written
from canvass.schema import CODED_COLUMNS, RAW_COLUMNS
from canvass.sources.tables import read_codebook, read_coded, read_table


def test_weights_match_all_targets(spark):
    pick = np.random.default_rng(1)
    rows = [(int(g), c, int(t), i) for i, (g, c, t) in enumerate(zip(pick.integers(0, 2, 900), pick.choice(["A", "B", "C"], 900, p=[0.7, 0.2, 0.1]), pick.integers(0, 2, 900), strict=True))]
    df = spark.createDataFrame([*rows, (None, "A", 1, -1), (1, "Atlantis", 1, -2), (1, None, 1, -3)], "gender int, country string, treatment int, id int")
    weighted = raking_weights(df, {"country": {"A": 0.2, "B": 0.3, "C": 0.4, "nobody": 0.1}, "gender": {0: 0.6, 1: 0.4}}).toPandas()
    assert weighted["weight"].isna().sum() == 3
    assert weighted["weight"].sum() == pytest.approx(900)
    for column, shares in (("country", {"A": 2 / 9, "B": 3 / 9, "C": 4 / 9}), ("gender", {0: 0.6, 1: 0.4})):
        assert (weighted.groupby(column)["weight"].sum() / 900).loc[list(shares)].to_dict() == pytest.approx(shares)
    none = raking_weights(df.filter("id = -1"), {"country": {"A": 1.0}, "gender": {0: 1.0}}).collect()
    assert [r["weight"] for r in none] == [None]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_weighted_shares_keep_their_laws(spark, request, which):
    base_dir = request.getfixturevalue(which)
    found = weighting.weighted_answer_shares(spark, base_dir).toPandas()
    assert len(found) == read_codebook(spark, base_dir).count()
    targets = {r["value"]: r["share"] for r in read_table(spark, base_dir, "target_margins").filter("column_name = 'gender'").collect()}
    gender = found[found["column_name"] == "gender"].set_index("label")["weighted_pct"].to_dict()
    assert gender == pytest.approx({k: 100 * v for k, v in targets.items()})
    sums = found.groupby("column_name")[["unweighted_pct", "weighted_pct"]].sum()
    assert sums.to_numpy() == pytest.approx(100)


def test_shares_without_weighted_answers(spark, small_dir):
    rows = spark.createDataFrame([(1, None, 2.0), (1, None, 1.0), (0, 1, None)], "gender int, treatment int, weight double")
    found = {(r["column_name"], r["label"]): tuple(r)[2:] for r in weighted_shares(rows, read_codebook(spark, small_dir), ["gender", "treatment"]).collect()}
    assert found["gender", "Male"] == (2, 100.0, 100.0) and found["gender", "Female"] == (0, 0.0, 0.0)
    assert found["treatment", "Yes"] == (0, None, None)


def newton(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    b = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ b))
        information = x.T @ (x * (p * (1 - p))[:, None])
        b = b + np.linalg.solve(information, x.T @ (y - p))
    return b, np.sqrt(np.diag(np.linalg.inv(information)))


def test_odds_ratios_equal_a_newton_fit(spark):
    pick = np.random.default_rng(7)
    a, b, c = pick.integers(0, 2, 800), pick.integers(1, 4, 800), np.full(800, 5)
    y = (pick.random(800) < 1 / (1 + np.exp(0.4 * b - a))).astype(int)
    rows = [tuple(map(int, r)) for r in zip(a, b, c, y, strict=True)]
    df = spark.createDataFrame([*rows, (None, 1, 5, 1), (1, 1, 5, None)], "a int, b int, c int, y int")
    found = {(r[0], r[1]): tuple(r)[2:] for r in odds_ratios(df, "y", ["a", "b", "c"]).collect()}
    beta, error = newton(np.column_stack([np.ones(800), a == 1, b == 2, b == 3]).astype(float), y)
    assert set(found) == {("a", 1), ("b", 2), ("b", 3)}
    for i, (column, code, n) in enumerate([("a", 1, (a == 1).sum()), ("b", 2, (b == 2).sum()), ("b", 3, (b == 3).sum())], start=1):
        assert found[column, code] == pytest.approx((n, *np.exp([beta[i], beta[i] - 1.96 * error[i], beta[i] + 1.96 * error[i]])), rel=1e-6)


def test_odds_ratios_without_a_single_fit(spark):
    rows = [(i % 2, i % 2, i % 3) for i in range(60)]
    same = spark.createDataFrame([(a, b, int(c > 0)) for a, b, c in rows], "a int, b int, y int")
    decided = spark.createDataFrame([(a, c, a) for a, _, c in rows], "a int, b int, y int")
    for df in (same, decided):
        assert {tuple(r)[3:] for r in odds_ratios(df, "y", ["a", "b"]).collect()} == {(None, None, None)}
    assert odds_ratios(same.limit(0), "y", ["a", "b"]).collect() == []


def test_release_has_no_rare_combination(spark, odd_dir):
    released = cleaning.anonymised_release(spark, odd_dir)
    sizes = released.groupBy("gender", "country", "occupation").count()
    assert released.columns == RAW_COLUMNS[1:]
    assert sizes.agg(F.min("count")).first()[0] >= 10


def test_suppression_step_by_step(spark):
    rows = [(1, "A", "x")] * 3 + [(1, "A", "y")] * 2 + [(1, None, None)] + [(1, "B", "x")] * 2 + [(2, "A", "x")] * 2 + [(None, None, "z")] * 3
    found = suppress_rare(spark.createDataFrame(rows, "g int, c string, o string"), ["g", "c", "o"], ["o", "c"], least=3)
    assert Counter(map(tuple, found.collect())) == {(1, "A", "x"): 3, (1, None, None): 5, (None, None, "z"): 3}


def test_repairing_twice_changes_nothing(spark, odd_dir):
    codebook = read_codebook(spark, odd_dir)
    once = written(cleaning.repair_answer_text(spark, odd_dir), new_output_dir(spark, "test"))
    twice = repair_answers(once, codebook, CODED_COLUMNS, ["country", "occupation"], ["submitted_at"])
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))
    for c in ("country", "occupation"):
        values = [r[0] for r in once.select(c).distinct().collect() if r[0] is not None]
        assert len({"".join(v.lower().split()) for v in values}) == len(values)


def test_coded_responses_stay_whole(spark, small_dir):
    assert weighting.raking_weights(spark, small_dir).count() == read_coded(spark, small_dir).count()
