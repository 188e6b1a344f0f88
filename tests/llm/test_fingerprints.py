"""Document fingerprints against exact shares of common shingles.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from canvass.llm.fingerprints import as_text, fingerprint, fingerprints, likeness
from canvass.llm.near_dedup import shingle_set


def pairs() -> list[tuple]:
    pick = random.Random(3)
    rows = []
    for size in (6, 30, 200, 3000):
        for share in (0.0, 0.3, 0.7, 0.95, 1.0):
            words = [f"w{pick.randrange(10**6)}" for _ in range(size)]
            kept = round(size * share)
            rows.append((" ".join(words), " ".join([*words[:kept], *(f"v{pick.randrange(10**6)}" for _ in range(size - kept))])))
    return rows


def test_likeness_estimates_the_common_share(spark):
    rows = pairs()
    df = fingerprints(spark.createDataFrame([(i, "en", *r) for i, r in enumerate(rows)], "n int, lang string, a string, b string").repartition(3), ["a", "b"])
    found = {r["n"]: r["s"] for r in df.select("n", likeness(F.col("a"), F.col("b")).alias("s")).collect()}
    for i, (a, b) in enumerate(rows):
        x, y = shingle_set(a, 5), shingle_set(b, 5)
        exact = len(np.intersect1d(x, y)) / len(np.union1d(x, y))
        assert found[i] == pytest.approx(exact, abs=0.15), (a[:60], exact)
        assert exact < 1 or found[i] == 1


def test_odd_texts(spark):
    texts = [None, "", " \n", "one", "One", "two", "ein ß", "x " * 300_000, "x x x x x"]
    rows = spark.createDataFrame([(t, None, "clash") for t in texts], "text string, fingerprint string, likeness string")
    out = fingerprints(rows).select("text", as_text(F.col("text")).alias("hex"), "likeness").collect()
    assert [len(r["hex"]) for r in out] == [0, 0, 0, *[256] * 6]
    assert out[3]["hex"] == out[4]["hex"] != out[5]["hex"]
    assert out[7]["hex"] == out[8]["hex"]  # one shingle, many times
    assert {r["likeness"] for r in out} == {"clash"}
    both = spark.createDataFrame([([], []), ([], fingerprint("one", 5)), (fingerprint("one", 5), fingerprint("two", 5))], "a array<bigint>, b array<bigint>")
    assert [r[0] for r in both.select(likeness(F.col("a"), F.col("b"))).collect()] == pytest.approx([1, 0, 0], abs=0.1)


def test_no_rows(spark):
    assert fingerprints(spark.createDataFrame([], "text string")).collect() == []
