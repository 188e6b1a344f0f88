"""Collocations against plain counting.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from canvass.llm import phrases
from canvass.llm.phrases import Words, collocations
from canvass.plans.workspace import new_output_dir

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain_collocations(rows: list[tuple], longest: int, least: int, covered: int, top: int) -> list[tuple]:
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", "".join(c.lower() if c.isascii() else c for c in text or "")):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        kept = {p for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i : i + k] for p in kept for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * f[p] >= covered * f[p[i : i + k]]}
        rows = []
        for p in kept - inner:
            score, k = min((1_000_000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, sizes[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def made_up_rows() -> list[tuple]:
    pick = random.Random(5)
    words = ["new", "New", "york", "city", "of", "the", "a", "é", "É", " x", "\x1c", "b c"]
    glue = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", ""]
    rows = [(pick.choice(["en", "fr", None, "und", ""]), "".join(pick.choice(words) + pick.choice(glue) for _ in range(pick.randrange(40)))) for _ in range(400)]
    return [*rows, *rows[:50], (None, None), ("en", ""), ("en", " .\t. "), ("de", "long word " * 50_000)]


@pytest.mark.parametrize("longest,covered,top", [(2, 50, 2000), (3, 50, 2000), (4, 30, 7)])
def test_collocations_equal_plain_counting(spark, longest, covered, top):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string").repartition(5)
    found = collocations(docs, new_output_dir(spark, "test"), longest, 10, covered, top)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, longest, 10, covered, top)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations(docs, new_output_dir(spark, "test")).collect() == []


def test_phrases_with_one_fingerprint_are_told_apart(monkeypatch):
    whole = phrases.range_hashes
    monkeypatch.setattr(phrases, "range_hashes", lambda *args: whole(*args) & np.uint64(3))
    text = b"to be or not to be that is to be or to see and not to be"
    batch = Words([("en", text)])
    same = batch.same_words()
    words = text.split()
    for size in (1, 2, 3):
        found = Counter()
        for first, n in zip(*batch.counted(size, [], same), strict=True):
            found[batch.cut(first, size)] += int(n)
        assert found == Counter(b" ".join(words[i : i + size]) for i in range(len(words) - size + 1))
