"""Folders of survey exports.  All rows are made up for the tests."""

from __future__ import annotations

import os

from canvass.schema import RAW_COLUMNS
from canvass.sources.exports import read_exports

FILES = {
    "a 1.csv": 'Timestamp,Gender,Country\n8/5/2022 9:05,Male," Congo, ""DR"" "\n,NA,NA \n',
    "b.csv": '﻿Country,GENDER,Comments,Timestamp\r\nCôte d\'Ivoire,F,"x,y",1/1/2024 0:00\r\n"",None,,\r\n',
    "c.csv": "\nGender,Timestamp,Country\nFemale,1/2/2024 10:00,\n",
    "d.csv": "Gender,Gender\nfirst,second\n",
    "empty.csv": "",
    "only header.csv": "Country\n",
}


def test_each_file_is_bound_by_its_own_header(spark, tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).write_text(text, newline="")
    found = read_exports(spark, str(tmp_path))
    assert found.columns == RAW_COLUMNS
    rows = {tuple(r) for r in found.select("submitted_at", "gender", "country").collect()}
    assert rows == {
        ("8/5/2022 9:05", "Male", ' Congo, "DR" '),
        (None, None, "NA "),
        ("1/1/2024 0:00", "F", "Côte d'Ivoire"),
        (None, None, None),
        ("1/2/2024 10:00", "Female", None),
        (None, "first", None),
    }
    assert found.count() == 6


def test_large_files_with_two_headers(spark, tmp_path):
    os.makedirs(tmp_path / "in")
    for i, header in enumerate(("Gender,Country", "Country,Gender")):
        (tmp_path / "in" / f"{i}.csv").write_text(header + "\n" + "x,y\n" * 50_000)
    found = read_exports(spark, str(tmp_path / "in"))
    assert {tuple(r) for r in found.groupBy("gender", "country").count().collect()} == {("x", "y", 50_000), ("y", "x", 50_000)}
