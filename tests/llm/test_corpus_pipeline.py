"""Each stage of the corpus pipeline on small tables.  All texts are made up for the tests."""

from __future__ import annotations

import pytest

from corpus_pipeline import STAGES, run

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, label int, size string, component_id int"


def text(i: int) -> str:
    return " ".join(f"w{(i * 31 + j * j * 7) % 997}x{i}" for j in range(60))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good pages, shouting ones, copies of page 1 and near copies of page 2, and odd rows; columns named like those of the stages."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text(i).upper() + "!!!" if i % 3 == 0 else text(i), "en", f"s{i % 4}") for i in range(240)]
    rows += [(301, text(1), "en", "s1"), (302, text(2) + " end", None, None), (303, None, None, None), (304, "", "en", "s0"), (304, "", "en", "s0")]
    spark.createDataFrame([(*r, 1, 2, "3", 4) for r in rows], SCHEMA).repartition(4).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(0, 240, 2)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def ids(df) -> list[int]:
    return [r["doc_id"] for r in df.select("doc_id").collect()]


def test_each_stage_does_its_work(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    stages = dict(STAGES)
    kept = {}
    for name in ("quality", "exact copies", "near copies", "mixture"):
        result = stages[name](spark, docs, corpus)
        assert result.schema == docs.schema, name
        kept[name] = ids(result)
    shouting = {i for i in range(240) if i % 3 == 0}
    assert len(shouting & set(kept["quality"])) <= 4 and len(set(range(240)) - shouting - set(kept["quality"])) <= 4
    assert sorted(kept["exact copies"]) == sorted({*ids(docs)} - {1, 303})  # the largest id of each text stays, once
    assert 2 in kept["near copies"] and 302 not in kept["near copies"]
    assert set(kept["mixture"]) <= {*ids(docs)}
    packed = stages["packing"](spark, docs, corpus)
    assert packed.select("position").distinct().count() == docs.count()
    assert set(ids(packed)) == set(ids(docs)) and packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 2048").count() == 0


def test_packing_keeps_the_order_of_the_mixture(spark, tmp_path):
    docs = spark.range(3000).selectExpr("id * 7 % 3000 as doc_id", "repeat('some words ', cast(id * 7 % 3000 % 400 as int)) as text")
    docs.orderBy("doc_id").write.parquet(f"{tmp_path}/mixed")
    packed = dict(STAGES)["packing"](spark, spark.read.parquet(f"{tmp_path}/mixed"), "").toPandas()
    assert packed.groupby("position")["doc_id"].first().tolist() == list(range(3000))
    assert packed[["position", "sequence_id"]].corr(method="spearman").iloc[0, 1] > 0.95


def test_no_documents(spark, corpus, tmp_path):
    spark.read.parquet(f"{corpus}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{corpus}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    assert run(spark, str(tmp_path)).collect() == []
