"""From raw documents to packed training sequences.

Each stage takes all documents that the stage before kept and returns those it keeps, with the same
columns; the last returns the packed pieces.  Stages are stored as Parquet in between, so a stage can
be run again on its own.  Documents are known by ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.corpus import read_documents, stored_order, word_count
from canvass.llm.exact_dedup import deduplicate_in_batches, digest_documents
from canvass.llm.mixing import cycling_schedules, mix
from canvass.llm.near_dedup import link_texts
from canvass.llm.packing import pack
from canvass.llm.quality import score_quality
from canvass.llm.tokens import vocabulary
from canvass.plans.workspace import new_output_dir, written
from canvass.sources.tables import read_table


def _columns(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in docs.columns]


def drop_bad(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely than not of low quality or toxic.

    The classifier learns from the table ``labels``; without labels all documents stay.
    """
    scored = score_quality(docs, read_table(spark, sf_dir, "labels"), new_output_dir(spark, "pipeline/quality"), "_bad")
    return scored.filter(F.coalesce("_bad", F.lit(0.0)) < 0.5).drop("_bad")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts keep the one with the largest id; of repeated rows keep one."""
    folder = new_output_dir(spark, "pipeline/exact")
    digests = written(digest_documents(docs), f"{folder}/digests")
    dropped = deduplicate_in_batches(digests, folder).filter(~F.col("kept")).select("doc_id")
    repeated = digests.groupBy("doc_id", "digest").count().filter("count > 1").select("doc_id")
    out = written(dropped.withColumn("repeated", F.lit(False)).unionByName(repeated.withColumn("repeated", F.lit(True))).distinct(), f"{folder}/out")
    single = docs.join(out.select("doc_id"), "doc_id", "left_anti")
    gone = out.filter("not repeated").select("doc_id")
    once = docs.join(out.filter("repeated").join(gone, "doc_id", "left_anti"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.unionByName(once).select(_columns(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of texts linked by 80 percent equal five-word shingles keep one document."""
    linked = link_texts(docs, new_output_dir(spark, "pipeline/near"))
    return docs.join(linked.filter(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(_columns(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source up to its target share and sort by place in the run.

    A document that is read several times comes several times; one that the target cuts comes whole.
    """
    folder = new_output_dir(spark, "pipeline/mix")
    sizes = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), f"{folder}/sizes")
    mixed = written(mix(sizes, cycling_schedules(sizes)).select("doc_id", F.explode("positions").alias("_position")), f"{folder}/positions")
    return docs.join(mixed, "doc_id").orderBy("_position", "doc_id").select(_columns(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of at most 2048, one row per piece of a document.

    Sequences follow the order in which ``docs``, a stored table, was written: that of the mixture.
    ``position`` tells repeated readings of a document apart.
    """
    placed = docs.select("doc_id", "text", stored_order(docs).alias("position"))
    return pack(placed, vocabulary("byte_bpe_50k.json"), end_id=1, folder=new_output_dir(spark, "pipeline/pack"), position="position")


STAGES = [
    ("quality", drop_bad),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each stored before the next one starts."""
    folder = new_output_dir(spark, "pipeline/stages")
    docs = read_documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
