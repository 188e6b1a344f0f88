"""Exact deduplication against a lasting index of text digests.

The index is a table of the session's catalogue, bucketed and sorted by digest.  A new batch of
documents meets it in a sort-merge anti-join that reads the index bucket by bucket, without
shuffling it, and what is new is appended to the same buckets.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.corpus import ascii_lower, read_documents, text_or_empty
from canvass.plans.workspace import new_output_dir, written


def create_index(spark: SparkSession, table: str, location: str, buckets: int | None = None) -> None:
    """An empty digest index at ``location``, a new shared folder.

    Buckets can't change later; by default there are as many as the session's shuffle partitions.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(
        f"create table {table} (digest string, keep_id bigint) using parquet "
        f"clustered by (digest) sorted by (digest) into {buckets} buckets location '{location}'"
    )


def digest_documents(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """key and ``digest`` of every whole text: SHA-256 in lower-case hex.

    Texts count as equal when they are after lower-casing A to Z only; null counts as empty.
    """
    return docs.select(F.col(key), F.sha2(ascii_lower(text_or_empty()).cast("binary"), 256).alias("digest"))


def deduplicate(digests: DataFrame, index: str, folder: str, key: str = "doc_id") -> DataFrame:
    """Decide which of a batch of documents stay, and add their digests to ``index``.

    Of equal texts within the batch the one with the largest key stays; none stays if an earlier
    batch brought the text.  Returns one row per document: key, digest, keep_id (the document
    that stays for this text), group_size (equal texts in this batch) and kept.  Running the
    same batch again adds nothing and gives the same rows.  Rows that repeat a key with the same
    text are both marked as kept.  ``folder`` is new and takes intermediate tables.
    """
    return _decided(digests, _answers(digests, index, folder, key), key)


def _answers(digests: DataFrame, index: str, folder: str, key: str) -> DataFrame:
    """Add a batch to ``index``; digest, keep_id and group_size of each of its texts."""
    spark = digests.sparkSession
    groups = written(digests.groupBy("digest").agg(F.max(key).alias("newest"), F.count(F.lit(1)).alias("group_size")), f"{folder}/groups")
    known = spark.table(index)
    new = groups.join(known.hint("merge"), "digest", "left_anti").select("digest", F.col("newest").cast("bigint").alias("keep_id"))
    buckets = int(spark.sql(f"describe formatted {index}").filter("col_name = 'Num Buckets'").first()["data_type"])
    new.repartition(buckets, "digest").write.format("parquet").bucketBy(buckets, "digest").sortBy("digest").mode("append").saveAsTable(index)
    return written(groups.join(spark.table(index), "digest").select("digest", "keep_id", "group_size"), f"{folder}/answers")


def _decided(digests: DataFrame, answers: DataFrame, key: str) -> DataFrame:
    # One row per text.  Both sides are plain tables, so a text with a large share of all rows is split over many tasks.
    return digests.join(answers, "digest").select(key, "digest", "keep_id", "group_size", (F.col(key) == F.col("keep_id")).alias("kept"))


def deduplicate_in_batches(digests: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """Decide which documents of a whole collection stay, with a new index.

    The upper half of the keys goes first, so of equal texts the one with the largest key stays;
    the lower half then meets the index.  Columns are those of ``deduplicate``, but group_size
    counts the equal texts of both batches.  ``folder`` is new and takes the index.
    """
    index = f"text_digests_{uuid.uuid4().hex}"
    create_index(digests.sparkSession, index, f"{folder}/index")
    middle = digests.agg(F.percentile_approx(key, 0.5)).first()[0]
    upper = F.coalesce(F.col(key) > F.lit(middle), F.lit(False))
    first, second = [_answers(digests.filter(part), index, f"{folder}/{name}", key) for name, part in (("upper", upper), ("lower", ~upper))]
    texts = first.unionByName(second).groupBy("digest").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    return _decided(digests, written(texts, f"{folder}/texts"), key)


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the equal one that stays, how many are equal, and the digest of its text."""
    folder = new_output_dir(spark, "exact_duplicates")
    digests = written(digest_documents(read_documents(spark, base_dir)), f"{folder}/digests")
    return deduplicate_in_batches(digests, folder).select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
