"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming search.

A rotation is learned so that the signs of the rotated vectors make balanced binary codes that
lose as little as possible.  Close vectors have codes that differ in few bits, so at least one
part of the code differs in a few bits at most; tables over the parts find such pairs, the whole
code sorts most others out, and the original vectors decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.components import connected_components
from canvass.plans.workspace import new_output_dir, written
from canvass.sources.tables import read_table

#: Vectors that the rotation is fitted to at most.
TRAINING_VECTORS = 10_000

#: Bits of one part of a code.  A table has 2 to this power of buckets; raise it with the number of vectors.
PART_BITS = 16


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite parts, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_rotation(sample: np.ndarray, bits: int, rounds: int = 30, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Mean and a (dimensions x bits) matrix whose signs are the codes.

    Principal axes first, then a rotation that alternately takes the nearest corner of the cube
    for every vector and the best rotation onto those corners.
    """
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    mean = unit.mean(axis=0)
    _, axes = np.linalg.eigh((unit - mean).T @ (unit - mean))
    axes = axes[:, ::-1][:, :bits]
    projected = (unit - mean) @ axes
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((axes.shape[1],) * 2))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(projected.T @ np.where(projected @ rotation >= 0, 1.0, -1.0))
        rotation = left @ right
    return mean, axes @ rotation


def encode(vectors: DataFrame, mean: np.ndarray, matrix: np.ndarray) -> DataFrame:
    """Add ``code`` to rows (id, vector): the signs of the rotated vector, packed into a long."""
    weights = (1 << np.arange(matrix.shape[1], dtype=np.uint64)).astype(np.uint64)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column(1).to_pylist(), float).reshape(batch.num_rows, -1)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            code = (((x - mean) @ matrix >= 0) * weights).sum(axis=1, dtype=np.uint64).view(np.int64)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(code)], ["id", "vector", "code"])

    return vectors.select("id", "vector").mapInArrow(codes, "id bigint, vector array<double>, code bigint")


def share_that_differs(sample: np.ndarray, mean: np.ndarray, threshold: float) -> float:
    """Share of code bits in which two vectors with a cosine of ``threshold`` differ.

    Codes are taken after the mean is subtracted.  That shortens vectors with a common direction and
    widens the angle between them; the shortest hundredth aside, none is wider than this.
    """
    lengths = np.linalg.norm(sample / np.linalg.norm(sample, axis=1, keepdims=True) - mean, axis=1)
    half = np.sqrt((1 - threshold) / 2) / max(np.quantile(lengths, 0.01), 1e-9)
    return float(2 * np.arcsin(min(half, 1.0)) / np.pi)


def flips_needed(differ: float, part_bits: int, parts: int) -> int:
    """Bits to flip on both sides so that 99 of 100 pairs meet in some part."""
    for flips in range(1, part_bits // 2 + 1):
        meet = sum(comb(part_bits, i) * differ**i * (1 - differ) ** (part_bits - i) for i in range(2 * flips + 1) if i <= part_bits)
        if 1 - (1 - meet) ** parts >= 0.99:
            return flips
    return -(-part_bits // 2)


def similar_pairs(vectors: DataFrame, threshold: float, folder: str, part_bits: int = PART_BITS) -> DataFrame:
    """Pairs (a, b), a < b, of vectors with a cosine of at least ``threshold``; rows (id, vector) of one length.

    All pairs whose codes differ in few bits in some part, and by no more bits in all than the
    angle makes likely (both limits follow from the angle after centring), are compared in double precision.  Nearly all pairs are found,
    none below the threshold.
    """
    sample = np.array([r["vector"] for r in vectors.orderBy(F.xxhash64("id")).limit(TRAINING_VECTORS).select("vector").collect()], float)
    if not len(sample):
        return vectors.select(F.col("id").alias("a"), F.col("id").alias("b"))
    bits = min(64, sample.shape[1])
    mean, matrix = fit_rotation(sample, bits)
    coded = written(encode(vectors, mean, matrix), f"{folder}/codes")
    part_bits = min(part_bits, bits)
    parts = -(-bits // part_bits)
    differ = share_that_differs(sample, mean, threshold)
    most = int(np.ceil(bits * differ + 4.5 * np.sqrt(bits * differ * (1 - differ))))
    part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    own = coded.select("id", "code", part.alias("part")).withColumn("value", F.expr(f"shiftrightunsigned(code, part * {part_bits}) & {(1 << part_bits) - 1}L"))
    # Both sides of a pair also stand in the buckets some bits away, so they meet up to twice as many bits apart.
    masks = [sum(1 << i for i in places) for n in range(flips_needed(differ, part_bits, parts) + 1) for places in combinations(range(part_bits), n)]
    flips = F.explode(F.array(*[F.lit(m).cast("bigint") for m in masks]))
    keys = own.select("id", "code", "part", "value", flips.alias("flip")).select("id", "code", "part", F.col("value").bitwiseXOR(F.col("flip")).alias("bucket"))
    x, y = keys.alias("x"), keys.alias("y")
    near = F.bit_count(F.col("x.code").bitwiseXOR(F.col("y.code"))) <= most
    met = [F.col("x.part") == F.col("y.part"), F.col("x.bucket") == F.col("y.bucket"), F.col("x.id") < F.col("y.id"), near]
    candidates = written(x.join(y, met).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct(), f"{folder}/candidates")
    left = coded.select(F.col("id").alias("a"), F.col("vector").alias("u"))
    right = coded.select(F.col("id").alias("b"), F.col("vector").alias("v"))
    return candidates.join(left, "a").join(right, "b").filter(cosine(F.col("u"), F.col("v")) >= threshold).select("a", "b")


def cosine(u: Column, v: Column) -> Column:
    """Cosine of two arrays of doubles that are not all zero."""

    def dot(p: Column, q: Column) -> Column:
        return F.aggregate(F.zip_with(p, q, lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)

    return dot(u, v) / F.sqrt(dot(u, u) * dot(v, v))


def link_vectors(vectors: DataFrame, threshold: float, folder: str, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Near-duplicate vectors: key, n_links, component_id and kept, one row per vector.

    ``n_links`` counts the other vectors with a cosine of at least ``threshold``, ``component_id``
    is the smallest key reachable by links, and the vector that has it as its key is kept.  Equal
    vectors are compared once and counted in full.  A vector that is null, all zero or holds null
    or non-finite parts links with nothing; vectors of different lengths aren't compared.
    ``folder`` is new and takes intermediate tables.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.withColumn("same", F.when(usable(F.col("vector")), F.sha2(F.to_json("vector").cast("binary"), 256)))
    rows = written(rows, f"{folder}/vectors")
    groups = rows.filter("same is not null").groupBy("same").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    groups = written(groups, f"{folder}/groups")
    firsts = rows.join(groups.select(F.col("first").alias("id"), "same"), ["id", "same"], "left_semi").select("id", "vector").distinct()
    lengths = [r[0] for r in firsts.select(F.size("vector")).distinct().collect()]  # a table of embeddings has one, rarely a few
    pairs = [similar_pairs(firsts.filter(F.size("vector") == n), threshold, f"{folder}/length-{n}") for n in sorted(lengths)]
    if not pairs:
        pairs = [rows.select(F.col("id").alias("a"), F.col("id").alias("b")).filter(F.lit(False))]
    links = pairs[0]
    for more in pairs[1:]:
        links = links.unionByName(more)
    links = written(links, f"{folder}/links")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    copies = groups.select(F.col("first").alias("b"), "copies")
    others = both.join(copies, "b").groupBy("a").agg(F.sum("copies").alias("others")).withColumnRenamed("a", "first")
    parts = connected_components(links, f"{folder}/components").withColumnRenamed("id", "first")
    answers = groups.join(others, "first", "left").join(parts, "first", "left").select(
        "same", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component_id", "first").alias("component_id")
    )
    answers = written(answers, f"{folder}/answers")
    found = rows.join(answers, "same", "left")
    component = F.coalesce("component_id", "id")
    return found.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links, component and whether it stays, for every embedding, at a cosine of 0.95."""
    return link_vectors(read_table(spark, base_dir, "embeddings"), 0.95, new_output_dir(spark, "near_duplicate_vectors"))
