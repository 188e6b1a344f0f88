"""Near-duplicate texts by b-bit MinHash.

A text's set of word shingles is sketched by the minima of many hash functions.  Bands of
whole minima bring similar texts together; of each minimum only the lowest two bits are kept
for comparing: the share of equal ones, corrected for chance, estimates the similarity of two
sets by counting bits.  A second count of bits, over parities of the whole sets, bounds how much
they have in common.  What passes both is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from canvass.llm.components import connected_components
from canvass.llm.corpus import read_documents, text_or_empty
from canvass.plans.workspace import new_output_dir, written

#: Hash functions, and how many of their minima make up one band.  Texts meet if they share two bands;
#: two sets with a similarity of 0.8 share fewer in one of a million cases, at 0.85 in one of 500 million.
MINIMA = 128
BAND = 4

#: Shingles hashed at once; bounds the memory that a long text takes.
BLOCK = 4096

#: Parity bits of a set: each says whether an odd number of its shingles fell on it.
PARITIES = 1024

_HASHES = (np.random.default_rng(11).integers(0, 1 << 32, (2, MINIMA, 1), dtype=np.uint64) | 1).astype(np.uint32)
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def shingle_set(text: str, width: int) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's shingles of ``width`` words.

    Words are runs of characters other than ASCII white space, after lower-casing A to Z.  A text with
    fewer words has one shingle, all of them; one without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if len(words) < width:
        return np.array([xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = hashes[: len(words) - width + 1].copy()
    for i in range(1, width):
        shingles = (shingles ^ (shingles >> np.uint64(29))) * _MIX[i % 3] + hashes[i : len(words) - width + 1 + i]
    return np.unique(shingles)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a non-empty set."""
    folded = ((shingles * _MIX[0]) >> np.uint64(32)).astype(np.uint32)
    low = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(folded), BLOCK):
        low = np.minimum(low, (folded[i : i + BLOCK] * _HASHES[0] + _HASHES[1]).min(axis=1))
    return low


def parities(shingles: np.ndarray) -> list[int]:
    """The parity bits of a set, packed into longs.  A shingle that only one of two sets has changes one bit."""
    odd = np.bincount((shingles & np.uint64(PARITIES - 1)).astype(np.int64), minlength=PARITIES) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def sketch(docs: DataFrame, width: int, key: str) -> DataFrame:
    """id, n_shingles, same (a digest of the whole set), bands, signature and parity of every whole text.

    ``bands`` are hashes of four minima each; ``signature`` packs the lowest two bits of all minima
    into longs, ``parity`` the set's parity bits.  An empty set has nulls.
    """
    shifts = (2 * np.arange(32)).astype(np.uint64)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, same, bands, signatures, odd = [], [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                if not len(shingles):
                    same.append(None), bands.append(None), signatures.append(None), odd.append(None)
                    continue
                low = minima(shingles)
                same.append(xxh3_128_digest(shingles.tobytes()))
                bands.append([xxh3_64_intdigest(low[i : i + BAND].tobytes(), seed=i) - (1 << 63) for i in range(0, MINIMA, BAND)])
                signatures.append(((low & 3).astype(np.uint64).reshape(-1, 32) << shifts).sum(axis=1, dtype=np.uint64).view(np.int64).tolist())
                odd.append(parities(shingles))
            longs = pa.list_(pa.int64())
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(same, pa.binary()), pa.array(bands, longs), pa.array(signatures, longs), pa.array(odd, longs)],
                ["id", "n_shingles", "same", "bands", "signature", "parity"],
            )

    texts = docs.select(F.col(key).cast("bigint").alias("id"), text_or_empty().alias("text"))
    return texts.mapInArrow(work, "id bigint, n_shingles bigint, same binary, bands array<bigint>, signature array<bigint>, parity array<bigint>")


def likely(x: str, y: str, similarity: float) -> Column:
    """Whether two sketched sets may be similar enough: by their sizes, and by the bits of signatures and parities.

    Two unequal minima share their two lowest bits in one of four cases, so of all minima a
    share of s + (1 - s) / 4 looks equal.  The margin is five standard deviations.

    Sets of a and b shingles with that similarity differ in at most (a + b) * (1 - s) / (1 + s) of them,
    so in no more parity bits either.  This bound holds always; it tells texts of up to a few thousand
    words apart that are nearly similar enough.
    """
    share = similarity + (1 - similarity) / 4
    least = int(MINIMA * share - 5 * (MINIMA * share * (1 - share)) ** 0.5)
    different = F.lit(0)
    for i in range(MINIMA // 32):
        bits = F.col(f"{x}.signature")[i].bitwiseXOR(F.col(f"{y}.signature")[i])
        different = different + F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    a, b = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    odd = F.lit(0)
    for i in range(PARITIES // 64):
        odd = odd + F.bit_count(F.col(f"{x}.parity")[i].bitwiseXOR(F.col(f"{y}.parity")[i]))
    apart = odd <= (a + b) * ((1 - similarity) / (1 + similarity)) + 1e-3
    return (F.least(a, b) >= F.greatest(a, b) * (similarity - 1e-9)) & (different <= MINIMA - least) & apart


def confirm(pairs: DataFrame, docs: DataFrame, width: int, percent: int, key: str, folder: str) -> DataFrame:
    """Those of the pairs (a, b) whose full sets have 100 * intersection >= percent * union."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py(), width).view(np.int64) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["id", "shingles"])

    pairs = written(pairs, f"{folder}/pairs")
    ids = written(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), f"{folder}/ids")
    texts = docs.select(F.col(key).cast("bigint").alias("id"), text_or_empty().alias("text")).join(ids, "id", "left_semi")
    full = written(texts.mapInArrow(sets, "id bigint, shingles array<bigint>").dropDuplicates(["id"]), f"{folder}/sets")
    both = pairs.join(full.select(F.col("id").alias("a"), F.col("shingles").alias("s")), "a").join(full.select(F.col("id").alias("b"), F.col("shingles").alias("t")), "b")
    common = F.size(F.array_intersect("s", "t"))
    return written(both.filter(100 * common >= percent * (F.size("s") + F.size("t") - common)).select("a", "b"), f"{folder}/links")


def link_texts(docs: DataFrame, folder: str, width: int = 5, percent: int = 80, key: str = "doc_id") -> DataFrame:
    """Components of near-duplicate texts: key, n_shingles, component_id and kept, one row per document.

    Two documents are linked if their sets of ``width``-word shingles share at least ``percent``
    percent of their union.  ``component_id`` is the smallest key reachable by links; the document
    that has it is kept.  Texts with equal sets count as linked and are compared as one; texts without words
    link with nothing.  Keys are whole numbers, one text each.

    Comparing all members of a bucket would take time that grows with its square.  First each
    text is compared with two of its buckets' first members, the smallest and the one it meets most
    often, which joins most of a group;
    then only members of different components are compared.  ``folder`` is new.
    """
    sketches = written(sketch(docs, width, key), f"{folder}/sketches")
    firsts = sketches.filter("same is not null").groupBy("same").agg(F.min("id").alias("first"))
    firsts = written(firsts, f"{folder}/firsts")
    texts = sketches.join(firsts.select(F.col("first").alias("id")), "id", "left_semi")
    members = texts.select("id", F.posexplode("bands").alias("place", "band"))
    heads = members.groupBy("band").agg(F.min("id").alias("head"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = written(members.join(heads, "band"), f"{folder}/shared")
    facts = written(texts.select("id", "n_shingles", "signature", "parity", F.transform("bands", lambda b: b.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")).alias("marks")), f"{folder}/facts")
    met = shared.filter("head < id").groupBy("id", "head").agg(F.count(F.lit(1)).alias("n"))
    best = met.groupBy("id").agg(F.min("head").alias("smallest"), F.max_by("head", F.struct("n", "head")).alias("closest"))
    near = best.select(F.explode(F.array_distinct(F.array("smallest", "closest"))).alias("a"), F.col("id").alias("b"))
    x = facts.select(F.col("id").alias("a"), F.struct("n_shingles", "signature", "parity").alias("x"))
    y = facts.select(F.col("id").alias("b"), F.struct("n_shingles", "signature", "parity").alias("y"))
    stars = near.join(x, "a").join(y, "b").filter(likely("x", "y", percent / 100)).select("a", "b")
    links = confirm(stars, docs, width, percent, key, f"{folder}/stars")
    parts = written(connected_components(links, f"{folder}/star-components"), f"{folder}/star-parts")
    rest = _across(shared, parts, facts, percent / 100, folder)
    links = links.unionByName(confirm(rest, docs, width, percent, key, f"{folder}/rest"))
    parts = connected_components(links, f"{folder}/components").withColumnRenamed("id", "first")
    answers = written(firsts.join(parts, "first", "left").select("same", F.coalesce("component_id", "first").alias("component_id")), f"{folder}/answers")
    component = F.coalesce("component_id", "id")
    return sketches.join(answers, "same", "left").select(F.col("id").alias(key), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept"))


def _across(shared: DataFrame, parts: DataFrame, facts: DataFrame, similarity: float, folder: str) -> DataFrame:
    """Likely pairs that share a bucket but belong to different components so far.

    Every bucket is divided by the other bands of its members: similar texts nearly always share
    several bands and still meet (see ``BAND`` for how many don't), while texts that only have one frequent
    passage in common don't.
    """
    known = shared.join(parts, "id", "left").select("band", "place", "id", F.coalesce("component_id", "id").alias("component"))
    mixed = known.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    open_members = written(known.join(mixed.select("band"), "band"), f"{folder}/open")
    own = F.array_sort(F.collect_list(F.struct("place", "band")))  # one for each band at most
    texts = open_members.groupBy("id").agg(F.min("component").alias("component"), own.alias("own")).join(facts, "id")
    twos = F.transform("own", lambda a, i: F.transform(F.slice("own", i + 2, F.size("own")), lambda b: F.struct(a["band"].alias("band"), b["band"].alias("second"), b["place"].alias("last"))))
    members = texts.withColumn("two", F.explode(F.flatten(twos))).select("two.*", "component", *facts.columns)
    x, y = members.alias("x"), members.alias("y")
    met = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("band", "second")]
    other = (F.col("x.id") < F.col("y.id")) & (F.col("x.component") != F.col("y.component"))
    # A pair may share many buckets.  It counts in the first two.
    common = F.filter(F.slice(F.zip_with("x.marks", "y.marks", lambda a, b: a == b), F.lit(1), F.col("x.last") + 1), lambda c: c)
    once = F.when(likely("x", "y", similarity), F.size(common) == 2).otherwise(False)
    return x.join(y, [*met, other, once]).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))


def near_duplicate_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Component and whether it stays, for every document, by four-word shingles at 80 percent."""
    return link_texts(read_documents(spark, base_dir).select("doc_id", "text"), new_output_dir(spark, "near_duplicate_texts"), width=4)
