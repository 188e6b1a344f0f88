"""Document fingerprints by one-permutation MinHash.

A text's word shingles are hashed once and dealt into bins by their first bits; each bin keeps its smallest
hash.  An empty bin takes the hash of a full one, in an order that is fixed for each bin, so two texts
fill it alike wherever they are alike (optimal densification).  Of every bin only four low-order bits are stored.  The share of
equal bins, corrected for those that are equal by chance, estimates how much of their shingles two texts have in common.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canvass.llm.corpus import text_or_empty
from canvass.llm.near_dedup import shingle_set

#: Bins of a fingerprint, and the bits it stores of each; together 1024 bits, or 16 longs.
BINS, BITS = 256, 4
IN_LONG = 64 // BITS

_pick = np.random.default_rng(23)
#: Where each bin, if empty, looks for a hash: for each bin the turn of every other one.
TURNS = _pick.permuted(np.tile(np.arange(BINS, dtype=np.uint16), (BINS, 1)), axis=1)
#: Makes the stored bits of a hash differ from bin to bin, as one hash may fill many.
SALTS = _pick.integers(0, 1 << 63, BINS, dtype=np.uint64)

_EDGES = (np.arange(BINS, dtype=np.uint64) << np.uint64(64 - 8), np.uint64(0xD6E8FEB86659FD93), (BITS * np.arange(IN_LONG)).astype(np.uint64))


def fingerprint(text: str, width: int) -> list[int]:
    """16 longs for the shingles of ``width`` words in a text; none for a text without words."""
    shingles = shingle_set(text, width)
    if not len(shingles):
        return []
    edges, mix, shifts = _EDGES
    first = np.searchsorted(shingles, edges)
    full = np.diff(first, append=len(shingles)) > 0
    own = np.flatnonzero(full)
    source = np.arange(BINS)
    source[~full] = own[TURNS[~full][:, own].argmin(axis=1)]
    low = ((shingles[first[source]] ^ SALTS) * mix) >> np.uint64(64 - BITS)
    return (low.reshape(-1, IN_LONG) << shifts).sum(axis=1, dtype=np.uint64).view(np.int64).tolist()


def fingerprints(df: DataFrame, texts: Sequence[str] = ("text",), width: int = 5) -> DataFrame:
    """``df`` with each of the text columns replaced by its fingerprint, an array of 16 longs.

    Shingles have ``width`` words, in lower case (A to Z only); a text with fewer words is one shingle.  A text without
    words, or null, has an empty array.  Equal texts have equal fingerprints.  Rows and other columns stay as they are.
    """
    places = [df.columns.index(c) for c in texts]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(batch.columns)
            for i in places:
                columns[i] = pa.array([fingerprint(text.as_py(), width) for text in columns[i]], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    longs = T.ArrayType(T.LongType())
    schema = T.StructType([T.StructField(f.name, longs if f.name in texts else f.dataType) for f in df.schema.fields])
    return df.withColumns({c: text_or_empty(F.col(f"`{c}`")) for c in texts}).mapInArrow(work, schema)


def likeness(x: Column, y: Column) -> Column:
    """Estimated share, from 0 to 1, of two texts' shingles that both have, from their fingerprints.

    Two texts without words are alike; one without words is like no other.
    """

    def unequal_bins(d: Column) -> Column:
        for shift in (2, 1):  # gathers the four bits of each bin in the lowest one
            d = d.bitwiseOR(F.shiftrightunsigned(d, shift))
        return F.bit_count(d.bitwiseAND(F.lit(0x1111111111111111)))

    unequal = F.aggregate(F.zip_with(x, y, lambda a, b: a.bitwiseXOR(b)), F.lit(0), lambda n, d: n + unequal_bins(d))
    chance = 1 / (1 << BITS)
    share = F.greatest((1 - unequal / BINS - chance) / (1 - chance), F.lit(0.0))
    return F.when((F.size(x) > 0) & (F.size(y) > 0), share).otherwise((F.size(x) == F.size(y)).cast("double"))


def as_text(found: Column) -> Column:
    """A fingerprint as hexadecimal digits."""
    return F.concat_ws("", F.transform(found, lambda x: F.lpad(F.hex(x), 16, "0")))
