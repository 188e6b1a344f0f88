"""Packing documents into training sequences of a fixed length.

Documents are cut into pieces of at most one window.  The pieces are divided, in the order in
which training reads them, into blocks that one task can hold.  Which pieces of a block share a window is decided
on the histogram of their lengths: all combinations of up to three lengths that fill a
window are enumerated, and non-negative least squares finds how often to use each, so that
together they use up the histogram.  The counts are rounded down; the pieces left over are laid
end to end and cut at the windows' borders.  Windows are numbered in reading order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.llm.corpus import read_documents, text_or_empty
from canvass.llm.tokens import UINT32, batches_by_size, vocabulary, word_encoder
from canvass.plans.workspace import new_output_dir, written

#: About how many pieces are packed together, by one task.
BLOCK_PIECES = 1 << 16

#: Lengths within this many tokens of each other count as one; a piece wastes less than this.
STEP = 8


@lru_cache(maxsize=2)
def combinations(classes: int) -> np.ndarray:
    """All ways to add one to three numbers from 1 to ``classes`` up to ``classes``: rows of three, 0 for none, largest first."""
    found = [(classes - b - c, b, c) for b in range(classes // 2 + 1) for c in range(b + 1) if classes - b - c >= b]
    return np.array(found)


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that brings a @ x closest to b, by the active-set method of Lawson and Hanson."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(4 * a.shape[0]):
        slope = np.where(used, -np.inf, (b - a[:, used] @ x[used]) @ a)
        if slope.max(initial=0) <= 1e-6 * max(1.0, b.max()):
            break
        used[slope.argmax()] = True
        while True:
            s = np.zeros_like(x)
            mine = a[:, used]
            ridge = 1e-9 * np.eye(mine.shape[1])  # combinations may depend on each other
            s[used] = np.linalg.solve(mine.T @ mine + ridge, mine.T @ b)
            low = used & (s <= 0)
            if not low.any():
                break
            x += (x[low] / np.maximum(x[low] - s[low], 1e-300)).min() * (s - x)
            used &= (x > 1e-9) & ~(low & (x <= 1e-9))
            x[~used] = 0
        x = s
    return x


def plan_windows(histogram: dict[int, int], classes: int) -> list[tuple[int, int, int, int, int]]:
    """Assign the pieces of each length class to places in windows.

    ``histogram`` counts the pieces of each class from 1 to ``classes``; all of its pieces are at
    most that many steps long.  Returns rows (length class, first piece, pieces, first window,
    place): the class's pieces from that one on stand at that place of successive windows.
    """
    counts = np.zeros(classes + 1)
    for length, n in histogram.items():
        counts[length] = n
    ways = combinations(classes)
    ways = ways[((counts[ways] > 0) | (ways == 0)).all(axis=1)]
    uses = np.zeros((classes + 1, len(ways)))
    for place in ways.T:
        np.add.at(uses, (place, np.arange(len(ways))), 1.0)
    repeats = np.floor(non_negative_least_squares(uses[1:], counts[1:]) + 1e-6).astype(int)
    rows, taken, windows = [], np.zeros(classes + 1, int), 0
    for i in np.argsort(-repeats, kind="stable"):
        need = uses[1:, i]
        n = int(min([repeats[i], *((counts[1:] - taken[1:])[need > 0] // need[need > 0])]))
        if n <= 0:
            continue
        for place, length in enumerate(ways[i]):
            if length:
                rows.append((int(length), int(taken[length]), n, windows, place))
                taken[length] += n
        windows += n
    return rows


def place_pieces(lengths: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """Places in windows for the pieces of one block, given their lengths in reading order.

    Returns arrays with one entry for each part of a piece: ``piece`` (its index), ``window``, ``offset`` (in the window),
    ``skip`` (tokens of the piece before this part) and ``part`` (tokens in it).  Only a piece that a
    window's border cuts has two parts.  Each use of a combination is spread evenly over the
    block, so that pieces meet others from about the same time, and windows are numbered by their pieces' mean index.
    """
    classes = -(-window // STEP)
    kinds = -(-lengths // STEP)
    counts = np.bincount(kinds, minlength=classes + 1)
    plan = plan_windows({k: int(n) for k, n in enumerate(counts) if n}, classes)
    filled = max([first + n for _, _, n, first, _ in plan], default=0)
    left = counts.copy()
    for kind, _, n, _, _ in plan:
        left[kind] -= n
    # One slot for each piece: its kind, when in the block it is due, its window (-1: none) and its place there.
    uses = [(kind, n, first, place) for kind, _, n, first, place in plan] + [(k, int(n), -1, 0) for k, n in enumerate(left) if n]
    kind = np.concatenate([np.full(n, k) for k, n, _, _ in uses])
    due = np.concatenate([(np.arange(n) + 0.5) / n for _, n, _, _ in uses])
    home = np.concatenate([np.arange(n) + first if first >= 0 else np.full(n, -1) for _, n, first, _ in uses])
    place = np.concatenate([np.full(n, p) for _, n, _, p in uses])
    piece = np.empty(len(lengths), np.int64)
    piece[np.lexsort((due, kind))] = np.argsort(kinds, kind="stable")

    planned = home >= 0
    held = np.zeros((filled, 3), np.int64)
    held[home[planned], place[planned]] = lengths[piece[planned]]
    offset = (np.cumsum(held, axis=1) - held)[home[planned], place[planned]]

    rest = np.sort(piece[~planned])
    end = np.cumsum(lengths[rest])
    start = end - lengths[rest]
    border = np.minimum(end, (start // window + 1) * window)
    over = border < end
    begin, stop = np.concatenate([start, border[over]]), np.concatenate([border, end[over]])

    pieces = np.concatenate([piece[planned], rest, rest[over]])
    windows = np.concatenate([home[planned], filled + begin // window])
    mean = np.bincount(windows, pieces) / np.bincount(windows)
    number = np.empty(len(mean), np.int64)
    number[np.argsort(mean, kind="stable")] = np.arange(len(mean))
    return {
        "piece": pieces,
        "window": number[windows],
        "offset": np.concatenate([offset, begin % window]),
        "skip": np.concatenate([np.zeros(len(offset), np.int64), begin - np.concatenate([start, start[over]])]),
        "part": np.concatenate([lengths[piece[planned]], stop - begin]),
    }


def token_pieces(docs: DataFrame, vocabulary_json: bytes, end_id: int, window: int) -> DataFrame:
    """Encode every whole text of (key, position, text), append ``end_id`` and cut the ids into windows and a rest.

    Returns key, position, first (ids of the document before the piece), size, doc_tokens and the ids as little-endian unsigned
    32-bit integers.  An empty text has one piece, the end id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        end, width = np.array([end_id], UINT32).tobytes(), UINT32.itemsize
        for group in batches_by_size(rows, lambda row: len(row[2])):
            out: list[tuple] = []
            for (k, position, _), found in zip(group, word_encoder(vocabulary_json).encode([text for _, _, text in group]), strict=True):
                ids = found + end
                n = len(ids) // width
                out += [(k, position, i, min(window, n - i), n, ids[i * width : (i + window) * width]) for i in range(0, n, window)]
            kinds = [pa.int64()] * 5 + [pa.binary()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)], ["key", "position", "first", "size", "doc_tokens", "ids"])

    return docs.mapInArrow(cut, "key bigint, position bigint, first bigint, size bigint, doc_tokens bigint, ids binary")


def place_blocks(pieces: DataFrame, window: int, folder: str) -> DataFrame:
    """Give every piece (position, first, size) its place: position, first, sequence_id, offset, skip, part."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [np.concatenate(c) for c in zip(*([c.to_numpy() for c in batch.columns] for batch in batches if batch.num_rows), strict=True)]
        if not columns:
            return
        position, first, size = (c[np.lexsort((columns[1], columns[0]))] for c in columns)
        placed = place_pieces(size, window)
        piece = placed.pop("piece")
        block = np.full(len(piece), TaskContext.get().partitionId(), np.int64)
        yield pa.record_batch({"block": block, "position": position[piece], "first": first[piece], **placed})

    blocks = -(-pieces.count() // BLOCK_PIECES)
    dealt = pieces.select("position", "first", "size").repartitionByRange(max(1, blocks), "position", "first")
    placed = written(dealt.mapInArrow(place, "block bigint, position bigint, first bigint, window bigint, offset bigint, skip bigint, part bigint"), f"{folder}/placed")
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # one row per block
    bases = placed.groupBy("block").agg((F.max("window") + 1).alias("windows")).select("block", F.coalesce(F.sum("windows").over(before), F.lit(0)).alias("base"))
    return placed.join(bases, "block").select("position", "first", (F.col("base") + F.col("window")).alias("sequence_id"), "offset", "skip", "part")


def pack(docs: DataFrame, vocabulary_json: bytes, end_id: int, folder: str, window: int = 2048, key: str = "doc_id", position: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    Returns one row per piece: doc_id, position, start (ids of its document before it), length, doc_tokens
    (with the end id), sequence_id, offset (in its sequence, without gaps), ids_crc32 and ids
    (little-endian unsigned 32-bit integers).  Every id lies in exactly one piece.

    ``position`` names a column of different whole numbers by which training reads the rows; sequences are numbered
    in that order, exactly from block to block and nearly so inside one.  Without it, rows
    are numbered as they come.  A document that stands in several rows is packed as often, each time with
    its row's position.  A null text counts as empty; no rows give no pieces.  ``folder`` is new and takes the encoded pieces.
    """
    place = F.col(f"`{position}`").cast("bigint") if position else F.monotonically_increasing_id()
    texts = docs.select(F.col(f"`{key}`").cast("bigint").alias("key"), place.alias("position"), text_or_empty().alias("text"))
    encoded = token_pieces(texts, vocabulary_json, end_id, window)
    encoded.withColumn("crc", F.crc32("ids")).write.option("compression", "zstd").parquet(f"{folder}/pieces")
    pieces = docs.sparkSession.read.parquet(f"{folder}/pieces")
    places = written(place_blocks(pieces, window, folder), f"{folder}/places")
    facts = ["key", "position", "first", "size", "doc_tokens"]
    # Two joins, so that a caller who wants no ids reads those for cut pieces only.  These are few and stored
    # first: Spark then knows their size, and broadcasts them instead of moving all ids where that is small.
    whole = places.join(pieces, ["position", "first"]).filter("part = size").select(*facts, "sequence_id", "offset", "skip", "part", "crc", "ids")
    part = F.substring("ids", (4 * F.col("skip") + 1).cast("int"), (4 * F.col("part")).cast("int"))
    cut_places = places.join(places.filter("skip > 0").select("position", "first"), ["position", "first"], "left_semi")
    cut_places = written(cut_places, f"{folder}/cut")
    cut = cut_places.join(pieces, ["position", "first"]).select(*facts, "sequence_id", "offset", "skip", "part", F.crc32(part).alias("crc"), part.alias("ids"))
    return whole.unionByName(cut).select(
        F.col("key").alias("doc_id"),
        "position",
        (F.col("first") + F.col("skip")).alias("start"),
        F.col("part").alias("length"),
        "doc_tokens",
        "sequence_id",
        "offset",
        F.col("crc").alias("ids_crc32"),
        "ids",
    )


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens, with a checksum of its ids."""
    packed = pack(read_documents(spark, base_dir), vocabulary("byte_bpe_50k.json", tokenizer_dir), end_id=1, folder=new_output_dir(spark, "packed_sequences"))
    return packed.drop("ids")
