"""Sharding into ranges of equal size by histogram sort.

Rows have a 62-bit sort key.  To place the borders between ranges, the exact bytes and rows in
each cell of a regular grid over the keys are counted; every cell that holds a border is then
divided into a finer grid and counted again, until each border is as near to its goal as asked
for.  Only then do the rows move, once, straight to their range.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.llm.corpus import read_documents, text_or_empty
from canvass.plans.workspace import new_output_dir, written

KEY_BITS = 62

#: Each round of counting divides a cell into 2 to this power of smaller ones.
STEP_BITS = 10

#: Bytes that one task sorts at most, as far as whole rows allow.
RANGE_BYTES = 256 << 20


def grouping_key(group: Column, *rest: Column) -> Column:
    """A sort key that spreads groups evenly and keeps each together: 31 bits of its hash, then 31 of the row's."""
    low = F.lit(2**31)
    return F.pmod(F.xxhash64(group), low) * low + F.pmod(F.xxhash64(F.lit(1), *rest), low)


def find_borders(keys: DataFrame, ranges: int, tolerance: float = 0.0005) -> list[tuple[int, int, int]]:
    """Borders of ``ranges`` ranges of about equal bytes over rows (sort_key, size).

    Returns (border, bytes below, rows below) for each border between two ranges, in order; a
    row belongs above a border if its key is at least that.  Borders are within ``tolerance`` of
    a range's bytes of their goals, or at the nearest place between two keys.  Each round
    brings to the driver at most a thousand cells for each border.
    """
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    goals = [total * i / ranges for i in range(1, ranges)]
    near = tolerance * total / ranges
    done: dict[int, tuple[int, int, int]] = {}
    open_cells: dict[int, tuple[int, int, list[int]]] = {0: (0, 0, list(range(ranges - 1)))}  # cell: bytes and rows below it, its borders
    bits = KEY_BITS
    while open_cells and bits > 0:
        step = min(STEP_BITS, bits)
        parent = F.shiftright("sort_key", bits)
        inside = keys if bits == KEY_BITS else keys.filter(parent.isin(list(open_cells)))
        bits -= step
        counted = inside.groupBy(F.shiftright("sort_key", bits).alias("cell")).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"))
        cells: dict[int, list[tuple[int, int, int]]] = {}
        for cell, size, rows in sorted(map(tuple, counted.collect())):
            cells.setdefault(cell >> step, []).append((cell, size, rows))
        following: dict[int, tuple[int, int, list[int]]] = {}
        for above, (size_below, rows_below, borders) in open_cells.items():
            waiting = list(borders)
            for cell, size, rows in cells.get(above, []):
                while waiting and goals[waiting[0]] <= size_below + size:
                    border = waiting.pop(0)
                    under, over = goals[border] - size_below, size_below + size - goals[border]
                    if bits and min(under, over) > near:
                        following.setdefault(cell, (size_below, rows_below, []))[2].append(border)
                    elif under <= over:
                        done[border] = (cell << bits, size_below, rows_below)
                    else:
                        done[border] = ((cell + 1) << bits, size_below + size, rows_below + rows)
                size_below, rows_below = size_below + size, rows_below + rows
            for border in waiting:  # nothing lies above
                done[border] = ((above + 1) << (bits + step), size_below, rows_below)
        open_cells = following
    return [done[i] for i in range(ranges - 1)]


def shard_by_bytes(docs: DataFrame, shards: int, keys: DataFrame | None = None, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Put rows (sort_key, size, further columns) into ``shards`` shards of about equal bytes.

    Adds ``shard`` (from 0) and ``slot``, the row's place in its shard by sort key, without
    gaps.  A shard of more than ``range_bytes`` is sorted as several ranges, so that no task
    grows with the input.  ``keys`` may give the same rows' sort_key and size more cheaply, for
    counting.  Rows with equal sort keys stay together.  An empty table gives no rows.
    """
    keys = docs.select("sort_key", "size") if keys is None else keys
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    fine = max(1, math.ceil(total / shards / range_bytes))
    borders = [(0, 0, 0), *find_borders(keys, shards * fine)]
    spark = docs.sparkSession
    starts = [rows for _, _, rows in borders]
    table = [(i, low, high, i // fine, starts[i] - starts[i // fine * fine]) for i, (low, high) in enumerate(zip([b[0] for b in borders], [*(b[0] for b in borders[1:]), 1 << KEY_BITS], strict=True)) if low < high]
    # One row for each range, found through the ranges that touch a cell of a coarse grid over the keys.
    coarse = KEY_BITS - math.ceil(math.log2(len(table) + 1)) - 2
    ranges = spark.createDataFrame(table, "range int, low bigint, high bigint, shard int, rows_before bigint")
    ranges = ranges.withColumn("_cell", F.explode(F.sequence(F.shiftright("low", coarse), F.shiftright(F.col("high") - 1, coarse))))
    found = [F.shiftright(docs["sort_key"], coarse) == F.col("_cell"), docs["sort_key"] >= F.col("low"), docs["sort_key"] < F.col("high")]
    placed = docs.join(F.broadcast(ranges), found)
    order = Window.partitionBy("range").orderBy("sort_key", *[c for c in docs.columns if c not in ("sort_key", "text")])
    slot = F.col("rows_before") + F.row_number().over(order) - 1
    return placed.withColumn("slot", slot).select(*[docs[c] for c in docs.columns], "shard", "slot")


def byte_shards(spark: SparkSession, base_dir: str, shards: int = 24) -> DataFrame:
    """All documents in 24 shards of about equal bytes; equal texts lie next to each other."""
    text = text_or_empty()
    docs = read_documents(spark, base_dir).select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), grouping_key(text, F.col("doc_id")).alias("sort_key")
    )
    sizes = written(docs, new_output_dir(spark, "byte_shards"))
    placed = shard_by_bytes(sizes, shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
