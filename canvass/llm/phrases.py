"""Collocations: phrases whose words stand together far more often than apart.

Phrases are counted by Rabin-Karp fingerprints.  Prefix polynomials over a batch of texts give the
fingerprint of every phrase in a few array operations; tasks count them, and Spark adds the counts up.
A phrase is counted only where the phrases that it starts and ends with are frequent themselves, so the
many that occur once or twice are hardly ever shuffled.  At last the texts are read again:
for each frequent fingerprint a task points to its first occurrence and cuts the phrase's text from there, and the
other occurrences are compared with that text.  The final counts are made by text, so phrases that share a fingerprint are
told apart, and only frequent phrases are ever written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from canvass.llm.corpus import read_documents, text_or_empty
from canvass.llm.tokens import batches_by_size
from canvass.plans.workspace import new_output_dir, written

#: Bytes of text that a task hashes at once; a longer text is hashed alone.
BATCH_BYTES = 1 << 21

#: Batches whose fingerprints are sent together.
SENT_TOGETHER = 8

#: Frequent fingerprints are marked in a table of 2 to this power of bits (8 MB).  Its size never grows; the fuller
#: it gets, the more rare phrases are counted in vain.
MARK_BITS = 26

#: A word, for counting all of them.
WORD = r"[^\x20\x09.,;:!?\x0A-\x0D]+"

#: What a byte is: part of a word (0), a blank between words (1), or the end of a piece of text (2).
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = 1
KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2 to the power of 64."""
    ones = np.ones(1, np.uint64)
    return tuple(np.concatenate([ones, np.cumprod(np.full(size, x, np.uint64))]) for x in (BASE, INVERSE))


def range_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The Rabin-Karp fingerprint of values[start:stop] for each start and stop, from one prefix polynomial."""
    powers, inverses = _powers(max(2 * BATCH_BYTES, 1 << len(values).bit_length()))
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * inverses[: len(values)], out=prefix[1:])
    hashes = (prefix[stops] - prefix[starts]) * powers[stops]
    # The low bits of such a sum depend on the values' low bits alone.
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


class Words:
    """The words of a batch of texts, each text with its language, and the fingerprints of their phrases."""

    def __init__(self, rows: list[tuple[str, bytes]]):
        self.languages = [language for language, _ in rows]
        self.buffer = b"\n".join(text for _, text in rows).lower()  # bytes: A to Z only
        self.data = data = np.frombuffer(self.buffer, np.uint8)
        kind = KIND[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = kind == 0
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.stops = edges[::2], edges[1::2]
        self.piece = np.cumsum(kind == 2, dtype=np.int32)[self.starts]
        first = np.cumsum([0, *(len(text) + 1 for _, text in rows[:-1])])
        self.text = np.searchsorted(first, self.starts, side="right") - 1
        own = np.array([xxh3_64_intdigest(language) for language in self.languages], np.uint64)
        self.hashes = range_hashes(data.astype(np.uint64) + np.uint64(1), self.starts, self.stops) + own[self.text]

    def phrases(self, words: int, marks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of each phrase of so many words, as far as ``marks`` says that it may be frequent.

        ``marks`` has a table for phrases of one word, of two words, and so on.
        """
        if words == 1:
            at, found = np.arange(len(self.starts)), self.hashes
        else:
            shorter, _ = self.phrases(words - 1, marks)
            at = shorter[np.flatnonzero(shorter[1:] == shorter[:-1] + 1)]
            at = at[self.piece[at] == self.piece[at + words - 1]]
            found = range_hashes(self.hashes, at, at + words)
        if len(marks) >= words:
            place = found >> np.uint64(64 - MARK_BITS)
            known = (marks[words - 1][place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
            at, found = at[known], found[known]
        return at, found

    def same_words(self) -> np.ndarray:
        """For each word the first one with the same text, or itself if another text has its fingerprint."""
        _, first, group = np.unique(self.hashes, return_index=True, return_inverse=True)
        model, length = first[group], self.stops - self.starts
        equal = length == length[model]
        checked = np.flatnonzero(equal)
        ends = np.cumsum(length[checked])
        inner = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - length[checked], length[checked])
        differs = self.data[np.repeat(self.starts[checked], length[checked]) + inner] != self.data[np.repeat(self.starts[model[checked]], length[checked]) + inner]
        equal[checked[np.searchsorted(ends, np.flatnonzero(differs), side="right")]] = False
        return np.where(equal, model, np.arange(len(model)))

    def counted(self, words: int, marks: list[np.ndarray], same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first word of each phrase that may be frequent, and how often the phrase occurs.

        Occurrences whose text isn't that of the first one with their fingerprint are listed one by one.
        """
        at, found = self.phrases(words, marks)
        _, first, group = np.unique(found, return_index=True, return_inverse=True)
        equal = np.ones(len(at), bool)
        for i in range(words):
            equal &= same[at + i] == same[at[first][group] + i]
        return np.concatenate([at[first], at[~equal]]), np.concatenate([np.bincount(group[equal], minlength=len(first)), np.ones((~equal).sum(), int)])

    def cut(self, first: int, words: int) -> bytes:
        """The text of a phrase, with one space between words."""
        return b" ".join(self.buffer[self.starts[first] : self.stops[first + words - 1]].split())


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
    return (Words(group) for group in batches_by_size(rows, lambda row: len(row[1]), BATCH_BYTES))


def mark_frequent(texts: DataFrame, words: int, least: int, marks: list[np.ndarray]) -> np.ndarray:
    """A table of bits, set for each fingerprint of so many words that occurs at least ``least`` times.

    A few rarer ones may be marked too, none is missed.  Only the table, of fixed size, reaches the driver.
    """

    # Fingerprints travel in packets: their first bits choose the packet, 32 more tell them apart well enough for a mark.
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packet_bits = (8 * partitions).bit_length()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = (batch.phrases(words, marks)[1] >> np.uint64(32 - packet_bits) for batch in _batches(batches))
        for group in batched(hashed, SENT_TOGETHER):
            found, n = np.unique(np.concatenate(group), return_counts=True)
            found = np.repeat(found, np.minimum(n, least))  # as often as it matters
            packets, first = np.unique(found >> np.uint64(32), return_index=True)
            rest = pa.ListArray.from_arrays(pa.array(np.append(first, len(found)).astype(np.int32)), pa.array(found.astype(np.uint32).view(np.int32)))
            yield pa.record_batch([pa.array(packets.astype(np.int32)), rest], ["packet", "rest"])

    packed = texts.mapInArrow(pack, "packet int, rest array<int>").repartition("packet")
    counts = packed.select("packet", F.explode("rest").alias("rest")).groupBy("packet", "rest").agg(F.count(F.lit(1)).alias("n"))
    whole = F.shiftleft(F.col("packet").cast("bigint"), 32) + F.col("rest").cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))
    place = F.shiftright(whole, packet_bits + 32 - MARK_BITS) + 1
    frequent = counts.filter(F.col("n") >= least).select(place.alias("place"))
    pages = frequent.groupBy(F.bitmap_bucket_number("place").alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    table = np.zeros((1 << MARK_BITS) // 8, np.uint8)
    for page, bits in pages.collect():
        table[(page - 1) * len(bits) : page * len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs at least ``least`` times in its language: lang, phrase, words, n.

    Texts are taken in lower case (A to Z only) and split into pieces at ``.,;:!?`` and line ends, and those into
    words at spaces and tabs.  All occurrences inside pieces count, overlapping ones too.  A null
    text counts as empty, a null language as ``und``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_or_empty().cast("binary").alias("text"))
    marks: list[np.ndarray] = []
    for words in range(1, longest + 1):
        marks.append(mark_frequent(texts, words, least, marks))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches):
            same = batch.same_words()
            for words in range(1, longest + 1):
                own, n = batch.counted(words, marks, same)
                # In order, phrases that begin alike stand together and take less room in the shuffle.
                rows = sorted((batch.languages[text], batch.cut(i, words), k) for text, i, k in zip(batch.text[own].tolist(), own.tolist(), n.tolist(), strict=True))
                languages, phrases, counts = zip(*rows, strict=True) if rows else ((), (), ())
                columns = [pa.array(languages, pa.string()), pa.array(phrases, pa.binary()), pa.array([words] * len(rows), pa.int32()), pa.array(counts, pa.int64())]
                yield pa.record_batch(columns, ["lang", "phrase", "words", "n"])

    found = texts.mapInArrow(read, "lang string, phrase binary, words int, n bigint")
    counts = found.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "words").agg(F.sum("n").alias("n"))
    return counts.filter(F.col("n") >= least)


def collocations(docs: DataFrame, folder: str, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``a`` counts the phrase.  Each way to cut it in two gives a score of 1,000,000 * a * a / (l * r), rounded down,
    where l and r count its two parts; the lowest one counts, and of equal ones the earliest cut.  A phrase inside a
    longer one that makes up at least ``covered`` percent of its occurrences is left out.  ``n`` counts all words
    of the language.  Equal scores are ordered by a, then by the phrase.  ``folder`` is new.
    """
    phrases = written(frequent_phrases(docs, longest, least), f"{folder}/phrases")
    parts = F.split("phrase", " ")
    cut = phrases.filter("words > 1").withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
    cut = cut.select("lang", "phrase", F.col("n").alias("a"), "k", F.concat_ws(" ", F.slice(parts, F.lit(1), F.col("k"))).alias("left"), F.concat_ws(" ", F.slice(parts, F.col("k") + 1, F.col("words") - F.col("k"))).alias("right"))
    left = phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    exact = [F.col(c).cast("decimal(19,0)").alias(c) for c in "alr"]
    scored = cut.join(left, ["lang", "left"]).join(right, ["lang", "right"]).select("lang", "phrase", "k", *exact)
    scored = scored.withColumn("score", F.expr("(1000000 * a * a) div (l * r)"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = phrases.filter("words > 2").select("lang", "n", parts.alias("parts"), F.explode(F.expr("sequence(2, words - 1)")).alias("size"))
    inner = inner.select("lang", "n", "parts", "size", F.explode(F.sequence(F.lit(1), F.size("parts") - F.col("size") + 1)).alias("at"))
    longer = inner.groupBy("lang", F.concat_ws(" ", F.slice("parts", F.col("at"), F.col("size"))).alias("phrase")).agg(F.max("n").alias("longer"))
    free = lowest.join(longer, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    sizes = docs.groupBy(F.coalesce("lang", F.lit("und")).alias("lang")).agg(F.sum(F.regexp_count(text_or_empty(), F.lit(WORD))).alias("n"))
    numbers = [F.col(c).cast("bigint").alias(n) for c, n in (("a", "a"), ("cut.l", "l"), ("cut.r", "r"), ("n", "n"), ("cut.score", "score"))]
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", *numbers)


def collocation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 strongest collocations of two or three words in each language of the documents."""
    return collocations(read_documents(spark, base_dir).select("lang", "text"), new_output_dir(spark, "collocations"))
