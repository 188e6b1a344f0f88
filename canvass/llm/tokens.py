"""Whole texts to token ids and token counts, in Arrow batches on the executors.

The vocabulary file is read once where the job is planned and travels with the tasks, so
executors need no copy of it.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.corpus import read_documents, text_or_empty

#: Characters of text that are encoded together.
BATCH_CHARS = 1 << 20

#: Encoded stretches of text that a Python worker remembers, about 200 bytes each.
REMEMBERED = 600_000

#: In front of a single space between words.  Vocabularies write a space as U+2581, which counts as one.
SAFE_CUT = re.compile(r"(?<=[^\s\u2581])(?= [^\s\u2581])")

WHITE_RUN = re.compile(r"\s\s")

#: A comma or full stop that doesn't follow a letter or number, and so may belong to what is before it.
LOOSE_MARK = re.compile(r"[.,](?<![^\W_\u0130][.,])")

#: A plain word: Latin letters that no normal form changes.
PLAIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

#: Byte-level vocabularies write each byte as a character: printable ones as themselves, the others from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}

UINT32 = np.dtype("<u4")


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """Content of the vocabulary file ``name`` in ``folder`` (by default the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def batches_by_size(texts: Iterator[tuple], size: Callable[[tuple], int], limit: int = BATCH_CHARS) -> Iterator[list[tuple]]:
    """Group items so that each batch holds about ``limit`` of size; a larger item is a batch of its own."""
    batch: list[tuple] = []
    held = 0
    for item in texts:
        if batch and held + size(item) > limit:
            yield batch
            batch, held = [], 0
        batch.append(item)
        held += size(item)
    if batch:
        yield batch


def cut_at_spaces(text: str, length: int) -> list[str]:
    """Cut a text into pieces of about ``length`` characters, in front of single spaces between words.

    A text without such a place stays whole.
    """
    pieces, start = [], 0
    while len(text) - start > length:
        cut = SAFE_CUT.search(text, start + length)
        if not cut:
            break
        pieces.append(text[start : cut.start()])
        start = cut.start()
    pieces.append(text[start:])
    return pieces


class WordEncoder:
    """Token ids of whole texts by the ``tokenizers`` library, remembering words it has seen.

    The vocabularies meant here split a text into words and marks before they merge, so a text may
    be cut in front of single spaces between words, and between a word and a comma or full stop,
    without changing its ids.  Most such pieces have been met before; of the new ones,
    plain words go straight to the library's model, without its general splitting.  Special
    strings inside a text are handled as the library does by default; none are added.
    """

    def __init__(self, vocabulary_json: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(vocabulary_json)
        self.known: dict[str, bytes] = {}
        sample = " Ab" if self.tokenizer.normalizer is None else self.tokenizer.normalizer.normalize_str(" Ab")
        #: How the library hands " Ab" to its model: with a sign for the space, or bare and in lower case.
        self.form = [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(sample)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [self._pieces(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = set().union(*split).difference(self.known)
        plain = {p for p in new if PLAIN_WORD.fullmatch(p)} if self.form in (["\u0120Ab"], ["ab"]) else set()
        model, spaced = self.tokenizer.model, self.form != ["ab"]
        for piece in plain:
            word = piece.replace(" ", "\u0120") if spaced else piece.strip().lower()
            written = word if piece.isascii() else (piece if spaced else word).encode().decode("latin-1").translate(BYTE_CHARACTERS)
            ids = [token.id for token in model.tokenize(written)]
            self.known[piece] = struct.pack(f"<{len(ids)}I", *ids)
        rest = list(new - plain)
        for piece, encoding in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True):
            self.known[piece] = struct.pack(f"<{len(encoding.ids)}I", *encoding.ids)
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    @staticmethod
    def _pieces(text: str) -> list[str]:
        if "\0" in text or WHITE_RUN.search(text):
            return SAFE_CUT.split(text)
        cut = text.replace(" ", "\0 ")
        if not LOOSE_MARK.search(text):
            cut = cut.replace(",", "\0,").replace(".", "\0.")
        return cut.split("\0")


@lru_cache(maxsize=2)
def word_encoder(vocabulary_json: bytes) -> WordEncoder:
    """One encoder for each vocabulary and Python worker; it outlives a task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    return WordEncoder(vocabulary_json)


@lru_cache(maxsize=2)
def piece_encoder(model: bytes):
    """One sentencepiece processor for each model and Python worker."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def piece_counts(model: bytes, texts: list[str]) -> list[int]:
    """Tokens of each text by the sentencepiece library.

    Long texts are cut in front of single spaces: pieces of the vocabulary hold a space only
    at their start, so merges never cross such a place.  The library puts a space in front of
    every text, which stands for the one at the cut.
    """
    pieces = [(i, p if k == 0 else p[1:]) for i, text in enumerate(texts) for k, p in enumerate(cut_at_spaces(text, BATCH_CHARS // 16))]
    counts = [0] * len(texts)
    for batch in batches_by_size(iter(pieces), lambda p: len(p[1])):
        encoded = piece_encoder(model).encode([p for _, p in batch], num_threads=1)
        for (i, _), ids in zip(batch, encoded, strict=True):
            counts[i] += len(ids)
    return counts


def count_tokens(docs: DataFrame, model: bytes, limit: int, key: str = "doc_id") -> DataFrame:
    """Count every whole text's tokens: key, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit``).

    Only the counts leave the Python workers.  A null text counts as empty and has no tokens.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = piece_counts(model, batch.column(2).to_pylist())
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(n, pa.int64())], ["key", "n_bytes", "n_tokens"])

    text = text_or_empty()
    texts = docs.select(F.col(key).alias("key"), F.octet_length(text).cast("bigint").alias("n_bytes"), text.alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    rows = texts.mapInArrow(counted, f"key {kind}, n_bytes bigint, n_tokens bigint")
    return rows.select(F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over a context of 4096 tokens."""
    return count_tokens(read_documents(spark, base_dir), vocabulary("piece_bpe_32k.model", tokenizer_dir), limit=4096)
