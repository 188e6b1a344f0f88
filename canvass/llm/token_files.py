"""Token ids as flat binary files that training jobs map into memory.

A folder holds three files for each part of the corpus, parts and documents in ascending
order of document id:

* ``part-00000.ids``: all token ids one after another, as little-endian unsigned integers of
  16 bits, or 32 where the vocabulary needs them;
* ``part-00000.offsets``: where each document starts in that part, and at last its end, as
  signed 64-bit integers;
* ``part-00000.docs``: the document ids, as signed 64-bit integers.

``index`` is a Parquet table with one row per part: its documents and tokens, and ``base``, the
tokens of all parts before it.  A document's place in the whole corpus is base plus offset.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.llm.corpus import read_documents, text_or_empty
from canvass.llm.tokens import UINT32, batches_by_size, vocabulary, word_encoder
from canvass.plans.workspace import new_output_dir, written

#: Documents in one batch of rows that a reader returns.
READ_ROWS = 512


def _part(part: int) -> str:
    return f"part-{part:05d}"


def write_token_files(docs: DataFrame, vocabulary_json: bytes, end_id: int, folder: str, wide: bool = False, key: str = "doc_id") -> DataFrame:
    """Encode every whole text, append ``end_id`` and write the files described above to ``folder``.

    ``folder`` is new and visible to all executors.  ``wide`` writes 32-bit ids.  A null text
    counts as empty; rows with the same document id stand in the order of their texts.  A task
    that runs again writes the same files under names of its own and then renames them, so
    a lost executor leaves no half-written part.  Returns the index.
    """
    kind = UINT32 if wide else np.dtype("<u2")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        trial = {end: f"{root}/{_part(part)}.{end}.{uuid.uuid4().hex}" for end in ("ids", "offsets", "docs")}
        out = {end: files.open_output_stream(path) for end, path in trial.items()}
        documents, tokens = 0, 0
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
        for group in batches_by_size(rows, lambda row: len(row[1])):
            ids = [np.append(np.frombuffer(x, UINT32), end_id) for x in word_encoder(vocabulary_json).encode([text for _, text in group])]
            lengths = np.array([len(x) for x in ids], "<i8")
            out["ids"].write(np.concatenate(ids).astype(kind).tobytes())
            out["offsets"].write((tokens + np.cumsum(lengths) - lengths).tobytes())
            out["docs"].write(np.array([k for k, _ in group], "<i8").tobytes())
            documents, tokens = documents + len(group), tokens + int(lengths.sum())
        out["offsets"].write(np.array([tokens], "<i8").tobytes())
        for end, path in trial.items():
            out[end].close()
            files.move(path, f"{root}/{_part(part)}.{end}")
        yield pa.record_batch([pa.array([part], pa.int32()), pa.array([documents], pa.int64()), pa.array([tokens], pa.int64())], ["part", "documents", "tokens"])

    texts = docs.select(F.col(key).cast("bigint").alias("key"), text_or_empty().alias("text"))
    ordered = texts.repartitionByRange("key").sortWithinPartitions("key", "text")
    parts = written(ordered.mapInArrow(write, "part int, documents bigint, tokens bigint"), f"{folder}/parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    return written(parts.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0))), f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str, wide: bool = False) -> DataFrame:
    """Every document of a token folder: doc_id, start, n_tokens, ids.

    ``start`` counts the ids of all documents before it; ``ids`` holds its own as little-endian
    unsigned 32-bit integers.  Each part is read by one task, which maps its files into memory
    where the folder is on a file system that allows it.
    """
    kind = UINT32 if wide else np.dtype("<u2")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)

        def content(part: int, end: str, kind: np.dtype) -> np.ndarray:
            path = f"{root}/{_part(part)}.{end}"
            file = pa.memory_map(path) if isinstance(files, fs.LocalFileSystem) and files.get_file_info(path).size else files.open_input_file(path)
            return np.frombuffer(file.read_buffer(), kind)

        for part, base in (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)):
            ids, offsets, docs = content(part, "ids", kind), content(part, "offsets", np.dtype("<i8")), content(part, "docs", np.dtype("<i8"))
            for i in range(0, len(docs), READ_ROWS):
                starts, ends = offsets[i : i + READ_ROWS + 1][:-1], offsets[i + 1 : i + READ_ROWS + 1]
                own = pa.array([ids[a:b].astype(UINT32).tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())
                yield pa.record_batch([pa.array(docs[i : i + READ_ROWS]), pa.array(starts + base), pa.array(ends - starts), own], ["doc_id", "start", "n_tokens", "ids"])

    index = spark.read.parquet(f"{folder}/index").filter("documents > 0").select("part", "base")
    return index.repartition(max(1, index.count())).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_files(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back and return where each lies, with a checksum of its ids."""
    folder = new_output_dir(spark, "token_files")
    write_token_files(read_documents(spark, base_dir), vocabulary("word_bpe_49k.json", tokenizer_dir), end_id=2, folder=folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
