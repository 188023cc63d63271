"""Store token ids so that single short documents can be read without unpacking their neighbours.

Every document is a zstandard frame of its own. Frames that short would hardly
compress, so all share a dictionary trained on id arrays of the corpus. A store is a
folder with two tables:

- `dictionary`: `hash` (SHA-256) and `data`, one row.
- `blocks`: one row for each block of documents in ascending id order. `part` and `block`
  give the order; `low` and `high` the ids it spans; `documents` and `tokens` what it
  holds; `data` the block itself:

      4 bytes   "TOKB"
      32 bytes  hash of the dictionary
      4 bytes   number of documents n; 4 bytes, width of an id in bytes (2 or 4)
      8 n       token counts
      8 (n+1)   offset index: where each frame starts, from the first; then the end
      the frames

Numbers are little-endian and unsigned. The ids of the documents are the column `ids`
beside the block, so a filter on `low` and `high` finds a document's block, and the
index its frame.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm import corpus_keys as ck
from ledgerline.llm.tables import numbered
from ledgerline.llm.word_encoder import word_encoder

MAGIC = b"TOKB"
LEVEL = 3
DICTIONARY_BYTES = 112_640
# The dictionary is trained on so many documents, chosen by a hash, and so many ids of each, in runs spread over all of it.
SAMPLE_DOCUMENTS = 2_000
SAMPLE_IDS = 4_096
SAMPLE_RUN = 256


def pack_block(frames: list[bytes], counts: np.ndarray, width: int, dictionary_hash: bytes) -> bytes:
    offsets = np.concatenate([[0], np.cumsum([len(f) for f in frames])]).astype("<u8")
    head = MAGIC + dictionary_hash + struct.pack("<II", len(frames), width)
    return b"".join([head, counts.astype("<u8").tobytes(), offsets.tobytes(), *frames])


def unpack_block(block: bytes, dictionary_hash: bytes) -> tuple[np.ndarray, np.ndarray, int, memoryview]:
    """Token counts, frame offsets, width of an id, and the frames."""
    if block[:4] != MAGIC or block[4:36] != dictionary_hash:
        raise ValueError("not a token block of this dictionary")
    n, width = struct.unpack_from("<II", block, 36)
    counts = np.frombuffer(block, "<u8", n, 44)
    offsets = np.frombuffer(block, "<u8", n + 1, 44 + 8 * n)
    return counts, offsets, width, memoryview(block)[52 + 16 * n:]


def _spread(ids: np.ndarray) -> np.ndarray:
    """At most SAMPLE_IDS ids, in runs at even distances from the first id to the last."""
    if len(ids) <= SAMPLE_IDS:
        return ids
    starts = np.linspace(0, len(ids) - SAMPLE_RUN, SAMPLE_IDS // SAMPLE_RUN).astype(np.int64)
    return ids[(starts[:, None] + np.arange(SAMPLE_RUN)).ravel()]


def _sampled(docs: DataFrame, text: str) -> DataFrame:
    """The texts to learn from. Rows are chosen by their numbers, so no other text leaves its task."""
    rows, row = numbered(docs.select(text))
    chosen = rows.select(row).orderBy(F.xxhash64(row), row).limit(SAMPLE_DOCUMENTS)
    return rows.join(F.broadcast(chosen), row, "left_semi").select(text)


def _train(docs: DataFrame, tokenizer: str, end: int, width: int, text: str) -> bytes:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bounds = word_encoder(tokenizer).encode(batch.column(text), end)
            parts = [_spread(ids[a:b]).astype(f"<u{width}").tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], ["ids"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = [x for batch in batches for x in batch.column("ids").to_pylist()]
        try:
            data = zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 8), samples).as_bytes()
        except zstandard.ZstdError:  # too few samples to learn from: they are the dictionary themselves
            data = b"".join(samples)[:DICTIONARY_BYTES] or b"\0" * 8
        yield pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["data"])

    found = _sampled(docs, text).mapInArrow(cut, "ids binary").repartition(1).mapInArrow(learn, "data binary").first()
    return found.data if found else b"\0" * 8


def write_token_store(
    docs: DataFrame, path: str, tokenizer: str, end: int, vocabulary: int = 1 << 16, doc_id: str = "doc_id", text: str = "text",
) -> None:
    """Encode whole texts with a tokenizer that drops white space and write them to a new folder `path`.

    `end` follows each document, so one that is null or empty is that id alone. Rows with
    a null id come first; rows that repeat an id are stored next to each other.
    """
    spark, width = docs.sparkSession, 2 if vocabulary <= 1 << 16 else 4
    docs = docs.select(doc_id, text)
    dictionary = _train(docs, tokenizer, end, width, text)
    hashed = hashlib.sha256(dictionary).digest()
    spark.createDataFrame([(bytearray(hashed), bytearray(dictionary))], "hash binary, data binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        zstd = zstandard.ZstdCompressor(LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=False)
        for name, batch in ck.named_pieces(batches, text):
            ids, bounds = word_encoder(tokenizer).encode(batch.column(text), end)
            raw = ids.astype(f"<u{width}").tobytes()
            frames = [zstd.compress(raw[width * a:width * b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            own = batch.column(doc_id)
            yield pa.RecordBatch.from_arrays([
                pa.array([part]), pa.array([name & 0xFFFFFFFF]), own.slice(0, 1), own.slice(len(own) - 1), pa.array([len(own)]),
                pa.array([int(bounds[-1])]), pa.array([own.to_pylist()], pa.list_(own.type)),
                pa.array([pack_block(frames, np.diff(bounds), width, hashed)], pa.binary()),
            ], ["part", "block", "low", "high", "documents", "tokens", "ids", "data"])

    kind = docs.schema[doc_id].dataType.simpleString()
    ordered = docs.repartitionByRange(doc_id).sortWithinPartitions(doc_id)
    ordered.mapInArrow(write, f"part long, block long, low {kind}, high {kind}, documents long, tokens long, ids array<{kind}>, data binary").write.parquet(f"{path}/blocks")


def read_token_store(spark: SparkSession, path: str, only: list[int] | None = None) -> DataFrame:
    """One row a document: doc_id, start (ids of all documents before it), n_tokens, ids (binary, unsigned 32-bit).

    With `only`, just the frames of those documents are unpacked.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    row = spark.read.parquet(f"{path}/dictionary").first()
    hashed, dictionary, wanted = bytes(row["hash"]), bytes(row["data"]), None if only is None else set(only)
    order = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "block", F.coalesce(F.sum("tokens").over(order), F.lit(0)).alias("before"))
    if wanted is not None:
        spans = [F.lit(i).between(F.col("low"), F.col("high")) for i in wanted]
        blocks = blocks.where(F.greatest(F.lit(False), F.lit(False), *spans))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for i in range(batch.num_rows):
                counts, offsets, width, frames = unpack_block(batch.column("data")[i].as_py(), hashed)
                before = batch.column("before")[i].as_py() + np.cumsum(counts.astype(np.int64)) - counts.astype(np.int64)
                own = batch.column("ids")[i].values
                chosen = np.arange(len(counts)) if wanted is None else np.array([k for k, x in enumerate(own.to_pylist()) if x in wanted], np.int64)
                for part in np.array_split(chosen, max(1, int(counts[chosen].sum()) >> 20)) if len(chosen) else []:
                    ids = [np.frombuffer(zstd.decompress(frames[offsets[k]:offsets[k + 1]]), f"<u{width}").astype("<u4").tobytes() for k in part]
                    yield pa.RecordBatch.from_arrays(
                        [own.take(pa.array(part)), pa.array(before[part]), pa.array(counts[part].astype(np.int64)), pa.array(ids, pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    kind = blocks.schema["low"].dataType.simpleString()
    return blocks.select("part", "block", "ids", "data").join(starts, ["part", "block"]).mapInArrow(
        read, f"doc_id {kind}, start long, n_tokens long, ids binary")
