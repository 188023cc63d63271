"""Ask something about hashed keys of the whole corpus, and bring the answers back to the documents.

Documents are taken in bundles of a few megabytes. A bundle sends each of its
distinct keys once, so a key found in a third of all documents costs one entry a
bundle. Keys are dealt by value into slices; one task answers for a slice, seeing
every bundle's entries, and returns to each bundle what it should know of its own
keys. No task gathers documents, and nothing passes through the driver.

A bundle is named by its place in the input. The input has to give the same rows in
the same order whenever it is read, as a stored table does; an operator that works
on the result of a shuffle should write it first.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import send_small_batches
from ledgerline.llm.text import grouped

BUNDLE_BYTES = 8 << 20
BUNDLE_ROWS = 1 << 16
WHOLE = -1

ENTRIES = "slice int, bundle long, keys binary, notes binary"


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys as differences, byte planes apart, which Spark's shuffle compression shortens."""
    return np.diff(keys, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_keys(data: bytes) -> np.ndarray:
    if not data:
        return np.zeros(0, np.uint64)
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


def pack_notes(notes: np.ndarray) -> bytes:
    """Numbers as byte planes, whose upper ones are mostly zero, compressed so that Spark moves small rows; their size comes first."""
    planes = np.ascontiguousarray(notes).view(np.uint8).reshape(-1, notes.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True) if planes else b""


def unpack_notes(data: bytes, kind: str | np.dtype) -> np.ndarray:
    planes = pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), "zstd") if data else b""
    planes = np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1) if data else np.zeros((np.dtype(kind).itemsize, 0), np.uint8)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pieces(batches: Iterator[pa.RecordBatch], text: str, most: int = BUNDLE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows in bundles bounded by bytes of text and rows; a longer document is a bundle of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        start, room = 0, most
        for i, size in enumerate(sizes):
            if i > start and (size > room or i - start >= BUNDLE_ROWS):
                yield batch.slice(start, i - start)
                start, room = i, most
            room -= size
        if start < batch.num_rows:
            yield batch.slice(start)


def named_pieces(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Each bundle with the name that `bundles` gives it."""
    base = TaskContext.get().partitionId() << 32
    for i, batch in enumerate(pieces(batches, text)):
        yield base + i, batch


def bundles(docs: DataFrame, text: str) -> DataFrame:
    """One row a bundle, its documents with all columns as compressed Arrow data."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, batch in named_pieces(batches, text):
            out = io.BytesIO()
            with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(batch)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name], pa.int64()), pa.array([out.getvalue()], pa.binary())], ["bundle", "documents"])

    return docs.mapInArrow(pack, "bundle long, documents binary")


def slices_of(docs: DataFrame) -> int:
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def slice_edges(keys: np.ndarray, slices: int) -> np.ndarray:
    """Where sorted keys pass from one slice of the key range to the next."""
    width = np.uint64(((1 << 64) - 1) // slices + (slices > 1))
    return np.searchsorted(keys, np.arange(1, slices, dtype=np.uint64) * width)


def entry_rows(bundle: int, keys: np.ndarray, notes: np.ndarray, slices: int) -> pa.RecordBatch:
    """Sorted keys with a note of fixed width each, one row a slice."""
    edges = slice_edges(keys, slices)
    rows = [(i, k, n) for i, (k, n) in enumerate(zip(np.split(keys, edges), np.split(notes, edges), strict=True)) if len(k)]
    return pa.RecordBatch.from_arrays([
        pa.array([i for i, _, _ in rows], pa.int32()), pa.array([bundle] * len(rows), pa.int64()),
        pa.array([pack_keys(k) for _, k, _ in rows], pa.binary()), pa.array([pack_notes(n) for _, _, n in rows], pa.binary()),
    ], ["slice", "bundle", "keys", "notes"])


def entry_row(number: int, bundle: int, keys: np.ndarray, notes: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array([number], pa.int32()), pa.array([bundle], pa.int64()),
        pa.array([pack_keys(keys)], pa.binary()), pa.array([pack_notes(notes)], pa.binary()),
    ], ["slice", "bundle", "keys", "notes"])


def ask(
    docs: DataFrame, text: str, keys_of: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]], slices: int | None = None,
) -> DataFrame:
    """Each bundle's distinct keys and notes, straight from the documents."""
    slices = slices or slices_of(docs)
    send_small_batches(docs.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, batch in named_pieces(batches, text):
            yield entry_rows(name, *keys_of(batch), slices)

    return docs.mapInArrow(send, ENTRIES)


def each_slice(entries: DataFrame, work: Callable[[int, list[tuple[int, bytes, bytes]]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """What `work` gives for each slice, from its number and its rows of bundle, keys and notes.

    A task may have several slices. Spark puts them in order, spilling where it must, so that memory holds one at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for number, rows in groupby(found, key=lambda row: row[0]):
            yield from work(number, [row[1:] for row in rows])

    return entries.repartition(slices_of(entries), "slice").sortWithinPartitions("slice").mapInArrow(run, ENTRIES)


def answer(
    entries: DataFrame, note: str, reply: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]], whole: bool = False,
) -> DataFrame:
    """Answer for each slice, and return to each bundle the keys worth knowing there.

    `reply` gets all entries of one slice as two arrays, the keys and their notes (of numpy
    type `note`), and returns which entries to send back and a note for every entry. With
    `whole`, bundle WHOLE also gets every distinct key with its note.
    """

    def work(number: int, rows: list[tuple[int, bytes, bytes]]) -> Iterator[pa.RecordBatch]:
        names = [bundle for bundle, _, _ in rows]
        found = [unpack_keys(keys) for _, keys, _ in rows]
        ends = np.cumsum([len(x) for x in found])
        keys, notes = np.concatenate(found), np.concatenate([unpack_notes(x, note) for _, _, x in rows])
        del found
        rows.clear()
        back, told = reply(keys, notes)
        if whole:
            order, runs = grouped(keys)
            first = order[runs]
            yield entry_row(number, WHOLE, keys[first], told[first])
        for bundle, start, end in zip(names, [0, *ends[:-1]], ends, strict=True):
            chosen = back[start:end]
            if chosen.any():
                yield entry_row(number, bundle, keys[start:end][chosen], told[start:end][chosen])

    return each_slice(entries, work)


def totals(keys: np.ndarray, amounts: np.ndarray) -> np.ndarray:
    """For each entry, the sum of the amounts of all entries with its key."""
    order, runs = grouped(keys)
    out = np.zeros(len(keys), np.int64)
    if len(keys):
        out[order] = np.repeat(np.add.reduceat(amounts[order].astype(np.int64), runs), np.diff(runs, append=len(keys)))
    return out


def tell(
    docs: DataFrame, text: str, told: DataFrame, note: str, schema: str,
    use: Callable[..., pa.RecordBatch], more: tuple[DataFrame, np.dtype] | None = None,
) -> DataFrame:
    """Bring answers to their bundles: `use` gets a bundle's name, its documents, and the sorted keys with notes.

    `more` are answers to another question and the type of their notes; `use` then gets their keys and notes too.
    """
    kinds = [note, *([more[1]] if more else [])]
    told = told.withColumn("kind", F.lit(0))
    if more:
        told = told.unionByName(more[0].withColumn("kind", F.lit(1)))

    def work(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        for name, data in zip(*(left.column(c).to_pylist() for c in ("bundle", "documents")), strict=True):
            answers = []
            for number, kind in enumerate(kinds):
                rows = right.filter(pc.equal(right.column("kind"), number)).sort_by("slice")
                keys = [unpack_keys(x) for x in rows.column("keys").to_pylist()]
                notes = [unpack_notes(x, kind) for x in rows.column("notes").to_pylist()]
                answers += [np.concatenate([np.zeros(0, np.uint64), *keys]), np.concatenate([np.zeros(0, kind), *notes])]
            out.append(use(name, pa.ipc.open_stream(data).read_next_batch(), *answers))
        return pa.Table.from_batches(out)

    return bundles(docs, text).groupBy("bundle").cogroup(told.groupBy("bundle")).applyInArrow(work, schema)
