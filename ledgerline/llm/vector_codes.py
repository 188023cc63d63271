"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Components are integers, so codebooks, codes and errors come out the same on any cluster.
The search for the nearest entry uses fixed pivots: the distance of every part to its
pivots is computed once and stored. In each round only the distances between pivots and
entries are new, and by the triangle inequality a part is at least as far from an entry as
the two distances to a pivot differ. Entries are tried in order of that bound, and exact
integer distances are computed only while the bound can still beat the best one found.

A round reads the stored parts, sums them per entry within each task, and brings the new
codebooks to Spark's driver: `entries` x `parts` rows, whatever the size of the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, FloatType, LongType, StructField, StructType

from ledgerline.llm.tables import written

SCALE = 256
PIVOTS = 3
ROWS = 1 << 13
# Distances to pivots are kept in 32 bits; bounds give way by more than their rounding.
SLACK = 1e-5


def usable_vectors(table: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is there, is not empty, and holds finite numbers only."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return table.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & ~bad)


def choose_pivots(entries: np.ndarray, count: int) -> np.ndarray:
    """Entries far from each other: each next one is the farthest from those before it."""
    chosen = [0]
    nearest = ((entries - entries[0]) ** 2).sum(1)
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((entries - entries[chosen[-1]]) ** 2).sum(1))
    return entries[chosen]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between the rows of two small integer matrices' outer pairs."""
    return np.sqrt(((a[:, None] - b[None]) ** 2).sum(2))


def nearest_entries(rows: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the number of its nearest entry, ties to the lower one, and the squared distance."""
    between = distances(pivots, entries)
    bound = np.abs(to_pivots[:, :1] - between[0])
    for i in range(1, len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, i:i + 1] - between[i]), out=bound)
    # The slack grows with the distances, as their rounding does.
    bound -= SLACK * (1 + to_pivots.max(1, keepdims=True) + between.max())
    order = bound.argsort(1)
    best = np.full(len(rows), np.iinfo(np.int64).max)
    code = np.zeros(len(rows), np.int64)
    left = np.arange(len(rows))
    for step in range(len(entries)):
        tried = order[left, step]
        low = bound[left, tried]
        open_rows = (low <= 0) | (low * low <= best[left])
        left, tried = left[open_rows], tried[open_rows]
        if not len(left):
            break
        exact = ((rows[left] - entries[tried]) ** 2).sum(1)
        better = (exact < best[left]) | ((exact == best[left]) & (tried < code[left]))
        best[left[better]], code[left[better]] = exact[better], tried[better]
    return code, best


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def compress_vectors(
    table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
    parts: int = 16, entries: int = 64, rounds: int = 2,
) -> DataFrame:
    """For each usable vector its id, label, `code` (one byte a part), `error`, and `codebooks_sha256`.

    Every component x counts as the integer floor(256 * x); it has to stay under a million,
    so that squares fit into 64 bits. `error` is the squared distance between a vector and
    its entries. The codebooks start from the vectors with the smallest ids and are moved
    `rounds` times to the floored means of their parts; an entry that nothing uses stays.
    The digest covers all final codebook components in order.

    Vectors that are null or empty or hold a null or non-finite component are left out.
    Vectors of a length that `parts` doesn't divide, or of different lengths, are an error.
    Each row stands for itself, also with a repeated id; with fewer vectors than `entries`
    the codebooks are smaller, and an empty table gives an empty result.
    """
    if entries > 256:
        raise ValueError("a code has one byte a part, so codebooks hold at most 256 entries")
    kept = usable_vectors(table.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label")), "vector")
    whole = kept.select("id", "label", F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("whole"))
    smallest = [r.whole for r in whole.orderBy("id", "label", "whole").limit(entries).collect()]
    schema = StructType([whole.schema["id"], whole.schema["label"], StructField("code", BinaryType()), StructField("error", LongType())])
    names = [F.col("id").alias(vec_id), F.col("label").alias(label), "code", "error"]
    if not smallest:
        return table.sparkSession.createDataFrame([], schema).select(*names, F.lit("").alias("codebooks_sha256"))
    if len({len(x) for x in smallest}) > 1 or len(smallest[0]) % parts:
        raise ValueError(f"vectors need one common length that {parts} divides")
    books = [np.ascontiguousarray(b) for b in np.split(np.array(smallest, np.int64), parts, axis=1)]
    count, width = books[0].shape
    pivots = [choose_pivots(b, PIVOTS) for b in books]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("whole"), np.int64)
            if rows.shape[1] != parts * width:
                raise ValueError("vectors have different lengths")
            far = [distances(rows[:, i * width:(i + 1) * width], p).astype("<f4") for i, p in enumerate(pivots)]
            far = np.concatenate(far, axis=1)
            flat = pa.ListArray.from_arrays(np.arange(0, far.size + 1, far.shape[1], dtype=np.int32), far.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, flat], [*batch.schema.names, "far"])

    measured = StructType([*whole.schema, StructField("far", ArrayType(FloatType()))])
    whole = written(whole.mapInArrow(measure, measured), "vector-parts")

    def assign(batch: pa.RecordBatch, books: list[np.ndarray]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        for start in range(0, batch.num_rows, ROWS):
            piece = batch.slice(start, ROWS)
            rows, far = _matrix(piece.column("whole"), np.int64), _matrix(piece.column("far"), np.float64)
            found = [nearest_entries(r, f, p, b) for r, f, p, b in zip(
                np.split(rows, parts, axis=1), np.split(far, parts, axis=1), pivots, books, strict=True)]
            yield piece, rows, np.stack([c for c, _ in found], 1), sum(d for _, d in found)

    def sums(batches: Iterator[pa.RecordBatch], books: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total, used = np.zeros((parts, count, width), np.int64), np.zeros((parts, count), np.int64)
        for batch in batches:
            for _, rows, codes, _ in assign(batch, books):
                for i in range(parts):
                    np.add.at(total[i], codes[:, i], rows[:, i * width:(i + 1) * width])
                    used[i] += np.bincount(codes[:, i], minlength=count)
        part, entry = np.nonzero(used)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(used[part, entry], pa.int64()),
             pa.array(list(total[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "used", "total"])

    for _ in range(rounds):
        found = whole.select("whole", "far").mapInArrow(
            lambda batches, books=books: sums(batches, books), "part int, entry int, used long, total array<long>")
        each = [F.sum(F.get("total", F.lit(i))).alias(f"x{i}") for i in range(width)]
        books = [b.copy() for b in books]
        for row in found.groupBy("part", "entry").agg(F.sum("used").alias("used"), *each).collect():
            books[row.part][row.entry] = [row[f"x{i}"] // row.used for i in range(width)]
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, _, codes, error in assign(batch, books):
                yield pa.RecordBatch.from_arrays(
                    [piece.column("id"), piece.column("label"), pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary()),
                     pa.array(error, pa.int64())], ["id", "label", "code", "error"])

    return written(whole.mapInArrow(encode, schema), "vector-codes").select(*names, F.lit(digest).alias("codebooks_sha256"))


def error_by_label(coded: DataFrame, label: str = "label") -> DataFrame:
    """The rows with `label_error`: the error of all vectors that share their label; nulls count as one label.

    Only one row a label is joined back, so a label that most vectors have costs no more.
    """
    totals = coded.groupBy(F.col(label).alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col(label).eqNullSafe(F.col("_label"))).drop("_label")
