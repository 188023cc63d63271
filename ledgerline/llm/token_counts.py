"""Count the tokens of every document without keeping any token ids.

Texts are cut into pre-tokens: runs that a byte-level tokenizer never merges across,
such as a word with the space before it. A bundle of documents sends its distinct
pre-tokens to the task that answers for their part of the key range. There, each
distinct pre-token is encoded once for the whole corpus, and only the number of its
pieces returns, to be summed over the document's pre-tokens. A word that every
document uses costs one entry a bundle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import corpus_keys as ck
from ledgerline.llm.text import GAP, flat_bytes, grouped, span_hashes
from ledgerline.llm.word_encoder import encode_each, special_strings

LIMIT = 1024

_GRAPHIC = np.zeros(256, bool)
_GRAPHIC[33:127] = True
# First bytes of characters that are no white space; C2, E1, E2 and E3 can begin a wide space.
_SOLID = _GRAPHIC.copy()
_SOLID[0xC3:] = True
_SOLID[0xE1:0xE4] = False


def _pre_tokens(column: pa.Array, special: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, document bounds, and the starts, ends and documents of all pre-tokens.

    A cut goes before white space that follows a visible ASCII character, and before
    a single space that a visible character follows: the tokenizer splits at both.
    A text that holds one of its special strings stays one pre-token.
    """
    data, bounds = flat_bytes(column)
    gap = GAP[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = gap[1:] & _GRAPHIC[data[:-1]]
    cut[:-2] |= (data[:-1] == 32) & _SOLID[data[1:]]
    whole = np.zeros(len(column), bool)
    for one in special:
        whole |= pc.fill_null(pc.match_substring(column, one), False).to_numpy(zero_copy_only=False)
    for row in np.flatnonzero(whole):
        cut[bounds[row]:bounds[row + 1]] = False
    # A space at the end of a document has nothing after it.
    ends = bounds[1:][bounds[1:] > bounds[:-1]] - 1
    lone = ends[(data[ends] == 32)]
    inner = lone[lone > 0]
    cut[inner] = _GRAPHIC[data[inner - 1]] & ~whole[np.searchsorted(bounds, inner, "right") - 1]
    cut[bounds[:-1][bounds[1:] > bounds[:-1]]] = True
    starts = np.flatnonzero(cut[:-1])
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    return data, bounds, starts, ends, np.searchsorted(bounds, starts, "right") - 1


def count_tokens(
    docs: DataFrame, tokenizer: str, limit: int = LIMIT, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """For each document its id, n_bytes (UTF-8), n_tokens, and over_limit: whether that is more than `limit`.

    `tokenizer` is the JSON definition of a byte-level BPE tokenizer. Counts equal
    those of encoding each whole text without added special tokens; special strings in
    a text count as the tokenizer treats them. Null and empty texts have 0 bytes and
    tokens. Each row stands for itself, also with an id that is null or repeated.
    """
    docs = docs.select(doc_id, text)
    slices, special = ck.slices_of(docs), list(special_strings(tokenizer))

    def distinct(column: pa.Array):
        data, bounds, starts, ends, documents = _pre_tokens(column, special)
        hashes = span_hashes(data, starts, ends)
        order, runs = grouped(hashes)
        return data, bounds, starts, ends, documents, hashes, order, runs

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle, batch in ck.named_pieces(batches, text):
            data, _, starts, ends, _, hashes, order, runs = distinct(batch.column(text))
            first = order[runs]
            parts = np.split(first, ck.slice_edges(hashes[first], slices))
            raw = data.tobytes()
            yield pa.RecordBatch.from_arrays([
                pa.array(range(slices), pa.int32()), pa.array([bundle] * slices, pa.int64()),
                pa.array([b"".join([raw[a:b] for a, b in zip(starts[p], ends[p], strict=True)]) for p in parts], pa.binary()),
                pa.array([(ends[p] - starts[p]).astype("<u4").tobytes() for p in parts], pa.binary()),
            ], ["slice", "bundle", "keys", "notes"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_keys, known_counts = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        for batch in batches:
            raw = b"".join(batch.column("keys").to_pylist())
            sizes = [np.frombuffer(x, "<u4").astype(np.int64) for x in batch.column("notes").to_pylist()]
            ends = np.cumsum(np.concatenate(sizes))
            starts = ends - np.concatenate(sizes)
            keys = span_hashes(np.frombuffer(raw, np.uint8), starts, ends)
            order, runs = grouped(keys)
            own = keys[order[runs]]
            at = np.minimum(np.searchsorted(known_keys, own), max(len(known_keys) - 1, 0))
            new = known_keys[at] != own if len(known_keys) else np.ones(len(own), bool)
            first = order[runs[new]]
            _, pieces = encode_each(tokenizer, [raw[a:b].decode() for a, b in zip(starts[first], ends[first], strict=True)])
            merged = np.concatenate([known_keys, own[new]])
            rank = np.argsort(merged, kind="stable")
            known_keys, known_counts = merged[rank], np.concatenate([known_counts, pieces.astype(np.uint32)])[rank]
            told = np.empty(len(keys), np.uint32)
            told[order] = np.repeat(known_counts[np.searchsorted(known_keys, own)], np.diff(runs, append=len(order)))
            notes = np.split(told, np.cumsum([len(x) for x in sizes])[:-1])
            yield pa.RecordBatch.from_arrays([
                batch.column("slice"), batch.column("bundle"), pa.array([b""] * batch.num_rows, pa.binary()),
                pa.array([ck.pack_notes(x) for x in notes], pa.binary()),
            ], ["slice", "bundle", "keys", "notes"])

    def total(_: int, batch: pa.RecordBatch, __: np.ndarray, pieces: np.ndarray) -> pa.RecordBatch:
        _, bounds, _, _, documents, hashes, order, runs = distinct(batch.column(text))
        if len(pieces) != len(runs):
            raise RuntimeError("the input gave other rows when it was read again; write it to a table first")
        each = np.empty(len(hashes), np.int64)
        each[order] = np.repeat(pieces, np.diff(runs, append=len(order)))
        before = np.concatenate([[0], np.cumsum(each)])
        tokens = np.diff(before[np.searchsorted(documents, np.arange(batch.num_rows + 1))])
        return pa.RecordBatch.from_arrays(
            [batch.column(doc_id), pa.array(np.diff(bounds), pa.int64()), pa.array(tokens, pa.int64())],
            [doc_id, "n_bytes", "n_tokens"])

    asked = docs.mapInArrow(send, ck.ENTRIES)
    counted = asked.repartition(slices, "slice").mapInArrow(count, ck.ENTRIES)
    schema = f"`{doc_id}` {docs.schema[doc_id].dataType.simpleString()}, n_bytes long, n_tokens long"
    return ck.tell(docs, text, counted, "<u4", schema, total).withColumn("over_limit", F.col("n_tokens") > limit)
