"""Remove passages that occur more than once in a corpus, however far apart the copies are.

A passage is any run of `window` words. The method anchors repeats on fixed blocks:

1. Every document is cut into non-overlapping reference blocks of (window + 1) // 2
   words. Any `window` words contain a whole block, so each repeat of that length has
   an anchor: a reference block of one copy that occurs in the other.
2. All rolling windows of block length probe the index of reference blocks. Blocks
   and probes travel as sorted hashes, once per bundle of documents.
3. Around each hit the match is extended: every passage of `window` words that holds
   the hit is looked up whole, and those that start at two places or more remain.
   Their union is the part of the maximal exact repeats to remove.

Copies are never paired with one another, so a passage shared by thousands of
documents costs each of them one entry.

The documents are read three times. Each bundle also sends marks of its texts, which
always return to it, so an answer never reaches other documents than those that asked.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerline.llm import corpus_keys as ck
from ledgerline.llm.text import Words, grouped, member, mix, windows, words

WINDOW = 35
# Slices of the key range for each shuffle partition; a task holds one at a time.
FINER = 4
# Texts hashed at once; the arrays for their words and windows need many times their room.
TEXT_BYTES = 4 << 20

# Anchors are only candidates, so 48 of their 64 bits travel.
_ANCHOR = ~np.uint64(0xFFFF)
_MANY, _REFERENCE = 1, 2


def _mark(text: Words) -> np.ndarray:
    """A key that stands for these texts."""
    return mix(np.array([zlib.crc32(text.data) << 32 | zlib.crc32(text.bounds)], np.uint64)) & _ANCHOR


def _check_mark(text: Words, told: np.ndarray) -> None:
    if not member(_mark(text), told)[0]:
        raise RuntimeError("the input gave other rows when it was read again; write it to a table first")


def _anchors(text: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    starts, hashes = windows(text, (window + 1) // 2)
    return starts, hashes & _ANCHOR


def _parts(batch: pa.RecordBatch, text: str) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """The documents of a bundle with their words, a few megabytes at a time."""
    for part in ck.pieces(iter([batch]), text, TEXT_BYTES):
        yield part, words(part.column(text))


def _blocks(text: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct window hashes, noting whether one occurs twice and whether it is a reference block, and the texts' mark."""
    starts, keys = _anchors(text, window)
    within = starts - np.repeat(text.first[:-1], text.counts)[starts]
    aligned = within % ((window + 1) // 2) == 0
    notes = np.where(aligned, _REFERENCE, 0).astype(np.uint8)
    return _united(np.append(keys, _mark(text)), np.append(notes, np.uint8(_MANY | _REFERENCE)))


def _united(keys: np.ndarray, notes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, sorted, with all its notes; one that came twice is noted as such."""
    order, runs = grouped(keys)
    notes = np.bitwise_or.reduceat(notes[order], runs)
    notes[np.diff(runs, append=len(keys)) > 1] |= _MANY
    return keys[order[runs]], notes


def _probe(batch: pa.RecordBatch, text: str, window: int) -> tuple[np.ndarray, np.ndarray]:
    """What a bundle asks about: its distinct window hashes with their notes."""
    found = [_blocks(own, window) for _, own in _parts(batch, text)]
    keys, notes = (np.concatenate(x) for x in zip(*found, strict=True))
    del found
    return _united(keys, notes)


def _hits(keys: np.ndarray, notes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys that occur at two places at least, one of them a reference block."""
    order, runs = grouped(keys)
    back = np.zeros(len(keys), bool)
    if len(keys):
        sizes = np.diff(runs, append=len(keys))
        either = np.bitwise_or.reduceat(notes[order], runs)
        back[order] = np.repeat(((sizes > 1) | (either & _MANY > 0)) & (either & _REFERENCE > 0), sizes)
    return back, notes


def _repeats(keys: np.ndarray, notes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return ck.totals(keys, notes) > 1, notes


def _around(text: Words, window: int, anchors: np.ndarray) -> np.ndarray:
    """Hashes of all passages of full length that hold a hit."""
    starts, keys = _anchors(text, window)
    hit = np.zeros(len(text.hashes) + 1, np.int64)
    hit[starts[member(keys, anchors)] + 1] = 1
    hits_before = np.cumsum(hit)
    starts, hashes = windows(text, window)
    last = np.minimum(starts + window - (window + 1) // 2 + 1, len(hits_before) - 1)
    found = hits_before[last] > hits_before[starts]
    return hashes[found]


def kept_bytes(text: Words, gone: np.ndarray, single_spaces: bool) -> tuple[np.ndarray, np.ndarray]:
    """The text without some of its words, as bytes and each document's bounds in them.

    With `single_spaces` the other words are joined by one space; otherwise the text
    stays as it was, and each removed word goes with the white space after it.
    """
    data, bounds = text.data, text.bounds
    change = np.zeros(len(data) + 1, np.int8)
    if single_spaces:
        stay = np.flatnonzero(~gone)
        change[text.starts[stay]] += 1
        change[text.ends[stay]] -= 1
        keep = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
        of = text.documents()[stay]
        inner = text.ends[stay[:-1][of[1:] == of[:-1]]]
        data = data.copy()
        data[inner], keep[inner] = 32, True
    else:
        removed = np.flatnonzero(gone)
        after = np.append(text.starts, len(data))[removed + 1]
        after = np.minimum(after, bounds[1:][text.documents()[removed]])
        np.add.at(change, text.starts[removed], 1)
        np.add.at(change, after, -1)
        keep = ~np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    return data[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def _covered(text: Words, window: int, repeats: np.ndarray) -> np.ndarray:
    """Which words lie in a repeated passage."""
    _check_mark(text, repeats)
    starts, hashes = windows(text, window)
    starts = starts[member(hashes, repeats)]
    change = np.zeros(len(text.hashes) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    return np.cumsum(change[:-1]) > 0


def _repeated(docs: DataFrame, text: str, window: int) -> DataFrame:
    """Hashes of all passages that start at two places or more, for each bundle that holds them."""
    if window < 2:
        raise ValueError("window must be at least 2 words")
    slices = FINER * ck.slices_of(docs)

    def extend(bundle: int, batch: pa.RecordBatch, anchors: np.ndarray, _: np.ndarray) -> pa.RecordBatch:
        found = []
        for _, own in _parts(batch, text):
            _check_mark(own, anchors)
            # Twice, so that the mark returns like a repeat.
            found += [_around(own, window, anchors), _mark(own), _mark(own)]
        hashes = np.concatenate(found)
        del found
        order, runs = grouped(hashes)
        counts = np.minimum(np.diff(runs, append=len(hashes)), 2).astype(np.uint8)
        return ck.entry_rows(bundle, hashes[order[runs]], counts, slices)

    probes = ck.ask(docs, text, lambda batch: _probe(batch, text, window), slices)
    hits = ck.answer(probes, "u1", _hits)
    return ck.answer(ck.tell(docs, text, hits, "u1", ck.ENTRIES, extend), "u1", _repeats)


def _each_part(batch: pa.RecordBatch, text: str, use: Callable[[pa.RecordBatch, Words], pa.RecordBatch]) -> pa.RecordBatch:
    """What `use` makes of a bundle's documents."""
    done = pa.Table.from_batches([use(part, own) for part, own in _parts(batch, text)])
    return done.combine_chunks().to_batches()[0]


def repeated_words(docs: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document, its words, those in repeated passages, and a digest of what would be left.

    Returns doc_id, n_words, n_removed and kept_sha256: the SHA-256 of the words left,
    joined by one space. A repeat within one document counts, also when the two copies
    overlap. Documents that are null, empty or shorter than `window` keep all their
    words; rows that repeat a document are documents of their own. Other columns are
    not read.
    """
    docs = docs.select(doc_id, text)

    def digest(batch: pa.RecordBatch, own: Words, repeats: np.ndarray) -> pa.RecordBatch:
        gone = _covered(own, window, repeats)
        data, bounds = kept_bytes(own, gone, single_spaces=True)
        data = data.tobytes()
        removed = np.concatenate([[0], np.cumsum(gone)])[own.first]
        return pa.RecordBatch.from_arrays([
            batch.column(doc_id), pa.array(own.counts, pa.int64()), pa.array(np.diff(removed), pa.int64()),
            pa.array([hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.string()),
        ], [doc_id, "n_words", "n_removed", "kept_sha256"])

    schema = f"`{doc_id}` {docs.schema[doc_id].dataType.simpleString()}, n_words long, n_removed long, kept_sha256 string"
    return ck.tell(docs, text, _repeated(docs, text, window), "u1", schema, lambda _, batch, repeats, __: _each_part(
        batch, text, lambda part, own: digest(part, own, repeats)))


def drop_repeats(docs: DataFrame, window: int = WINDOW, text: str = "text") -> DataFrame:
    """The documents with repeated passages cut out of the text; all columns stay, and null stays null.

    A removed word takes the white space after it along; a document without repeats
    keeps its text to the byte.
    """

    def cut(batch: pa.RecordBatch, own: Words, repeats: np.ndarray) -> pa.RecordBatch:
        column = batch.column(text)
        data, bounds = kept_bytes(own, _covered(own, window, repeats), single_spaces=False)
        left = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data))
        left = pc.if_else(column.is_null(), pa.scalar(None, pa.large_string()), left)
        at = batch.schema.get_field_index(text)
        return batch.set_column(at, text, left.cast(column.type))

    return ck.tell(docs, text, _repeated(docs, text, window), "u1", docs.schema, lambda _, batch, repeats, __: _each_part(
        batch, text, lambda part, own: cut(part, own, repeats)))
