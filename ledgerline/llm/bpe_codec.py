"""Byte-level BPE in numpy: whole texts to token ids and back, many words at a time.

Texts are cut into pre-tokens, which merges never cross. Each distinct pre-token of a
bundle of documents is merged once: the symbols of all of them lie in one flat array, and
a round joins every word's lowest-ranked pair, found by binary search over the sorted pair
keys. Documents then gather the ids of their pre-tokens. Ids equal those of the tokenizers
library for the same definition, and nothing is shuffled.

A word of thousands of symbols would need as many rounds as it has merges. There, a pair is
joined as soon as none within the longest token's reach has a lower rank, since no other
merge can touch it before its turn.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import pre_tokenizers

from ledgerline.llm.corpus_keys import pieces
from ledgerline.llm.text import flat_bytes, grouped, span_hashes

BUNDLE_BYTES = 8 << 20
LONG_WORD = 256
NO_MERGE = np.int32(np.iinfo(np.int32).max)

LETTER, DIGIT, SPACE, OTHER = range(4)
# No letter, digit or white space lies in later planes.
CLASSED = 0x40000


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible bytes stand for themselves; the others take the characters from 256 on, in order.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Letter, digit, white space or other, as the tokenizer's own splitter sees each code point.

    Asking it matters because Unicode versions differ in which characters are letters.
    """
    split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    characters = np.array([c for c in range(CLASSED) if not 0xD800 <= c < 0xE000])
    out = np.full(CLASSED, SPACE, np.uint8)
    for kind, sample in ((LETTER, "a"), (DIGIT, "1"), (OTHER, "!")):
        probe = "".join(f"\n{sample}{chr(c)}" for c in characters)
        starts = np.zeros(len(probe) + 1, bool)
        starts[[span[0] for _, span in split.pre_tokenize_str(probe)]] = True
        out[characters[~starts[2:-1:3]]] = kind
    return out


class Codec:
    """The tables of one byte-level BPE definition."""

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        model, split, added = parts["model"], parts["pre_tokenizer"] or {}, parts["added_tokens"]
        flags = ("single_word", "lstrip", "rstrip", "normalized")
        if (
            parts["normalizer"] or model["type"] != "BPE" or model.get("ignore_merges") or split.get("type") != "ByteLevel"
            or split["add_prefix_space"] or not split["use_regex"] or any(t[f] for t in added for f in flags)
        ):
            raise ValueError("only plain byte-level BPE definitions are supported")
        vocab, byte_of = model["vocab"], {c: b for b, c in enumerate(byte_characters())}
        self.of_byte = np.array([vocab[c] for c in byte_characters()], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right = (np.array([vocab[m[i]] for m in merges], np.int64) for i in (0, 1))
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        made = np.full(len(vocab) + len(added) + 1, -1)
        made[self.merged] = np.arange(len(merges))
        if len(np.unique(self.merged)) < len(merges) or (np.maximum(made[left], made[right]) >= np.arange(len(merges))).any():
            raise ValueError("merges must make each token once, from tokens made before it")
        keys = left << 32 | right
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.special = {t["content"]: t["id"] for t in added}
        tokens = {i: bytes(map(byte_of.__getitem__, s)) for s, i in vocab.items()} | {i: s.encode() for s, i in self.special.items()}
        spelled = [tokens.get(i, b"") for i in range(max(tokens, default=-1) + 2)]
        self.ends = np.cumsum([len(s) for s in spelled])
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.longest = max(map(len, spelled))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_MERGE) if len(self.keys) else np.full(len(keys), NO_MERGE)


@lru_cache(maxsize=2)
def codec(definition: str) -> Codec:
    """This worker's tables for a definition."""
    return Codec(definition)


def pre_tokens(data: np.ndarray, edges: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where pre-tokens start, given UTF-8 bytes and the byte positions at which texts start.

    A run of letters, digits or other signs takes one plain space before it along. White
    space leaves its last character to what follows. An apostrophe that begins a run of
    signs takes a following s, t, m, d, re, ve or ll.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    kind = np.full(len(points), OTHER, np.uint8)
    known = points < CLASSED
    kind[known] = classes[points[known]]
    edge = np.zeros(len(points) + 3, bool)
    edge[np.searchsorted(at, edges)] = True
    edge[len(points):] = True

    start = edge[:len(points)].copy()
    start[1:] |= kind[1:] != kind[:-1]
    after = np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~edge[1:len(points)]) + 1
    start[after - 1] = True
    start[after] = points[after - 1] != 32

    marks = np.flatnonzero((points == ord("'")) & start & ~edge[1:len(points) + 1])
    following = np.append(points, [0, 0])
    one, two = following[marks + 1], following[marks + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.zeros(len(marks), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b)) & ~edge[marks + 2]
    taken = short | long
    end = (marks + np.where(long, 3, 2))[taken]
    start[marks[taken] + 1] = False
    start[end[end < len(points)]] = True
    return at[start]


def _lowest(rank: np.ndarray, first: np.ndarray, sizes: np.ndarray, reach: int) -> np.ndarray:
    """For each pair, the lowest rank of its word, or within reach if the word is long."""
    low = np.repeat(np.minimum.reduceat(rank, first), sizes)
    large = np.repeat(sizes > LONG_WORD, sizes)
    if large.any():
        near, step = rank[large], 1
        while step <= reach:
            wider = near.copy()
            np.minimum(wider[step:], near[:-step], out=wider[step:])
            np.minimum(wider[:-step], near[step:], out=wider[:-step])
            near, step = wider, step * 2
        low[large] = near
    return low


def merge_words(coder: Codec, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge each word's symbols until no pair has a rank; returns all symbols and each word's number."""
    word = np.repeat(np.arange(len(sizes)), sizes)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    rank = np.full(len(symbols), NO_MERGE)
    inner = np.flatnonzero(word[1:] == word[:-1])
    rank[inner] = coder.rank(symbols[inner], symbols[inner + 1])
    while len(symbols):
        first = np.flatnonzero(np.diff(word, prepend=-1))
        lengths = np.diff(first, append=len(word))
        low = _lowest(rank, first, lengths, coder.longest)
        hit = (rank == low) & (rank != NO_MERGE)
        # Equal pairs that overlap, as in "aaaa": all of them must be ready; then every other one is joined.
        runs = np.flatnonzero(np.diff(rank, prepend=-1) | (rank == NO_MERGE))
        length = np.diff(runs, append=len(rank))
        hit &= np.repeat(np.logical_and.reduceat(hit, runs), length) & ((np.arange(len(rank)) - np.repeat(runs, length)) % 2 == 0)
        at = np.flatnonzero(hit)
        symbols[at] = coder.merged[rank[at]]
        rank[at] = rank[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        changed = np.zeros(len(symbols), bool)
        changed[at] = True
        changed[at[at > 0] - 1] = True
        # A symbol that was taken in hands the change on to the one before it.
        lost = at[at > 1]
        changed[lost[~keep[lost - 1]] - 2] = True
        symbols, word, rank, changed = symbols[keep], word[keep], rank[keep], changed[keep]
        again = np.flatnonzero(changed[:-1] & (word[1:] == word[:-1]))
        rank[again] = coder.rank(symbols[again], symbols[again + 1])
        open_words = np.zeros(len(sizes), bool)
        open_words[word[rank != NO_MERGE]] = True
        stay = open_words[word]
        done.append((symbols[~stay], word[~stay]))
        symbols, word, rank = symbols[stay], word[stay], rank[stay]
    ids = np.concatenate([np.zeros(0, np.int64), *(s for s, _ in done)])
    owner = np.concatenate([np.zeros(0, np.int64), *(w for _, w in done)])
    return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(sizes))


def encode(coder: Codec, classes: np.ndarray, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a text column, and each text's bounds in them; null is empty."""
    data, bounds = flat_bytes(column)
    edges, spans = bounds[:-1], []
    if coder.special:
        names = sorted(coder.special, key=len, reverse=True)
        found = pc.fill_null(pc.match_substring_regex(column, "|".join(map(regex.escape, names))), False)
        pattern = regex.compile("|".join(map(regex.escape, names)).encode())
        for row in np.flatnonzero(found.to_numpy(zero_copy_only=False)):
            text = data[bounds[row]:bounds[row + 1]].tobytes()
            spans += [(bounds[row] + m.start(), bounds[row] + m.end()) for m in pattern.finditer(text)]
        edges = np.concatenate([edges, *[np.array(s) for s in spans]])
    starts = pre_tokens(data, edges[edges < len(data)], classes)
    if spans:
        opened, closed = np.array(spans).T
        at = np.searchsorted(opened, starts, "right") - 1
        starts = starts[(at < 0) | (starts == opened[at]) | (starts >= closed[at])]
    ends = np.append(starts[1:], len(data))[:len(starts)]
    hashes = span_hashes(data, starts, ends)
    order, runs = grouped(hashes)
    own = order[runs]
    sizes = ends[own] - starts[own]
    inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    symbols = coder.of_byte[data[np.repeat(starts[own], sizes) + inside]]
    if spans:
        # A special string is one symbol, which no merge takes in.
        chosen = np.flatnonzero(np.isin(starts[own], opened))
        first = np.cumsum(sizes) - sizes
        keep = np.ones(len(symbols), bool)
        for i in chosen:
            symbols[first[i]] = coder.special[data[starts[own[i]]:ends[own[i]]].tobytes().decode()]
            keep[first[i] + 1:first[i] + sizes[i]] = False
        symbols, sizes[chosen] = symbols[keep], 1
    ids, counts = merge_words(coder, symbols, sizes)
    place = np.empty(len(order), np.int64)
    place[order] = np.repeat(np.arange(len(runs)), np.diff(runs, append=len(order)))
    each = counts[place]
    before = np.concatenate([[0], np.cumsum(each)])
    begin = np.cumsum(counts) - counts
    out = ids[np.arange(before[-1]) + np.repeat(begin[place] - before[:-1], each)]
    return out.astype("<u4"), before[np.searchsorted(starts, bounds)]


def _binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def encode_texts(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document its id, n_tokens, and `ids`: its token ids as little-endian unsigned 32-bit integers.

    `tokenizer` is the JSON definition of a byte-level BPE tokenizer. Special strings in a
    text become their special ids; none are added. Null and empty texts have no tokens, and
    texts of any length are encoded whole. Each row stands for itself, also with an id that
    is null or repeated; other columns are left out. An empty table gives an empty result.
    """
    classes = character_classes()
    codec(tokenizer)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text, BUNDLE_BYTES):
            ids, bounds = encode(codec(tokenizer), classes, batch.column(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column(doc_id), pa.array(np.diff(bounds), pa.int64()), _binary(ids, bounds * 4)], [doc_id, "n_tokens", "ids"])

    docs = docs.select(doc_id, text)
    return docs.mapInArrow(work, f"`{doc_id}` {docs.schema[doc_id].dataType.simpleString()}, n_tokens long, ids binary")


def decode(coder: Codec, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The texts of many id lists that lie in one array; ids outside the vocabulary add nothing."""
    ids = np.minimum(ids, len(coder.ends) - 1).astype(np.int64)
    sizes = np.diff(coder.ends, prepend=0)[ids]
    before = np.concatenate([[0], np.cumsum(sizes)])
    data = coder.spelled[np.arange(before[-1]) + np.repeat(coder.ends[ids] - sizes - before[:-1], sizes)]
    cuts = before[bounds]
    inner = cuts[cuts < len(data)]
    try:
        data.tobytes().decode()
        whole = not ((data[inner] & 0xC0) == 0x80).any()
    except UnicodeDecodeError:
        whole = False
    if whole:
        return _binary(data, cuts).cast(pa.string())
    return pa.array([data[a:b].tobytes().decode(errors="replace") for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.string())


def decode_texts(encoded: DataFrame, tokenizer: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """The rows with their ids decoded to a column `text`, which takes the place of the ids.

    Special ids become their strings. Bytes that are no valid UTF-8, as when ids were cut
    within a character, become U+FFFD. A null list of ids gives an empty text.
    """
    others = [c for c in encoded.columns if c not in (ids, text)]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, ids, BUNDLE_BYTES):
            column = batch.column(ids).cast(pa.large_binary()).fill_null(b"")
            bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
            found = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]].view("<u4")
            texts = decode(codec(tokenizer), found, (bounds - bounds[0]) // 4)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), texts], [*others, text])

    schema = StructType([*encoded.select(*others).schema, StructField(text, StringType())])
    return encoded.select(*others, ids).mapInArrow(work, schema)
