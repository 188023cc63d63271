"""Find documents that hold items of a benchmark, also when some of their words were replaced.

Spaced seeds: a mask slides over the words and hashes only the positions it marks, so a
replaced word under an ignored position leaves the hash as it was. Hashes of documents
and benchmark are joined; each hit fixes how an item would lie in the document, and the
whole overlap is then compared word by word.

The seeds are all ways to choose three of five neighbouring words. Cut an item into fives:
if over two words of each stand in place on average, some five has three, and a seed hits.
With MATCHED that holds for every item of up to REACH words, whichever words were replaced, and
for every passage of LONG_ITEM words of a longer one. Only matches strewn more thinly than
that over a longer item can be missed.

The benchmark is taken in blocks of a bounded size, each of which goes to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import corpus_keys as ck
from ledgerline.llm.text import Words, grouped, member, mix, words

# 1: the word counts; 0: any word may stand there.
SEEDS = ("111", "1101", "1011", "11001", "10101", "10011")
# An item leaked when so many of its words stand in place; of a long item, that share of LONG_ITEM words.
MATCHED = 0.6
LONG_ITEM = 50
# Those words have to lie within so many in a row.
REACH = 70
BLOCK_BYTES = 16 << 20
# About so many hits or words are looked at together.
TOGETHER = 1 << 22

_STEPS = mix(np.arange(1, 4097, dtype=np.uint64)) | np.uint64(1)


def _seed_hashes(text: Words, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Start words of all places in one document where the mask fits, and the hashes there."""
    n = max(0, len(text.hashes) - len(mask) + 1)
    total = np.zeros(n, np.uint64)
    for at in (i for i, mark in enumerate(mask) if mark == "1"):
        total += text.hashes[at:at + n] * _STEPS[at]
    end = np.repeat(text.first[1:], text.counts)[:n]
    starts = np.flatnonzero(np.arange(n) + len(mask) <= end)
    return starts, mix(total[starts] ^ np.uint64(int("1" + mask, 2) & 0xFFFFFFFFFFFFFFFF))


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers start, start + 1, ... of each range, one range after another."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def _least(matched: float, counts: np.ndarray) -> np.ndarray:
    """How many words of items with so many words have to stand in place."""
    return np.ceil(matched * np.minimum(counts, LONG_ITEM))


def _choices(words: int, chosen: int) -> set[str]:
    """Masks for all ways to choose some of an item's words."""
    return {"".join("01"[i in marks] for i in range(marks[0], marks[-1] + 1)) for marks in combinations(range(words), chosen)}


def _parts(sizes: np.ndarray) -> list[slice]:
    """Consecutive ranges whose sizes add up to about TOGETHER."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // TOGETHER)) + 1
    return [slice(a, b) for a, b in zip([0, *cuts], [*cuts, len(sizes)], strict=True)]


class Benchmark:
    """A block of benchmark items with the index of its seeds."""

    def __init__(self, texts: list[str | None], seeds: tuple[str, ...], matched: float) -> None:
        self.text = words(pa.array(texts, pa.string()), lower=True)
        self.matched = matched
        # Items that may leak with fewer words than a seed marks have masks of their own.
        marked = min(mask.count("1") for mask in seeds)
        lengths = np.unique(self.text.counts[self.text.counts > 0])
        few = {int(n): max(1, int(_least(matched, n))) for n in lengths if n < min(map(len, seeds)) or _least(matched, n) < marked}
        masks = {mask: set(lengths.tolist()) - set(few) for mask in seeds}
        for n, chosen in few.items():
            for mask in _choices(n, chosen):
                masks.setdefault(mask, set()).add(n)
        self.masks = sorted(mask for mask, fitting in masks.items() if fitting)
        own, keys, starts = self.text.documents(), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for mask in self.masks:
            at, hashes = _seed_hashes(self.text, mask)
            fits = np.isin(self.text.counts, list(masks[mask]))[own[at]]
            keys.append(hashes[fits])
            starts.append(at[fits])
        order, runs = grouped(np.concatenate(keys))
        self.places = np.concatenate(starts)[order]
        self.runs = np.append(runs, len(order)).astype(np.int64)
        self.keys = np.concatenate(keys)[order[runs]]

    def overlaps(self, text: Words) -> tuple[np.ndarray, ...]:
        """Document, item, first word in the document and words in place of each leak; once for each pair."""
        found, document_of, item_of = [np.zeros((4, 0), np.int64)], text.documents(), self.text.documents()
        for mask in self.masks:
            starts, hashes = _seed_hashes(text, mask)
            hit = member(hashes, self.keys)
            starts, at = starts[hit], np.searchsorted(self.keys, hashes[hit])
            many = self.runs[at + 1] - self.runs[at]
            for part in _parts(many):
                places = np.repeat(starts[part], many[part])
                items = self.places[_ragged(self.runs[at[part]], many[part])]
                document, item = document_of[places], item_of[items]
                shift = places - (items - self.text.first[item])
                order, runs = grouped(mix(shift.astype(np.uint64) ^ mix((document << 32 | item).astype(np.uint64))))
                once = order[runs]
                for some in _parts(self.text.counts[item[once]]):
                    found.append(self._leaks(text, document[once[some]], item[once[some]], shift[once[some]]))
        document, item, low, count = np.concatenate(found, axis=1)
        order = np.lexsort((low, -count, item, document))
        document, item, low, count = document[order], item[order], low[order], count[order]
        new = np.ones(len(order), bool)
        new[1:] = (document[1:] != document[:-1]) | (item[1:] != item[:-1])
        return document[new], item[new], (low - text.first[document])[new], count[new]

    def _leaks(self, text: Words, document: np.ndarray, item: np.ndarray, shift: np.ndarray) -> np.ndarray:
        """Document, item, first word and words in place, of those items that leaked where they would begin at `shift`."""
        low = np.maximum(shift, text.first[document])
        high = np.minimum(shift + self.text.counts[item], text.first[document + 1])
        mine, theirs = _ragged(low, high - low), _ragged(self.text.first[item] + low - shift, high - low)
        same = np.concatenate([[0], np.cumsum(text.hashes[mine] == self.text.hashes[theirs])])
        ends = np.cumsum(high - low)
        count = same[ends] - same[ends - (high - low)]
        best, long = count.copy(), np.flatnonzero(high - low > REACH)
        if len(long):
            # Of a long item, the fullest REACH words in a row decide, or chance matches would add up over its length.
            within = np.append(same[REACH:] - same[:-REACH], 0)
            begin = (ends - (high - low))[long]
            ranges = np.stack([begin, ends[long] - REACH + 1], axis=1).ravel()
            best[long] = np.maximum.reduceat(within, ranges)[::2]
        leaked = best >= _least(self.matched, self.text.counts[item])
        return np.stack([document[leaked], item[leaked], low[leaked], count[leaked]])


def leaked_items(
    docs: DataFrame, benchmark: DataFrame, matched: float = MATCHED, seeds: tuple[str, ...] = SEEDS,
    doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """One row for each document and benchmark item found in it.

    Returns doc_id, item_id, start_word (where in the document), item_words and
    matched_words. Of an item of over LONG_ITEM words, `matched` x LONG_ITEM have to
    stand in place within some REACH words in a row. Words are compared in lower case (A-Z), and texts of any
    length whole. Null and empty texts on either side match nothing, an empty table gives an
    empty result, and a repeated row counts again. Other columns are not read.
    """
    docs = docs.select(doc_id, text)
    items = benchmark.select(F.col(item_id).alias("item"), F.col(item_text).alias("words")).where("words is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("words")), F.lit(0))).first()[0]
    blocks = int(size) // BLOCK_BYTES + 1
    kinds = docs.schema[doc_id].dataType.simpleString(), items.schema["item"].dataType.simpleString()

    def search(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block).orderBy("item").collect()
        known = Benchmark([row.words for row in rows], seeds, matched)
        names = [row.item for row in rows]
        sent = docs.sparkSession.sparkContext.broadcast((known, names))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, names = sent.value
            for _, batch in ck.named_pieces(batches, text):
                document, item, start, count = known.overlaps(words(batch.column(text), lower=True))
                yield pa.RecordBatch.from_arrays([
                    batch.column(doc_id).take(pa.array(document)), pa.array(names).take(pa.array(item)) if names else pa.nulls(0),
                    pa.array(start), pa.array(known.text.counts[item]), pa.array(count),
                ], ["doc_id", "item_id", "start_word", "item_words", "matched_words"])

        return docs.mapInArrow(find, f"doc_id {kinds[0]}, item_id {kinds[1]}, start_word long, item_words long, matched_words long")

    return reduce(DataFrame.union, map(search, range(blocks)))
