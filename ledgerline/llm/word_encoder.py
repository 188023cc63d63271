"""Encode many separate strings with a public tokenizer, each exactly as the library encodes it alone.

The strings of a batch go through the tokenizer in one text, parted by one of its own
special tokens, which it always cuts out first; that avoids one result object for
each string. Encoders are kept in a Python worker, as loading one takes a while.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledgerline.llm.text import grouped, words

PARTS = 5_000
CACHED_WORDS = 2_000_000


def tokenizer_path(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load(definition: str) -> Tokenizer:
    """A tokenizer from its JSON definition, which travels with the job so that executors need no file."""
    return Tokenizer.from_str(definition)


@lru_cache(maxsize=4)
def special_strings(definition: str) -> dict[str, int]:
    return {token.content: i for i, token in load(definition).get_added_tokens_decoder().items()}


def encode_each(definition: str, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in one array, and the number of ids of each text."""
    tokenizer, special = load(definition), special_strings(definition)
    plain = [s for s, i in special.items() if not any(
        getattr(tokenizer.get_added_tokens_decoder()[i], flag) for flag in ("lstrip", "rstrip", "single_word", "normalized"))]
    ids, counts = [], []
    for start in range(0, len(texts), PARTS):
        part = texts[start:start + PARTS]
        joined = plain[0].join(part) if plain else ""
        if plain and joined.count(plain[0]) == len(part) - 1:
            found = np.array(tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
            cuts = np.flatnonzero(found == special[plain[0]])
            if len(cuts) == len(part) - 1:
                ids.append(np.delete(found, cuts))
                counts.append(np.diff(np.concatenate([[-1], cuts, [len(found)]])) - 1)
                continue
        for one in part:
            own = tokenizer.encode(one, add_special_tokens=False).ids
            ids.append(np.array(own, np.uint32))
            counts.append(np.array([len(own)]))
    return np.concatenate([np.zeros(0, np.uint32), *ids]), np.concatenate([np.zeros(0, np.int64), *counts]).astype(np.int64)


class WordEncoder:
    """Ids of whole texts, for tokenizers that drop white space and treat each word by itself.

    Each distinct word is encoded once in a Python worker and then looked up by its
    64-bit hash; beyond CACHED_WORDS the store starts anew, so memory stays bounded.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self.forget()

    def forget(self) -> None:
        self.keys, self.at, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.again = np.zeros(0, bool)

    def keep_common(self) -> None:
        """Forget all words but those that more than one batch held: few, yet most of what other texts will need."""
        counts = self.counts[self.again]
        starts = np.cumsum(counts) - counts
        self.ids = self.ids[np.arange(counts.sum()) + np.repeat(self.at[self.again] - starts, counts)]
        self.keys, self.at, self.counts, self.again = self.keys[self.again], starts, counts, self.again[self.again]

    def _learn(self, text, order: np.ndarray, runs: np.ndarray, keys: np.ndarray) -> None:
        from ledgerline.llm.text import member

        new = ~member(keys, self.keys)
        if len(self.keys) + new.sum() > CACHED_WORDS and len(self.keys):
            self.forget()
            new[:] = True
        self.again[np.searchsorted(self.keys, keys[~new])] = True
        first = order[runs[new]]
        data = text.data.tobytes()
        parts = [data[a:b].decode() for a, b in zip(text.starts[first], text.ends[first], strict=True)]
        ids, counts = encode_each(self.definition, parts)
        at = len(self.ids) + np.cumsum(counts) - counts
        merged = np.concatenate([self.keys, keys[new]])
        rank = np.argsort(merged, kind="stable")
        self.keys, self.at = merged[rank], np.concatenate([self.at, at])[rank]
        self.counts = np.concatenate([self.counts, counts])[rank]
        self.again = np.concatenate([self.again, np.zeros(len(counts), bool)])[rank]
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, column: pa.Array, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a text column, with `end` after each text, and each text's bounds in them; null is empty."""
        text = words(column)
        order, runs = grouped(text.hashes)
        keys = text.hashes[order[runs]]
        self._learn(text, order, runs, keys)
        place = np.empty(len(order), np.int64)
        place[order] = np.repeat(np.searchsorted(self.keys, keys), np.diff(runs, append=len(order)))
        counts = self.counts[place]
        before = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.arange(before[-1]) + np.repeat(self.at[place] - before[:-1], counts)]
        bounds = before[text.first]
        if end is not None:
            ids = np.insert(ids, bounds[1:], end)
            bounds = bounds + np.arange(len(bounds))
        return ids.astype(np.uint32), bounds


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """This worker's encoder for a tokenizer."""
    if special_strings(definition) and any(c.isspace() for s in special_strings(definition) for c in s):
        raise ValueError("special tokens with white space can't be encoded word by word")
    return WordEncoder(definition)
