"""A trie over number sequences in two arrays, walked for many positions at once.

The child of state s for digit d lies at base[s] + d, if check there names s. Symbols are
written in digits of base 64, so that a state never has more than 64 children and the
arrays stay dense whatever the size of the alphabet.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BITS = 6
FAN = 1 << BITS
CROWDED = 8


@dataclass
class Trie:
    """`check` and `base` by state, and `accept`: the number of the sequence that ends there, or -1."""

    base: np.ndarray
    check: np.ndarray
    accept: np.ndarray
    digits: int

    def step(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which states can take their symbol, and the states they lead to."""
        alive = np.arange(len(states))
        for i in reversed(range(self.digits)):
            following = self.base[states] + ((symbols[alive] >> (BITS * i)) & (FAN - 1))
            there = self.check[following] == states
            alive, states = alive[there], following[there]
        return alive, states


def _edges(sequences: np.ndarray, digits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parent and digit of every node but the root, in order of parents, and each sequence's last node."""
    node = np.zeros(len(sequences), np.int64)
    parents, taken, count = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 1
    for column in sequences.T:
        rows = np.flatnonzero(column >= 0)
        for i in reversed(range(digits)):
            steps, to = np.unique(node[rows] * FAN + ((column[rows] >> (BITS * i)) & (FAN - 1)), return_inverse=True)
            node[rows] = count + to
            count += len(steps)
            parents.append(steps // FAN)
            taken.append(steps % FAN)
    return np.concatenate(parents), np.concatenate(taken), node


def build_trie(sequences: np.ndarray, symbols: int) -> Trie:
    """A trie of distinct sequences, one a row, of symbols below `symbols`; shorter ones end in -1."""
    digits = max(1, -(-max(symbols - 1, 1).bit_length() // BITS))
    parent, digit, last = _edges(sequences, digits)
    nodes = len(parent) + 1
    inner, first, fan = np.unique(parent, return_index=True, return_counts=True)

    # States with many children get a block of their own, others share what is free.
    crowded = np.flatnonzero(fan > CROWDED)
    size = FAN * (len(crowded) + 3) + 2 * len(parent)
    base, used = np.zeros(nodes, np.int64), np.zeros(size, bool)
    used[:FAN] = True
    base[inner[crowded]] = FAN * np.arange(1, len(crowded) + 1)

    def edges_of(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.cumsum(fan[chosen]) - fan[chosen]
        return np.repeat(first[chosen] - starts, fan[chosen]) + np.arange(fan[chosen].sum()), starts

    at, _ = edges_of(crowded)
    used[base[parent[at]] + digit[at]] = True
    waiting = np.flatnonzero((fan > 1) & (fan <= CROWDED))
    random, claims = np.random.default_rng(0), np.zeros(size, np.int64)
    while len(waiting):
        base[inner[waiting]] = random.integers(FAN, size - FAN, len(waiting))
        at, starts = edges_of(waiting)
        slots = base[parent[at]] + digit[at]
        claims[slots] = parent[at]
        fits = np.logical_and.reduceat(~used[slots] & (claims[slots] == parent[at]), starts)
        used[slots[np.repeat(fits, fan[waiting])]] = True
        waiting = waiting[~fits]
    single = np.flatnonzero(fan == 1)
    base[inner[single]] = np.flatnonzero(~used)[:len(single)] - digit[first[single]]

    state = np.concatenate([[0], base[parent] + digit])
    trie = Trie(np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32), digits)
    trie.base[state] = base
    trie.check[state[1:]] = state[parent]
    trie.accept[state[last]] = np.arange(len(sequences))
    return trie
