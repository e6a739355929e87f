"""Suffix sorting by induction, with common-prefix lengths, for text that fits in memory.

The suffixes that start a rise after a fall (the leftmost smaller ones) are ordered first; from them
the order of all others follows in one pass over the characters upwards and one downwards. Each
character has a queue of suffixes, filled in order, whose entries carry the number of characters
they share with the entry before. Large parts of queues wait in temporary files until they are read;
the text and a few numbers for each of its characters stay in memory.
"""

from __future__ import annotations

import tempfile

import numpy as np

ALPHABET = 257  # separator 0, bytes + 1
DEPTH = 128  # suffixes that share this many characters may come in any order
SPOOL_BYTES = 1 << 20


class Queue:
    """(suffix, common prefix) entries of one character, in order; chunks beyond a bound go to a file."""

    def __init__(self):
        self.chunks, self.file, self.read = [], None, 0

    def push(self, suffixes: np.ndarray, shared: np.ndarray) -> None:
        chunk = np.stack([suffixes, shared])
        if chunk.nbytes >= SPOOL_BYTES:
            if self.file is None:
                self.file = tempfile.TemporaryFile()
            at = self.file.seek(0, 2)
            self.file.write(chunk.tobytes())
            chunk = (at, chunk.nbytes)
        self.chunks.append(chunk)

    def _load(self, chunk) -> np.ndarray:
        if isinstance(chunk, tuple):
            self.file.seek(chunk[0])
            return np.frombuffer(self.file.read(chunk[1]), np.int64).reshape(2, -1)
        return chunk

    def fresh(self):
        """Chunks not yet taken, including those pushed meanwhile."""
        while self.read < len(self.chunks):
            self.read += 1
            yield self._load(self.chunks[self.read - 1])

    def all(self) -> np.ndarray:
        return np.concatenate([np.zeros((2, 0), np.int64), *map(self._load, self.chunks)], axis=1)


class _Pass:
    """Hands suffixes to the queue of the character before them and tracks common prefixes."""

    def __init__(self, text: np.ndarray, wanted: np.ndarray):
        self.text, self.wanted = text, wanted
        self.queues = [Queue() for _ in range(ALPHABET)]
        self.lowest = np.full(ALPHABET, -1, np.int64)  # shared since the last entry; -1: no entry yet

    def take(self, suffixes: np.ndarray, shared: np.ndarray) -> None:
        before = np.maximum(suffixes - 1, 0)
        usable = np.flatnonzero((suffixes > 0) & self.wanted[before])
        target = self.text[before[usable]]
        order = np.argsort(target, kind="stable")
        usable, target = usable[order], target[order]
        cuts = np.flatnonzero(np.diff(target)) + 1
        after = np.minimum(self.lowest, shared.min())
        for own in np.split(usable, cuts) if len(usable) else []:
            c = self.text[suffixes[own[0]] - 1]
            common = np.minimum.reduceat(shared[: own[-1] + 1], np.concatenate(([0], own[:-1] + 1)))
            common[0] = min(common[0], self.lowest[c])
            self.queues[c].push(suffixes[own] - 1, common + 1)
            rest = shared[own[-1] + 1 :]
            after[c] = rest.min() if len(rest) else 1 << 40
        self.lowest = after


def _flip(entries: np.ndarray) -> np.ndarray:
    """Entries in opposite order; the first one's common prefix is left to the caller."""
    return np.stack([entries[0, ::-1], np.roll(entries[1, ::-1], 1)])


def _induce(text: np.ndarray, smaller: np.ndarray, runs: np.ndarray, seeds: np.ndarray, shared: np.ndarray):
    """Yield (suffixes, shared with the one before) for each character, given its ordered seeds."""
    up, cut = _Pass(text, ~smaller), np.searchsorted(text[seeds], np.arange(ALPHABET + 1))
    for c in range(ALPHABET):
        last = None
        for chunk in up.queues[c].fresh():
            up.take(*chunk)
            last = chunk[0, -1]
        own = slice(cut[c], cut[c + 1])
        if cut[c] < cut[c + 1]:
            common = shared[own].copy()
            common[0] = 0 if last is None else min(runs[last], runs[seeds[cut[c]]])
            up.take(seeds[own], common)
    down = _Pass(text, smaller)
    for c in reversed(range(ALPHABET)):
        last = None
        for chunk in down.queues[c].fresh():
            down.take(*chunk)
            last = chunk[0, -1]
        larger = _flip(up.queues[c].all())
        if larger.shape[1]:
            larger[1, 0] = 0 if last is None else min(runs[last], runs[larger[0, 0]])
            down.take(*larger)
    for c in range(ALPHABET):
        first, second = up.queues[c].all(), _flip(down.queues[c].all())
        if second.shape[1]:
            second[1, 0] = min(runs[first[0, -1]], runs[second[0, 0]]) if first.shape[1] else 0
        both = np.concatenate((first, second), axis=1)
        if both.shape[1]:
            both[1, 0] = 0
            yield both


def chosen(parts, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Only the ``wanted`` suffixes of a sorted stream, with what each shares with the one before it."""
    suffixes, shared, lowest = [], [], 0
    for entries in parts:
        at = np.flatnonzero(wanted[entries[0]])
        if not len(at):
            lowest = min(lowest, entries[1].min())
            continue
        groups = np.concatenate(([0], at[:-1] + 1))
        common = np.minimum.reduceat(entries[1][: at[-1] + 1], groups)
        common[0] = min(common[0], lowest)
        rest = entries[1][at[-1] + 1 :]
        lowest = rest.min() if len(rest) else 1 << 40
        suffixes.append(entries[0][at])
        shared.append(common)
    if not suffixes:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(suffixes), np.concatenate(shared)


def sorted_suffixes(text: np.ndarray):
    """Yield all suffixes in order, one array of (suffix, shared with the one before) per character.

    ``text`` holds bytes + 1 and separators 0, and ends with a separator. Order and common prefixes
    are exact up to ``DEPTH`` characters; both may run across separators.
    """
    n = len(text)
    differs = np.append(np.flatnonzero(text[:-1] != text[1:]), n - 1)
    turn = differs[np.searchsorted(differs, np.arange(n))]
    runs = turn + 1 - np.arange(n)
    smaller = np.append(text[:-1] < text[1:], True)[turn]
    starts = smaller.copy()
    starts[0] = False
    starts[1:] &= ~smaller[:-1]
    seeds = np.flatnonzero(starts)
    sizes = np.append(np.diff(seeds) + 1, 1)

    # Order the stretches from seed to seed, and name them by rank.
    rough = seeds[np.argsort(text[seeds], kind="stable")]
    rough = np.concatenate(([n - 1], rough[rough != n - 1]))
    found, shared = chosen(_induce(text, smaller, runs, rough, np.ones(len(rough), np.int64)), starts)
    found, shared = np.concatenate(([n - 1], found[found != n - 1])), np.concatenate(([0], shared[found != n - 1]))
    size = sizes[np.searchsorted(seeds, found)]
    new = np.ones(len(found), bool)
    new[1:] = (size[1:] != size[:-1]) | (shared[1:] < size[1:])
    rank = np.empty(len(seeds), np.int64)
    rank[np.searchsorted(seeds, found)] = np.cumsum(new)
    # Order the seeds by their sequences of names; each stretch has at least one character of its own.
    step = 1
    while step < DEPTH and rank.max() < len(rank):
        following = np.append(rank[step:], np.zeros(min(step, len(rank)), np.int64))[: len(rank)]
        rank = np.unique(rank << 32 | following, return_inverse=True)[1].reshape(-1) + 1
        step *= 2
    order = seeds[np.argsort(rank, kind="stable")]
    yield from _induce(text, smaller, runs, order, _common(text, order))


def _common(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Characters that each suffix shares with the one before it, up to ``DEPTH``, four at a time."""
    padded = np.append(text.astype("<u2"), np.zeros(DEPTH + 8, "<u2"))
    four = np.ndarray(len(padded) - 3, "<u8", padded.tobytes(), strides=(2,))
    shared, live = np.zeros(len(order), np.int64), np.arange(1, len(order))
    for done in range(0, DEPTH, 4):
        a, b = np.minimum(order[live] + done, len(text)), np.minimum(order[live - 1] + done, len(text))
        differ = four[a] ^ four[b]
        equal = np.where(differ == 0, 4, 0)
        for k in (3, 2, 1):
            equal = np.where((equal == 0) & (differ & np.uint64((1 << (16 * k)) - 1) == 0), k, equal)
        shared[live] += equal
        live = live[equal == 4]
    return shared
