"""Vectorized word splitting and hashing of Arrow text batches.

Words are found on the UTF-8 bytes of many texts at once and represented by 64-bit hashes, so
that a batch of millions of words costs a few numpy passes and no Python strings. Two different
words share a hash with a probability near n^2 / 2^65 for n distinct words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Upper-case ASCII letters become lower-case; every other byte stays.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Words between ASCII white space: [^\x20\x09-\x0D]+
NOT_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
# Words of letters, digits and everything beyond ASCII: [^\x00-\x2F\x3A-\x60\x7B-\x7F]+ once lower-cased
ALPHANUMERIC = np.array([b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 for b in range(256)])

_K1, _K2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
TAIL = np.array([0] + [(1 << (8 * n)) - 1 for n in range(1, 9)], dtype=np.uint64)
SLICE_BYTES, SLICE_ROWS = 4 << 20, 1 << 16
MASK48 = np.uint64((1 << 48) - 1)


@dataclass
class Words:
    """Words of a run of texts: hash, byte range in ``data``, and where each text's words begin."""

    data: bytes
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def texts(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over the whole result."""
    h = (h ^ (h >> np.uint64(32))) * _K1
    h = (h ^ (h >> np.uint64(29))) * _K2
    return h ^ (h >> np.uint64(32))


def split_words(texts: list[bytes], word_bytes: np.ndarray = NOT_SPACE, lower: bool = True) -> Words:
    """Lower-case A-Z (if asked) and find the maximal runs of ``word_bytes`` in every text.

    A space must not be a word byte: it separates neighbouring texts.
    """
    data = b" ".join(texts) + b" " * 9
    if lower:
        data = data.translate(LOWER)
    raw = np.frombuffer(data, np.uint8)
    inside = word_bytes[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[0::2], edges[1::2]
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    return Words(data, hash_ranges(data, starts, ends), starts, ends, np.searchsorted(starts, begins))


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges eight bytes at a time; ranges that are done drop out of later rounds."""
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    length = ends - starts
    out = length.astype(np.uint64) * _K2
    left, at = length, starts
    live = None
    while len(at):
        part = mix((out if live is None else out[live]) ^ (eight[at] & TAIL[np.minimum(left, 8)]))
        if live is None:
            out = part
            live = np.flatnonzero(left > 8)
            left, at = left[live] - 8, at[live] + 8
        else:
            out[live] = part
            more = left > 8
            live, left, at = live[more], left[more] - 8, at[more] + 8
    return out


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of every run of ``size`` words; a text with fewer words gives one run.

    Runs are in text order and may repeat. A text without words gives none.
    """
    h, first, counts = words.hashes, words.first, words.counts
    n = len(h)
    text = words.texts()
    run = mix(h + np.uint64(size))
    for j in range(1, size):
        run[: max(0, n - j)] = mix(run[: max(0, n - j)] * _K1 + h[j:])
    room = first[1:][text] - np.arange(n) >= size if n else np.zeros(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        for i in short:
            value = mix(np.array([counts[i]], np.uint64))
            for k in range(first[i], first[i + 1]):
                value = mix(value * _K1 + h[k])
            run[first[i]] = value[0]
        room[first[:-1][short]] = True
    return text[room], run[room]


def distinct_per_text(text: np.ndarray, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 48-bit ends of each text's values in ascending order, and the offsets of the ``n`` texts.

    One sort of 64-bit numbers (text index above, value below) serves all texts of a slice,
    which may have up to 65,536 of them.
    """
    both = np.sort((text.astype(np.uint64) << np.uint64(48)) | (values & MASK48))
    if len(both):
        both = both[np.concatenate(([True], both[1:] != both[:-1]))]
    return both & MASK48, np.searchsorted(both, np.arange(n, dtype=np.uint64) << np.uint64(48)).tolist() + [len(both)]


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut a batch into runs of rows of about ``limit`` text bytes, with the texts as UTF-8 (null: empty)."""
    values = batch.column(batch.schema.get_field_index(column))
    start = 0
    while start < len(values):
        texts, size, stop = [], 0, start
        while stop < len(values) and stop - start < SLICE_ROWS and (size < limit or stop == start):
            value = values[stop]
            buffer = value.as_buffer() if value.is_valid else None
            texts.append(buffer.to_pybytes() if buffer is not None else b"")
            size += len(texts[-1]) + 1
            stop += 1
        yield batch.slice(start, stop - start), texts
        start = stop
