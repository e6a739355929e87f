"""Finding benchmark passages in documents by multi-pattern search (Wu-Manber).

The patterns are all windows of ten consecutive words of the benchmark items; an item with fewer
words is one shorter window. Words take the place of characters: a table keyed by the hash of the
last two words of a position tells how many words the search may skip. Where it may skip none, the
same hash selects the patterns that end in those words, and these are compared with the text word
by word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affectlab.llm.columns import append_columns, documents
from affectlab.llm.words import ALPHANUMERIC, mix, split_words

WINDOW = 10
# Benchmark text sent to the executors at once; a larger benchmark is searched in several passes.
BLOCK_BYTES = 32 << 20
TABLE_BITS = 20
LANE = 256
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _fold(windows: np.ndarray) -> np.ndarray:
    """One hash for each row of word hashes."""
    key = np.zeros(len(windows), np.uint64)
    for j in range(windows.shape[1]):
        key = mix(key * _SPREAD + windows[:, j])
    return key


def _slots(block_hashes: np.ndarray) -> np.ndarray:
    return (block_hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


@dataclass
class PatternSet:
    """Distinct patterns of one length, sorted by hash, their search tables and their items."""

    length: int
    shift: np.ndarray
    suffixes: np.ndarray
    keys: np.ndarray
    patterns: np.ndarray
    item_first: np.ndarray
    items: np.ndarray

    @classmethod
    def build(cls, windows: np.ndarray, items: np.ndarray) -> PatternSet:
        length = windows.shape[1]
        block = min(2, length)
        keys, at, which = np.unique(_fold(windows), return_index=True, return_inverse=True)
        patterns = windows[at]
        shift = np.full(1 << TABLE_BITS, length - block + 1, np.int8)
        for end in range(block, length + 1):
            np.minimum.at(shift, _slots(_fold(patterns[:, end - block : end])), np.int8(length - end))
        pairs = np.unique(np.stack([which.reshape(-1), items], 1), axis=0)
        return cls(
            length, shift, np.unique(_fold(patterns[:, length - block :])), keys, patterns,
            np.searchsorted(pairs[:, 0], np.arange(len(keys) + 1)), pairs[:, 1],
        )

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start of every occurrence in a run of words, and the pattern found there.

        The run is cut into lanes whose positions move forward together, each by its own skips.
        """
        block = np.arange(1 - min(2, self.length), 1)
        at = np.arange(self.length - 1, len(words), LANE)
        stop = np.minimum(at + LANE, len(words))
        found = [np.zeros(0, np.int64)]
        while len(at):
            suffix = _fold(words[at[:, None] + block])
            skip = self.shift[_slots(suffix)]
            here = np.flatnonzero(skip == 0)
            bucket = np.searchsorted(self.suffixes, suffix[here])
            found.append(at[here[self.suffixes[np.minimum(bucket, len(self.suffixes) - 1)] == suffix[here]]])
            at = at + np.maximum(skip, 1)
            live = at < stop
            at, stop = at[live], stop[live]
        starts = np.concatenate(found) - (self.length - 1)
        windows = words[starts[:, None] + np.arange(self.length)]
        pattern = np.minimum(np.searchsorted(self.keys, _fold(windows)), len(self.keys) - 1)
        same = (self.patterns[pattern] == windows).all(axis=1)
        return starts[same], pattern[same]

    def items_of(self, pattern: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items of each pattern: position in ``pattern`` and item, one row per pair."""
        count = self.item_first[pattern + 1] - self.item_first[pattern]
        row = np.repeat(np.arange(len(pattern)), count)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        return row, self.items[self.item_first[pattern][row] + offset]


def build_patterns(texts: list[bytes]) -> list[PatternSet]:
    """Pattern sets of benchmark texts, one for each window length that occurs; items are text indices."""
    words = split_words(texts, ALPHANUMERIC)
    lengths = np.minimum(words.counts, WINDOW)
    sets = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        item = np.repeat(np.arange(len(texts)), np.where(lengths == length, words.counts - length + 1, 0))
        turn = np.arange(len(item)) - np.searchsorted(item, item)
        windows = words.hashes[(words.first[item] + turn)[:, None] + np.arange(length)]
        sets.append(PatternSet.build(windows, item))
    return sets


def find_passages(
    df: DataFrame, benchmark: DataFrame, column: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Add where benchmark passages occur in ``column`` and which items they come from.

    Adds ``n_words``, ``hit_spans`` (runs of words inside any occurrence, from ``start`` up to but
    not including ``stop``) and ``hit_items`` (ids of the items, as strings); columns with these
    names are replaced. Null and empty texts have no words and no hits. Items without words match
    nothing; an item without an id marks words but cannot be listed. Rows that repeat an item
    count once. The benchmark goes to the executors in blocks of at most ``BLOCK_BYTES`` (or one
    item), each searched in its own pass over the rows, without a shuffle.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where(
        "text is not null"
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).distinct().collect()
        df = _search_block(df, column, [r.id for r in block], [r.text.encode() for r in block], again=k > 0)
    return df


def _search_block(df: DataFrame, column: str, ids: list[str | None], texts: list[bytes], again: bool) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast((ids, build_patterns(texts)))

    def compute(texts: list[bytes], rows: pa.RecordBatch) -> list[pa.Array]:
        ids, sets = shared.value
        words = split_words(texts, ALPHANUMERIC)
        text_of, n = words.texts(), len(texts)
        edge = np.zeros(len(words.hashes) + 1, np.int64)
        listed = [set() for _ in texts]
        if again:
            for i, (spans, before) in enumerate(zip(rows["hit_spans"].to_pylist(), rows["hit_items"].to_pylist())):
                listed[i].update(before)
                for span in spans:
                    edge[words.first[i] + span["start"]] += 1
                    edge[words.first[i] + span["stop"]] -= 1
        for patterns in sets:
            start, pattern = patterns.search(words.hashes)
            within = text_of[start] == text_of[start + patterns.length - 1]
            start, pattern = start[within], pattern[within]
            np.add.at(edge, start, 1)
            np.add.at(edge, start + patterns.length, -1)
            seen = np.unique(np.stack([text_of[start], pattern], 1), axis=0)
            row, item = patterns.items_of(seen[:, 1])
            for i, j in zip(seen[row, 0].tolist(), item.tolist()):
                if ids[j] is not None:
                    listed[i].add(ids[j])
        hit = np.cumsum(edge[:-1]) > 0
        begins = hit & np.concatenate(([True], ~hit[:-1] | (text_of[1:] != text_of[:-1])))[: len(hit)]
        ends = hit & np.concatenate((~hit[1:] | (text_of[1:] != text_of[:-1]), [True]))[: len(hit)]
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
        base = words.first[text_of[begins]]
        spans = pa.StructArray.from_arrays(
            [pa.array((begins - base).astype(np.int32)), pa.array((ends + 1 - base).astype(np.int32))], ["start", "stop"]
        )
        offsets = np.searchsorted(text_of[begins], np.arange(n + 1)).astype(np.int32)
        return [
            pa.array(words.counts.astype(np.int64)),
            pa.ListArray.from_arrays(pa.array(offsets), spans),
            pa.array([sorted(x) for x in listed], pa.list_(pa.string())),
        ]

    added = "n_words long, hit_spans array<struct<start:int,stop:int>>, hit_items array<string>"
    return append_columns(df, column, added, compute)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie inside a benchmark passage, and the benchmark items found."""
    found = find_passages(
        documents(spark, root).select("doc_id", "text"), spark.read.parquet(f"{root}/benchmark.parquet")
    )
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("hit_items"), ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
