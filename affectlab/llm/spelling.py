"""Grouping the spelling variants of a vocabulary: words one inserted, deleted or replaced letter apart.

Letter pairs are ranked by how few words hold them. A word's prefix is its three rarest pairs, and its
pivots are two of these that do not overlap, chosen by dynamic programming to be as rare as possible.
One edit spoils at most one pivot. So, of two near words, the one whose prefix ends earlier in the
ranking has a pivot that stands in the prefix of the other, and everything on one side of it is equal
in both, which also fixes its position. The index is keyed by the pair together with that side. Words
that meet there are compared by a letter-pair signature and then letter by letter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affectlab.llm.columns import stored
from affectlab.llm.words import mix

PREFIX = 3
SLOTS = 1 << 16
# Comparisons of one key in one task; a key with more is split.
COMPARED = 1 << 30
GROUP_ROWS, CHUNK, WIDE = 150_000, 1 << 21, 32


class Letters:
    """The code points of many words, and their letter pairs."""

    def __init__(self, words: pa.Array):
        texts = words.to_pylist()
        self.points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.uint64)
        self.lengths = np.array([len(t) for t in texts], np.int64)
        self.first = np.concatenate(([0], np.cumsum(self.lengths)))
        inner = np.ones(len(self.points), bool)
        inner[self.first[1:] - 1] = False
        self.at = np.flatnonzero(inner)
        self.word = np.repeat(np.arange(len(texts)), self.lengths - 1)
        self.place = self.at - self.first[self.word]
        self.pairs = self.points[self.at] << np.uint64(21) | self.points[self.at + 1]
        self.slots = (mix(self.pairs) >> np.uint64(48)).astype(np.int64)


def pair_frequencies(words: DataFrame) -> np.ndarray:
    """How many letter pairs of the vocabulary fall into each of ``SLOTS`` hash slots."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            if len(batch):
                total += np.bincount(Letters(batch["word"]).slots, minlength=SLOTS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["slot", "n"])

    found = words.select("word").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(SLOTS, np.int64)
    out[found["slot"].to_numpy(np.int64)] = found["n"]
    return out


def choose_pivots(places: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """For each row of pairs in order of place, the two that do not overlap and cost least together."""
    rows, n = np.arange(len(places)), places.shape[1]
    best, chosen = np.full(len(places), np.inf), np.zeros((len(places), 2), np.int64)
    for j in range(1, n):
        one, which = np.full(len(places), np.inf), np.zeros(len(places), np.int64)  # the cheapest that ends before j
        for i in range(j):
            better = (places[:, j] - places[:, i] >= 2) & (costs[:, i] < one)
            one, which = np.where(better, costs[:, i], one), np.where(better, i, which)
        both = one + costs[:, j]
        better = both < best
        best = np.where(better, both, best)
        chosen[better] = np.stack([places[rows, which], places[:, j]], 1)[better]
    return chosen


def _index(words: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """(key, pivot, last, word, n): one row per pivot or prefix pair of a word and side of it."""
    ranks = np.argsort(np.argsort(frequencies, kind="stable")).astype(np.uint64)
    shared = words.sparkSession.sparkContext.broadcast((ranks, frequencies))

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            t = Letters(batch["word"])
            rank = shared.value[0][t.slots] << np.uint64(42) | t.pairs
            order = np.lexsort((t.place, rank, t.word))
            begin = np.searchsorted(t.word, np.arange(len(batch)))
            three = order[begin[:, None] + np.arange(PREFIX)]
            last = rank[three[:, -1]]
            inside = np.flatnonzero(rank <= last[t.word])  # repeats of the last pair belong to the prefix too
            three.sort(axis=1)
            pivots = choose_pivots(t.place[three], shared.value[1][t.slots[three]])
            rows = np.concatenate(((begin[:, None] + pivots).reshape(-1), inside))
            pivot = np.arange(len(rows)) < pivots.size
            word, start = t.word[rows], t.at[rows]
            index = np.arange(len(t.points)) - np.repeat(t.first[:-1], t.lengths)
            back = np.repeat(t.lengths, t.lengths) - index
            sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(t.points + (i.astype(np.uint64) << np.uint64(32)))))) for i in (index, back)]
            head = mix(sums[0][start + 2] - sums[0][t.first[word]] + np.uint64(1))
            tail = mix(sums[1][t.first[word + 1]] - sums[1][start] + np.uint64(2))
            both = np.concatenate((word, word))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate((head, tail)).view(np.int64)),
                    pa.array(np.concatenate((pivot, pivot))),
                    pa.array(last[both].view(np.int64)),
                    batch["word"].take(pa.array(both)),
                    batch["n"].take(pa.array(both)),
                ],
                names=["key", "pivot", "last", "word", "n"],
            )

    return words.mapInArrow(entries, "key long, pivot boolean, last long, word string, n long")


def _compare(group: pa.Table) -> pa.Table:
    """Near words among those that share a key: (word, near, near_n), in both directions."""
    order = np.lexsort((~group["pivot"].to_numpy(), group["key"].to_numpy()))
    key, pivot, last = (group[c].to_numpy()[order] for c in ("key", "pivot", "last"))
    words = group["word"].combine_chunks().dictionary_encode()
    own = words.indices.to_numpy()[order]
    t = Letters(words.dictionary)
    signature = np.bitwise_or.reduceat(np.uint64(1) << (mix(t.pairs) >> np.uint64(58)), np.searchsorted(t.word, np.arange(len(t.lengths))))
    n = np.zeros(len(t.lengths), np.int64)
    n[own] = group["n"].to_numpy()[order]
    begin = np.searchsorted(key, key)
    ends = np.searchsorted(key, key, "right")
    pivots_of = np.concatenate(([0], np.cumsum(pivot)))
    partners_from = begin + pivots_of[ends] - pivots_of[begin]
    rows = np.flatnonzero(pivot & (partners_from < ends))
    times = (ends - partners_from)[rows]
    found = []
    cut = np.searchsorted(np.cumsum(times), np.arange(0, int(times.sum()), CHUNK), "right") if len(rows) else []
    for a, b in zip(cut, [*cut[1:], len(rows)]):
        some, count = rows[a:b], times[a:b]
        i = np.repeat(some, count)
        j = np.arange(len(i)) + np.repeat(partners_from[some] - np.cumsum(count) + count, count)
        kept = (np.bitwise_count(signature[own[i]] ^ signature[own[j]]) <= 4) & (last[i] <= last[j])
        u, v = own[i[kept]], own[j[kept]]
        near = _one_edit_apart(t, u, v)
        found.append(np.unique(np.minimum(u, v)[near].astype(np.int64) << 32 | np.maximum(u, v)[near]))
    pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    u, v = pairs >> 32, pairs & 0xFFFFFFFF
    both, other = np.concatenate((u, v)), np.concatenate((v, u))
    return pa.table({"word": words.dictionary.take(pa.array(both)), "near": words.dictionary.take(pa.array(other)), "near_n": n[other]})


def _one_edit_apart(t: Letters, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Whether the equal beginnings and ends of two words leave out at most one letter of the longer."""
    longer = np.maximum(t.lengths[u], t.lengths[v])
    fits = (longer - np.minimum(t.lengths[u], t.lengths[v]) <= 1) & (u != v)
    out = np.zeros(len(u), bool)
    short = np.flatnonzero(fits & (longer <= WIDE))
    column = np.arange(WIDE)
    for a in range(0, len(short), 1 << 16):
        rows = short[a : a + (1 << 16)]
        same = np.zeros(len(rows), np.int64)
        for forward in (True, False):
            sides = []
            for w in (u[rows], v[rows]):
                at = t.first[w][:, None] + column if forward else t.first[w + 1][:, None] - 1 - column
                sides.append(np.where(column < t.lengths[w][:, None], t.points[np.clip(at, 0, len(t.points) - 1)], 0))
            differ = sides[0] != sides[1]
            same += np.where(differ.any(axis=1), differ.argmax(axis=1), WIDE)
        out[rows] = same >= longer[rows] - 1
    for r in np.flatnonzero(fits & (longer > WIDE)):
        a, b = (t.points[t.first[w] : t.first[w + 1]] for w in (u[r], v[r]))
        least = min(len(a), len(b))
        heads, tails = a[:least] != b[:least], a[::-1][:least] != b[::-1][:least]
        same = sum(int(d.argmax()) if d.any() else least for d in (heads, tails))
        out[r] = same >= longer[r] - 1
    return out


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): all pairs of near words of a vocabulary (word, n), in both directions.

    Words must be distinct and have at least four letters. A pair may come more than once.
    """
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    index = stored(_index(words, pair_frequencies(words)), "spelling")
    pivots = F.count(F.when(F.col("pivot"), 1))
    crowded = index.groupBy(F.col("key").alias("hot")).agg((pivots * (F.count("*") - pivots)).alias("work")).where(F.col("work") > COMPARED)
    split = index.join(crowded, F.col("key") == F.col("hot"), "left")
    split = split.withColumn("splits", F.coalesce(F.ceil(F.col("work") / COMPARED), F.lit(1)).cast("int"))
    own = F.array(F.pmod(F.xxhash64("word"), F.col("splits")).cast("int"))
    dealt = split.withColumn("share", F.explode(F.when(F.col("pivot"), own).otherwise(F.sequence(F.lit(0), F.col("splits") - 1))))
    groups = max(parts, math.ceil(index.count() / GROUP_ROWS))
    dealt = dealt.select(F.pmod(F.xxhash64("key", "share"), F.lit(groups)).alias("deal"), "key", "pivot", "last", "word", "n")
    return dealt.groupBy("deal").applyInArrow(_compare, "word string, near string, near_n long")


def group_variants(words: DataFrame, column: str = "word", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word with enough letters and occurrences.

    ``words`` has a row per occurrence; other columns are ignored, null words left out. ``form`` is the
    near word that occurs most (of equals, the first in code-point order), if it occurs at least twice
    as often as the word; else it and ``form_n`` are null. ``root`` is reached by going from form to form,
    and the word itself if it has none. An empty table gives no rows.
    """
    if min_length < PREFIX + 1:
        raise ValueError(f"words need at least {PREFIX + 1} letters")
    counts = words.select(F.col(column).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = stored(counts.where((F.char_length("word") >= min_length) & (F.col("n") >= min_count)), "spelling")
    # A word has few near ones: at most one for each letter and place.
    gathered = near_words(vocabulary).groupBy("word").agg(F.collect_set(F.struct((-F.col("near_n")).alias("less"), "near")).alias("all"))
    best = gathered.select(F.col("word").alias("of"), F.size("all").cast("long").alias("n_near"), F.array_min("all").alias("best"))
    joined = vocabulary.join(best, F.col("word") == F.col("of"), "left")
    form = F.when(-F.col("best.less") >= 2 * F.col("n"), F.col("best"))
    formed = stored(
        joined.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), form["near"].alias("form"), (-form["less"]).alias("form_n")), "spelling"
    )
    roots = _roots(formed.where("form is not null").select("word", "form"), formed.agg(F.max("n")).first()[0] or 0, min_count)
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame, most: int, least: int) -> DataFrame:
    """(word, root) by following forms, twice as far in every round.

    Each form occurs at least twice as often as its word, which bounds the length of a chain.
    """
    roots = forms.withColumnRenamed("form", "root")
    steps = max(1, int(math.log2(max(1, most / least))))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        onward = roots.select(F.col("word").alias("at"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, F.col("root") == F.col("at"), "left").select("word", F.coalesce("next", "root").alias("root")), "spelling")
    return roots
