"""A hashed maximum-entropy language model of a corpus, trained and applied by Spark tasks.

The probability of a word is that of its class times that of the word in its class. Classes are the
most frequent words, one each, and groups of other words with similar endings that follow the same
frequent words. A softmax over the classes has hashed features of the words before: the last one, the
last two, and two that skip words. Within a class only the word's own frequency counts, for which the
maximum-entropy solution is known: its smoothed share of the class.

Training tasks make gradient steps over their documents, and their weights are averaged. Word counts
and what they mean for each document are worked out by ranges of word hashes, so that no task and no
table for all tasks ever holds the vocabulary; only words frequent enough to burden one range are
counted in a table of fixed size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affectlab.llm.columns import documents, stored
from affectlab.llm.words import mix, split_words, text_slices

FREQUENT, SINGLE, GROUPS = 4096, 63, 16
CLASSES = 1 + SINGLE + GROUPS  # the end of a text, frequent words, groups
SHAPE_BITS, ROW_BITS, BATCH = 12, 14, 2048
SMOOTHING = 0.1
_K = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Lexicon:
    """The most frequent training words with their counts, and the group of every word ending."""

    words: np.ndarray
    counts: np.ndarray
    single: np.ndarray
    groups: np.ndarray

    def place(self, hashes: np.ndarray) -> np.ndarray:
        """Index among the frequent words, or -1."""
        if not len(self.words):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, -1)


class Tokens:
    """Words of a run of texts, each followed by an end, with classes and feature rows."""

    def __init__(self, texts: list[bytes], lexicon: Lexicon):
        words = split_words(texts)
        self.texts, self.words, self.hashes = len(texts), words.texts(), words.hashes
        eight = np.ndarray(len(words.data) - 7, "<u8", words.data, strides=(1,))
        ending = eight[np.maximum(words.ends - 3, words.starts)] & np.uint64(0xFFFFFF)
        self.shapes = (mix(ending) >> np.uint64(64 - SHAPE_BITS)).astype(np.int64)
        self.frequent = lexicon.place(self.hashes)
        single = np.where(self.frequent >= 0, lexicon.single[self.frequent], 0) if len(lexicon.words) else 0
        self.word_classes = np.where(single > 0, single, 1 + SINGLE + lexicon.groups[self.shapes])
        at = np.arange(len(self.hashes)) + self.words
        self.text = np.repeat(np.arange(len(texts)), words.counts + 1)
        self.classes = np.zeros(len(self.text), np.int64)
        self.classes[at] = self.word_classes
        self._at, self._place = at, words.first[:-1] + np.arange(len(texts))

    @cached_property
    def rows(self) -> np.ndarray:
        """The feature rows of every token, from the words before it."""
        n = len(self.text)
        history = np.ones(n, np.uint64)
        history[self._at] = self.hashes
        place = np.arange(n) - self._place[self.text]
        back = [np.where(place >= k, np.concatenate((np.zeros(k, np.uint64), history[: n - k]))[:n], np.uint64(2)) for k in (1, 2, 3)]
        parts = (back[0], back[0] + mix(back[1]), mix(back[1]) + np.uint64(3), mix(back[2]) + np.uint64(4))
        return np.stack([mix(p * _K + np.uint64(i)) >> np.uint64(64 - ROW_BITS) for i, p in enumerate(parts)], 1).astype(np.int64)


def _odds(weights: np.ndarray, bias: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Logarithm of every class's odds for each row of features; the largest is 0."""
    z = weights.take(rows[:, 0], axis=0)
    for k in range(1, rows.shape[1]):
        z += weights.take(rows[:, k], axis=0)
    z += bias
    z -= z.max(axis=1, keepdims=True)
    return z


def _totals(values: np.ndarray) -> np.ndarray:
    """Sum of every row, as a matrix product, which is faster."""
    return values @ np.ones(values.shape[1], values.dtype)


def _log_probability(weights: np.ndarray, bias: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Log-probability of one class for each row of features."""
    z = _odds(weights, bias, rows)
    own = z[np.arange(len(classes)), classes]
    return own - np.log(_totals(np.exp(z, out=z)))


def _training(ids: pa.Array) -> np.ndarray:
    """Whether each document may be learned from: the checksum of its id does not end in 0 (null: it may)."""
    return np.array([i is None or zlib.crc32(str(i).encode()) % 10 != 0 for i in ids.to_pylist()], bool)


def _each_slice(rows: DataFrame, work, schema: str, training: bool = True) -> DataFrame:
    """Apply ``work(texts, ids)`` to runs of (training) documents in tasks; it yields columns of ``schema``."""
    names = [c.split()[0] for c in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                if training:
                    texts = [t for t, use in zip(texts, _training(part["id"])) if use]
                if texts:
                    yield pa.RecordBatch.from_arrays(list(work(texts, part["id"])), names=names)

    return rows.mapInArrow(run, schema)


def build_lexicon(rows: DataFrame) -> tuple[Lexicon, np.ndarray, int]:
    """Frequent words and groups of endings; tokens per class; number of training documents."""

    def common(texts, ids):
        seen, counts = np.unique(split_words(texts).hashes, return_counts=True)
        top = np.argsort(-counts, kind="stable")[:FREQUENT]
        return pa.array(seen[top].view(np.int64)), pa.array(counts[top])

    found = _each_slice(rows, common, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = found.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    words = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    single = np.zeros(len(words), np.int64)
    single[:SINGLE] = np.arange(1, min(SINGLE, len(words)) + 1)
    lexicon = Lexicon(words[order], np.zeros(len(words), np.int64), single[order], np.zeros(1 << SHAPE_BITS, np.int64))
    shared = rows.sparkSession.sparkContext.broadcast(lexicon)

    def follow(texts, ids):
        tokens = Tokens(texts, shared.value)
        counts = np.bincount(tokens.frequent + 1, minlength=FREQUENT + 1)[1:]
        single = np.where(tokens.word_classes <= SINGLE, tokens.word_classes, 0)
        last = np.maximum.accumulate(np.where(single > 0, np.arange(len(single)), 0))
        before = single[last]  # the frequent word before, or the word itself
        key = np.where(single > 0, 0, tokens.shapes * (SINGLE + 1) + before + FREQUENT + 1)
        table, n = np.unique(key, return_counts=True)
        used = np.flatnonzero(counts)
        keys = np.concatenate((used, table[table > 0], [-1]))
        return pa.array(keys), pa.array(np.concatenate((counts[used], n[table > 0], [len(texts)])))

    sums = _each_slice(rows, follow, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toPandas()
    key, n = sums["key"].to_numpy(np.int64), sums["n"].to_numpy(np.int64)
    low = (key >= 0) & (key < FREQUENT)
    lexicon.counts[key[low]] = n[low]
    follows = np.zeros((1 << SHAPE_BITS) * (SINGLE + 1))
    follows[key[key > FREQUENT] - FREQUENT - 1] = n[key > FREQUENT]
    follows = follows.reshape(1 << SHAPE_BITS, SINGLE + 1)
    lexicon.groups = _cluster(follows)
    texts = int(n[key == -1].sum())
    sizes = np.zeros(CLASSES)
    sizes[0] = texts
    np.add.at(sizes, lexicon.single, np.where(lexicon.single > 0, lexicon.counts, 0))
    np.add.at(sizes, 1 + SINGLE + lexicon.groups, follows.sum(axis=1))
    return lexicon, sizes, texts


def _cluster(follows: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Group word endings by the frequent words they follow: k-means of relative frequencies."""
    mass = follows.sum(axis=1)
    share = np.sqrt((follows + 0.5 * (follows.sum(0) + 1) / (mass.sum() + 1)) / (mass + 0.5)[:, None])
    heavy = np.argsort(-mass, kind="stable")
    centers = share[heavy[: 8 * GROUPS : 8]]
    for _ in range(rounds):
        group = (share @ centers.T - (centers**2).sum(1) / 2).argmax(axis=1)
        sums = np.zeros_like(centers)
        np.add.at(sums, group, share * mass[:, None])
        weight = np.bincount(group, mass, len(centers))
        centers = np.where(weight[:, None] > 0, sums / np.maximum(weight, 1)[:, None], centers)
    return group


def train(rows: DataFrame, lexicon: Lexicon, bias: np.ndarray, passes: int = 1) -> np.ndarray:
    """Class weights of every feature row: each task makes gradient steps, then the weights are averaged."""
    spark = rows.sparkSession
    weights = np.zeros((1 << ROW_BITS, CLASSES), np.float32)
    shared = spark.sparkContext.broadcast((lexicon, bias))
    chunk = 1 << (ROW_BITS - 6)
    for _ in range(passes):
        start = spark.sparkContext.broadcast(weights)

        def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (lexicon, bias), own, used = shared.value, start.value.copy(), np.zeros(1 << ROW_BITS)
            for batch in batches:
                for part, texts in text_slices(batch, "text"):
                    texts = [t for t, use in zip(texts, _training(part["id"])) if use]
                    if texts:
                        tokens = Tokens(texts, lexicon)
                        for k in range(0, len(tokens.classes), BATCH):
                            _step(own, used, bias, tokens.rows[k : k + BATCH], tokens.classes[k : k + BATCH])
            at = np.arange(0, 1 << ROW_BITS, chunk)
            share = np.sqrt(used).astype(np.float32)
            packed = [(own[a : a + chunk] * share[a : a + chunk, None]).tobytes() for a in at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(at), pa.array(packed, pa.binary()), pa.array([share[a : a + chunk].tobytes() for a in at], pa.binary())],
                names=["row", "weights", "share"],
            )

        def average(group: pa.Table) -> pa.Table:
            total, mass = np.zeros((chunk, CLASSES), np.float32), np.zeros(chunk, np.float32)
            for weights, share in zip(group["weights"], group["share"]):
                total += np.frombuffer(weights.as_buffer(), "<f4").reshape(chunk, CLASSES)
                mass += np.frombuffer(share.as_buffer(), "<f4")
            mean = total / np.maximum(mass, 1e-9)[:, None]
            return pa.table({"row": group["row"][:1], "weights": pa.array([mean.tobytes()], pa.binary())})

        parts = rows.mapInArrow(steps, "row long, weights binary, share binary")
        for r in parts.groupBy("row").applyInArrow(average, "row long, weights binary").collect():
            weights[r.row : r.row + chunk] = np.frombuffer(r.weights, "<f4").reshape(chunk, CLASSES)
    return weights


def _step(weights: np.ndarray, used: np.ndarray, bias: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> None:
    """One gradient step; rows used often move less."""
    slope = _odds(weights, bias, rows)
    np.exp(slope, out=slope)
    slope *= (-1 / _totals(slope))[:, None]
    slope[np.arange(len(classes)), classes] += 1
    row, count, total = _row_sums(rows, slope)
    used[row] += count
    total *= (0.35 / np.sqrt(used[row] * count))[:, None].astype(np.float32)
    total += weights.take(row, axis=0)
    weights[row] = total


def _row_sums(rows: np.ndarray, slope: np.ndarray, often: int = 20) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct feature rows, how often each occurs, and the sum of ``slope`` over its occurrences.

    Rows with more than ``often`` occurrences are summed by one matrix product, the others by whole
    columns of first, second and further occurrences.
    """
    flat = rows.reshape(-1).astype(np.uint16)  # short numbers are sorted digit by digit
    order = np.argsort(flat, kind="stable")
    ranked = flat[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    count = np.diff(np.append(first, len(flat)))
    token = order // rows.shape[1]
    capped = np.minimum(count, often + 1).astype(np.uint8)
    falling = np.argsort(often + 1 - capped, kind="stable")
    first, count, capped = first[falling], count[falling], capped[falling]
    more = np.cumsum(np.bincount(capped, minlength=often + 2)[::-1])[::-1][1:]  # rows with more than 0, 1, ... occurrences
    hot = more[often]
    total = np.empty((len(first), slope.shape[1]), slope.dtype)
    total[hot:] = slope.take(token[first[hot:]], axis=0)
    for k in range(1, often):
        total[hot : more[k]] += slope.take(token[first[hot : more[k]] + k], axis=0)
    if hot:
        at = np.repeat(first[:hot] - np.cumsum(count[:hot]) + count[:hot], count[:hot]) + np.arange(count[:hot].sum())
        times = np.bincount(np.repeat(np.arange(hot), count[:hot]) * len(slope) + token[at], minlength=hot * len(slope))
        total[:hot] = times.reshape(hot, -1).astype(slope.dtype) @ slope
    return ranked[first].astype(np.int64), count, total


def score_texts(df: DataFrame, key: str = "doc_id", column: str = "text") -> DataFrame:
    """Learn from the rows outside the held-out tenth, and score every row.

    Returns ``key``, held_out, n_tokens, n_known, train_tokens, base_score (smoothed word frequencies)
    and score (the model), both log10 probabilities of the whole text with its end. Null and empty
    texts have the end only. Every row gets a result, repeated ones too.
    """
    spark = df.sparkSession
    rows = df.select(F.col(key).alias("id"), F.col(column).alias("text"))
    ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    lexicon, sizes, texts = build_lexicon(rows)
    n_train = int(sizes.sum())
    bias = np.log((sizes + 0.5) / (sizes + 0.5).sum()).astype(np.float32)
    shared = spark.sparkContext.broadcast((lexicon, bias, train(rows, lexicon, bias)))
    schema = "slice long, range int, words binary, classes binary, holders binary, docs binary, times binary, ids array<long>, tallies binary"
    names = [c.split()[0] for c in schema.split(",")]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, bias, weights = shared.value
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                tokens, use = Tokens(texts, lexicon), _training(part["id"])
                number += 1
                chosen = np.empty(len(tokens.classes))
                for k in range(0, len(chosen), BATCH):
                    own = tokens.classes[k : k + BATCH]
                    chosen[k : k + BATCH] = _log_probability(weights, bias, tokens.rows[k : k + BATCH], own)
                tally = np.zeros((len(texts), CLASSES + 3))
                tally[:, :CLASSES] = np.bincount(tokens.text * CLASSES + tokens.classes, minlength=len(texts) * CLASSES).reshape(-1, CLASSES)
                tally[:, CLASSES] = np.bincount(tokens.text, chosen, len(texts)) / np.log(10)
                often = tokens.frequent >= 0
                count = lexicon.counts[tokens.frequent[often]]
                tally[:, CLASSES + 1] = np.bincount(tokens.words[often], np.log10(count + SMOOTHING), len(texts))
                tally[:, CLASSES + 2] = np.bincount(tokens.words[often], count > 0, len(texts))
                packed = list(_postings(tokens, ~often, use, ranges))
                n = len(packed)
                columns = [[number] * (n + 1), [p[0] for p in packed] + [-1], *([p[k] for p in packed] + [None] for k in range(1, 6))]
                types = [pa.int64(), pa.int32()] + [pa.binary()] * 5
                arrays = [pa.array(c, t) for c, t in zip(columns, types)]
                arrays += [pa.array([None] * n + [part["id"].to_pylist()], pa.list_(pa.int64())), pa.array([None] * n + [tally.tobytes()], pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    applied = stored(rows.mapInArrow(apply, schema), "language-model")
    looked_up = stored(
        applied.where("range >= 0").drop("ids", "tallies").groupBy("range").applyInArrow(_look_up, "slice long, docs binary, sums binary, known binary, kinds binary"),
        "language-model",
    )
    kinds = np.zeros(CLASSES)
    for r in looked_up.where("slice = -1").select("kinds").toLocalIterator():
        kinds += np.frombuffer(r.kinds, "<i8")
    end = np.log10(texts + SMOOTHING)
    single = lexicon.single[lexicon.counts > 0]
    other = (lexicon.counts > 0) & (lexicon.single == 0)
    kinds[0] += texts > 0
    np.add.at(kinds, single[single > 0], 1)
    known_words = kinds.sum() + other.sum()
    spread = kinds + other.sum() * (np.arange(CLASSES) > SINGLE)  # frequent words in groups: at most that many in each
    within = np.log10(sizes + SMOOTHING * (spread + 1))
    base = np.log10(n_train + SMOOTHING * (known_words + 1))

    def finish(group: pa.Table) -> pa.Table:
        head = next(i for i, t in enumerate(group["tallies"]) if t.is_valid)
        ids = group["ids"][head].as_py()
        tally = np.frombuffer(group["tallies"][head].as_buffer()).reshape(len(ids), CLASSES + 3)
        words, known = tally[:, CLASSES + 1] + end, tally[:, CLASSES + 2] + (texts > 0)
        for docs, sums, n in zip(group["docs"], group["sums"], group["known"]):
            if docs.is_valid:
                at = np.frombuffer(docs.as_buffer(), "<u2")
                words[at] += np.frombuffer(sums.as_buffer())
                known[at] += np.frombuffer(n.as_buffer(), "<u4")
        n_tokens = tally[:, :CLASSES].sum(axis=1)
        return pa.table({
            key: pa.array(ids, pa.int64()),
            "held_out": pa.array(~_training(pa.array(ids, pa.int64()))),
            "n_tokens": n_tokens.astype(np.int64),
            "n_known": known.astype(np.int64),
            "train_tokens": np.full(len(ids), n_train),
            "base_score": words - n_tokens * base,
            "score": words + tally[:, CLASSES] - tally[:, :CLASSES] @ within,
        })

    heads = applied.where("range = -1").select("slice", "ids", "tallies", *(F.lit(None).cast("binary").alias(c) for c in ("docs", "sums", "known")))
    partial = looked_up.where("slice >= 0").select("slice", F.lit(None).cast("array<long>").alias("ids"), F.lit(None).cast("binary").alias("tallies"), "docs", "sums", "known")
    result = f"`{key}` long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return heads.unionByName(partial).groupBy("slice").applyInArrow(finish, result)


def _postings(tokens: Tokens, wanted: np.ndarray, training: np.ndarray, ranges: int):
    """For each range of word hashes: words, classes, entries per word, and the entries' texts and times.

    An entry counts up to 127 times; 128 is added if the text is a training document.
    """
    hashes, text, kind = tokens.hashes[wanted], tokens.words[wanted], tokens.word_classes[wanted]
    order = np.argsort(hashes, kind="stable")
    hashes, text, kind = hashes[order], text[order], kind[order]
    if not len(hashes):
        return
    new_word = np.append(True, hashes[1:] != hashes[:-1])
    first = np.flatnonzero(new_word | np.append(True, text[1:] != text[:-1]))
    times = np.diff(np.append(first, len(hashes)))
    pieces = -(-times // 127)
    entry = np.repeat(np.arange(len(first)), pieces)
    turn = np.arange(len(entry)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    docs = text[first[entry]].astype("<u2")
    amount = (np.minimum(127, times[entry] - 127 * turn) + 128 * training[docs]).astype(np.uint8)
    starts = np.flatnonzero(new_word)
    words, classes = hashes[starts], kind[starts].astype(np.uint8)
    begin = np.searchsorted(first[entry], starts)
    holders = np.diff(np.append(begin, len(entry))).astype("<u4")
    begin = np.append(begin, len(entry))
    part = (words >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    cut = np.searchsorted(part, np.arange(ranges + 1, dtype=np.uint64))
    for r in np.flatnonzero(np.diff(cut)).tolist():
        a, b = cut[r], cut[r + 1]
        own = slice(begin[a], begin[b])
        yield r, words[a:b].tobytes(), classes[a:b].tobytes(), holders[a:b].tobytes(), docs[own].tobytes(), amount[own].tobytes()


def _look_up(group: pa.Table) -> pa.Table:
    """Count the words of one range in the training documents, and what each text gets from them."""
    read = lambda column, kind: [np.frombuffer(v.as_buffer(), kind) for v in group[column]]
    words, holders, docs, times = read("words", "<u8"), read("holders", "<u4"), read("docs", "<u2"), read("times", np.uint8)
    seen, first, which = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
    counts, at = np.zeros(len(seen)), 0
    places = []
    for own, held, amount in zip(words, holders, times):
        places.append(np.repeat(which[at : at + len(own)], held))
        at += len(own)
        counts += np.bincount(places[-1], (amount & 127) * (amount >> 7), len(seen))
    kinds = np.bincount(np.concatenate(read("classes", np.uint8))[first], counts > 0, CLASSES).astype("<i8")
    value = np.log10(counts + SMOOTHING)
    out = {"slice": [-1], "docs": [None], "sums": [None], "known": [None], "kinds": [kinds.tobytes()]}
    for number, place, doc, amount in zip(group["slice"].to_pylist(), places, docs, times):
        amount = amount & 127
        used = np.flatnonzero(np.bincount(doc))
        out["slice"].append(number)
        out["docs"].append(used.astype("<u2").tobytes())
        out["sums"].append(np.bincount(doc, value[place] * amount)[used].tobytes())
        out["known"].append(np.bincount(doc, (counts[place] > 0) * amount)[used].astype("<u4").tobytes())
        out["kinds"].append(None)
    types = [pa.int64()] + [pa.binary()] * 4
    return pa.table([pa.array(v, t) for v, t in zip(out.values(), types)], names=list(out))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under the model and under word frequencies alone."""
    return score_texts(documents(spark, root))
