"""Topics of a message corpus, and how each splits across emotions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affectlab.runtime import new_run_dir

# Latent Dirichlet allocation by online variational inference (Hoffman, Blei and Bach, 2010): how much later
# batches weigh, and the mean change of a message's topic weights at which they are settled.
OFFSET, DECAY = 10.0, 0.51
SETTLED = 1e-3


def topics_by_feeling(
    messages: DataFrame, topics: int = 12, vocabulary: int = 1 << 16, min_messages: int = 3, passes: int = 20, top: int = 10, seed: int = 7
) -> DataFrame:
    """(topic, words, feeling, messages, share, lift): latent Dirichlet allocation over message words.

    ``messages`` is (feeling, words); null and empty word lists are left out. The model knows the
    ``vocabulary`` most frequent words that at least ``min_messages`` messages hold, which bounds its size
    whatever the corpus; it learns from all messages, a batch in each pass. A message belongs to topics in
    proportion, so ``messages`` is a sum of proportions. ``share`` is the feeling's part of the topic, and
    ``lift`` compares it with the feeling's part of the corpus: above 1, the topic is typical of it.
    ``words`` are the topic's ``top`` most probable words. Messages without any known word belong to
    none. Without any frequent word there are no topics and no rows.
    """
    spark = messages.sparkSession
    # stored first and filtered then: a filter on computed words would have Spark compute them twice
    rows = _stored(messages.select("feeling", "words"), "topic_words").where(F.size("words") > 0)
    known = frequent_words(rows, vocabulary, min_messages)
    if not known:
        return spark.createDataFrame([], "topic int, words array<string>, feeling string, messages double, share double, lift double")
    batches = min(passes, max(1, rows.count() // 20_000))
    numbered = _stored(_numbered(rows, known, batches), "topic_word_numbers", "batch")
    weights, prior = _learn(numbered, len(known), topics, passes, batches, seed)
    described = [(k, [known[i] for i in np.argsort(-weights[:, k], kind="stable")[:top].tolist()]) for k in range(topics)]
    sums = _topic_sums(numbered, _word_factors(weights), prior)
    by_topic = sums.groupBy("topic").agg(F.sum("messages").alias("in_topic"))
    by_feeling = sums.groupBy("feeling").agg(F.sum("messages").alias("in_feeling"))
    everything = sums.select(F.sum("messages")).scalar()
    words = spark.createDataFrame(described, "topic int, words array<string>")
    share = F.col("messages") / F.col("in_topic")
    return sums.join(by_topic, "topic").join(by_feeling, "feeling").join(words, "topic").select(
        "topic", "words", "feeling", "messages", share.alias("share"), (share / (F.col("in_feeling") / everything)).alias("lift")
    )


def _stored(rows: DataFrame, name: str, *by: str) -> DataFrame:
    folder = new_run_dir(rows.sparkSession, name)
    rows.write.partitionBy(*by).parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def frequent_words(rows: DataFrame, vocabulary: int, min_messages: int) -> list[str]:
    """The ``vocabulary`` words used most, of those that at least ``min_messages`` messages hold."""
    used = F.transform("words", lambda w: F.struct(w.alias("word"), F.lit(1).alias("uses"), F.lit(0).alias("held")))
    held = F.transform(F.array_distinct("words"), lambda w: F.struct(w.alias("word"), F.lit(0).alias("uses"), F.lit(1).alias("held")))
    counts = rows.select(F.inline(F.concat(used, held))).groupBy("word").agg(F.sum("uses").alias("uses"), F.sum("held").alias("held"))
    found = counts.where(F.col("held") >= min_messages).orderBy(F.desc("uses"), "word").limit(vocabulary)
    return [r.word for r in found.select("word").collect()]  # no more than ``vocabulary``


def _numbered(rows: DataFrame, known: list[str], batches: int) -> DataFrame:
    """(feeling, words, batch): the places in ``known`` of each message's words; the messages are dealt to batches in turn."""
    dealt = rows.withColumn("batch", (F.monotonically_increasing_id() % batches).cast("int"))

    def look_up(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = pa.array(known, pa.string())
        for part in parts:
            of = pc.list_parent_indices(part["words"])
            at = pc.index_in(pc.list_flatten(part["words"]).cast(pa.string()), value_set=listed)
            found = at.is_valid()
            lengths = np.bincount(of.filter(found), minlength=part.num_rows)
            numbers = pa.ListArray.from_arrays(pa.array(np.append(0, lengths.cumsum()), pa.int32()), at.filter(found))
            some = pa.array(lengths > 0)
            columns = [part["feeling"].filter(some), numbers.filter(some), part["batch"].filter(some)]
            yield pa.RecordBatch.from_arrays(columns, names=["feeling", "words", "batch"])

    return dealt.mapInArrow(look_up, "feeling string, words array<int>, batch int")


def _digamma(x: np.ndarray) -> np.ndarray:
    y = x + 6
    tail = 1 / (y * y)
    return np.log(y) - 0.5 / y - tail * (1 / 12 - tail * (1 / 120 - tail / 252)) - sum(1 / (x + i) for i in range(6))


def _trigamma(x: np.ndarray) -> np.ndarray:
    y = x + 6
    tail = 1 / (y * y)
    return 1 / y + tail / 2 + tail / y * (1 / 6 - tail * (1 / 30 - tail / 42)) + sum(1 / (x + i) ** 2 for i in range(6))


def _word_factors(weights: np.ndarray) -> np.ndarray:
    """What each word (row) speaks for each topic (column)."""
    return np.exp(_digamma(weights) - _digamma(weights.sum(axis=0))).astype(np.float32)


def message_topics(words: np.ndarray, lengths: np.ndarray, factors: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Topic weights (columns) of messages (rows), whose word numbers follow one another in ``words``.

    All messages are worked out together; those that are settled drop out.
    """
    prior = prior.astype(factors.dtype)
    weights = np.ones((len(lengths), len(prior)), factors.dtype)
    left, now, own = np.arange(len(lengths)), weights, factors[words]
    while len(left):
        starts = lengths.cumsum() - lengths
        for _ in range(5):
            before, topics = now, np.exp(_digamma(now))
            fit = np.einsum("ij,ij->i", np.repeat(topics, lengths, axis=0), own)
            now = prior + topics * np.add.reduceat(own / fit[:, None], starts, axis=0)
        weights[left] = now
        moving = np.abs(now - before).mean(axis=1) > SETTLED
        own = own[np.repeat(moving, lengths)]
        left, now, lengths = left[moving], now[moving], lengths[moving]
    return weights


def _lists(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_flatten(part["words"]).to_numpy(), pc.list_value_length(part["words"]).to_numpy()


def _learn(numbered: DataFrame, size: int, topics: int, passes: int, batches: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The weight of each word (row) in each topic (column), and the topics' prior weights in a message."""
    counts = {r.batch: r["count"] for r in numbered.groupBy("batch").count().collect()}  # one row per batch
    weights = np.random.default_rng(seed).gamma(100, 0.01, (size, topics))
    prior = np.full(topics, 1 / topics)
    names = [f"t{k}" for k in range(topics)]
    for i in range(passes):
        if not (n := counts.get(i % batches, 0)):
            continue
        found = _word_sums(numbered.where(F.col("batch") == i % batches), _word_factors(weights), prior, names).toArrow()
        at, sums = found["word"].to_numpy(), np.column_stack([found[name].to_numpy() for name in names])
        step = (OFFSET + i + 1) ** -DECAY
        weights = (1 - step) * weights + step / topics
        weights[at[at >= 0]] += step * sum(counts.values()) / n * sums[at >= 0]
        prior = _next_prior(prior, sums[at < 0][0] / n, n, step)
    return weights, prior


def _word_sums(batch: DataFrame, factors: np.ndarray, prior: np.ndarray, names: list[str]) -> DataFrame:
    """(word, *names): uses of each word by topic; word -1 has the sums of the messages' expected log proportions."""

    def add_up(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, logs = np.zeros(factors.shape), np.zeros(len(prior))
        for part in parts:
            words, lengths = _lists(part)
            weights = message_topics(words, lengths, factors, prior)
            expected = _digamma(weights) - _digamma(weights.sum(axis=1, keepdims=True))
            logs += expected.sum(axis=0)
            uses = np.repeat(np.exp(expected), lengths, axis=0) * factors[words]
            uses /= uses.sum(axis=1, keepdims=True)
            for k in range(len(prior)):
                sums[:, k] += np.bincount(words, uses[:, k], len(factors))
        at = np.flatnonzero(sums.any(axis=1))
        rows = np.vstack([logs, sums[at]])
        yield pa.RecordBatch.from_arrays([pa.array(np.append(-1, at), pa.int32()), *map(pa.array, rows.T.copy())], names=["word", *names])

    # a batch lies in few small files, which Spark would read in few tasks
    dealt = batch.select("words").repartition(batch.sparkSession.sparkContext.defaultParallelism)
    parts = dealt.mapInArrow(add_up, ", ".join(["word int", *(f"{name} double" for name in names)]))
    return parts.groupBy("word").agg(*[F.sum(name).alias(name) for name in names])


def _next_prior(prior: np.ndarray, logs: np.ndarray, n: int, step: float) -> np.ndarray:
    """A Newton step towards the prior weights under which the messages' mean log proportions are likeliest."""
    slope = n * (_digamma(prior.sum()) - _digamma(prior) + logs)
    own, shared = -n * _trigamma(prior), n * _trigamma(prior.sum())
    moved = prior - step * (slope - (slope / own).sum() / (1 / shared + (1 / own).sum())) / own
    return moved if (moved > 0).all() else prior


def _topic_sums(numbered: DataFrame, factors: np.ndarray, prior: np.ndarray) -> DataFrame:
    """(topic, feeling, messages): proportions of messages, added up."""

    def add_up(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            weights = message_topics(*_lists(part), factors, prior).astype(np.float64)
            parts_of = (weights / weights.sum(axis=1, keepdims=True)).T.copy()
            shares = pa.table([part["feeling"], *map(pa.array, parts_of)], names=["feeling", *map(str, range(len(prior)))])
            sums = shares.group_by("feeling").aggregate([(str(k), "sum") for k in range(len(prior))])
            for k in range(len(prior)):
                columns = [pa.array([k] * len(sums), pa.int32()), sums["feeling"].combine_chunks(), sums[f"{k}_sum"].combine_chunks()]
                yield pa.RecordBatch.from_arrays(columns, names=["topic", "feeling", "messages"])

    parts = numbered.select("feeling", "words").mapInArrow(add_up, "topic int, feeling string, messages double")
    return _stored(parts.groupBy("topic", "feeling").agg(F.sum("messages").alias("messages")), "topic_sums")
