"""Graph operators expressed as iterated joins and aggregates.

* ``connected_components`` - alternating large-star / small-star contraction
  (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), which needs
  O(log^2 n) rounds instead of one round per unit of graph diameter.
* ``spread_scores`` - weighted neighbour averaging over the word co-occurrence graph,
  computed from per-message sums within blocks of messages, so that no word pairs are
  ever materialised and a round moves each word once per block.

Each round is cut from its lineage with ``DataFrame.checkpoint()`` (the reliable kind,
written to the shared checkpoint folder), so a lost executor only costs one round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affectlab.runtime import ensure_checkpoint_dir, materialize, new_run_dir

# Word occurrences in a block of messages, which a task holds in memory.
BLOCK_WORDS = 1_000_000
# Edges that a task takes. A graph of fewer is contracted by one task, without a shuffle.
TASK_EDGES = 100_000


def _canonical(edges: DataFrame) -> DataFrame:
    return (
        edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("h")).collect()[0]
    return int(row["n"]), int(row["h"] or 0)


def _both(first: tuple[str, str], second: tuple[str, str], names: tuple[str, str]) -> Column:
    """Two rows for each one, with the columns ``names``: from the columns ``first`` and from ``second``."""
    rows = [F.struct(*[F.col(c).alias(n) for c, n in zip(row, names)]) for row in (first, second)]
    return F.inline(F.array(*rows))


def _large_star(e: DataFrame, small: bool = False) -> DataFrame:
    both = e.select(_both(("u", "v"), ("v", "u"), ("u", "v")))
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    # every neighbour v above u is re-linked to the smallest node around u
    low = F.broadcast(low) if small else low
    return _canonical(e.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(e: DataFrame, small: bool = False) -> DataFrame:
    # canonical edges (u < v): u is a smaller neighbour of v
    low = e.groupBy("v").agg(F.min("u").alias("m"))
    low = F.broadcast(low) if small else low
    return _canonical(e.join(low, "v").select(_both(("u", "m"), ("v", "m"), ("u", "v"))))


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component): every node of ``edges`` (columns u, v) with the smallest node
    (in the columns' ordering) of its connected component."""
    ensure_checkpoint_dir(spark)
    e = _canonical(edges).checkpoint()
    fp = _fingerprint(e)
    while True:
        e, small = e.coalesce(fp[0] // TASK_EDGES + 1), fp[0] < TASK_EDGES
        nxt = _small_star(_large_star(e, small), small).checkpoint()
        nfp = _fingerprint(nxt)
        e = nxt
        if nfp == fp:
            break
        fp = nfp
    # converged: every edge joins a node to the centre (smallest node) of its star
    return e.select(_both(("v", "u"), ("u", "u"), ("node", "component"))).distinct()


def propagate_scores(
    spark: SparkSession, incidence: DataFrame, seeds: DataFrame, rounds: int = 10
) -> DataFrame:
    """As ``spread_scores``, with the words of the messages given as rows (msg_id, word)."""
    return spread_scores(spark, incidence.groupBy("msg_id").agg(F.collect_set("word").alias("words")), seeds, rounds)


def spread_scores(spark: SparkSession, messages: DataFrame, seeds: DataFrame, rounds: int = 10) -> DataFrame:
    """Spread seed scores over the graph of words that occur together in messages.

    ``messages`` has a list ``words`` per message; two words are linked with weight w(u, v) =
    number of messages holding both. ``seeds`` is (lexical_resource, word, seed). Seeded words
    keep their seed; every other word starts at 0 and each round takes the w-weighted mean of
    its neighbours' previous values. The weighted sum over neighbours of v equals, summed over
    the messages m holding v, (sum of values in m) - value(v); the weight total equals the sum
    of (|m| - 1). Both are added up within blocks of messages, so word pairs are never formed.

    The score resources are few (one per score file), so each round carries one column per
    resource rather than one row per (word, resource).

    Returns (lexical_resource, word, score) for every unseeded word with at least one
    neighbour, after ``rounds`` rounds.
    """
    resources = sorted(r[0] for r in seeds.select("lexical_resource").distinct().collect())
    if not resources:
        return spark.createDataFrame([], "lexical_resource string, word string, score double")
    cols = [f"v{i}" for i in range(len(resources))]
    seeded = materialize(
        seeds.groupBy("word").agg(
            *[
                F.max(F.when(F.col("lexical_resource") == F.lit(r), F.col("seed").cast("double"))).alias(f"seed{i}")
                for i, r in enumerate(resources)
            ]
        )
    )
    blocks = _word_blocks(messages)
    listed = blocks.select(F.col("block").alias("of"), F.posexplode("words").alias("at", "word"))
    weights = blocks.select(F.explode(F.arrays_zip("words", "weights")).alias("w")).groupBy("w.words").agg(F.sum("w.weights").alias("weight"))
    # every word with a neighbour, its weight total and its seeds (null where unseeded)
    nodes = materialize(weights.withColumnRenamed("words", "word").join(seeded, "word", "left"))
    state = seeded.select("word", *[F.col(f"seed{i}").alias(c) for i, c in enumerate(cols)])
    occurrences = blocks.select("block", "words", "held", "ends")
    for _ in range(rounds):
        values = listed.join(state, "word").select("of", "at", *cols)
        sums = occurrences.groupBy("block").cogroup(values.groupBy("of")).applyInArrow(
            _neighbour_sums, "word string, " + ", ".join(f"{c} double" for c in cols)
        )
        reach = sums.groupBy("word").agg(*[F.sum(c).alias(c) for c in cols])
        means = [F.coalesce(f"seed{i}", F.coalesce(c, F.lit(0.0)) / F.col("weight")).alias(c) for i, c in enumerate(cols)]
        state = materialize(nodes.join(reach, "word", "left").select("word", *means))
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("r"), F.col(f"seed{i}").alias("seed"), F.col(f"v{i}").alias("v")) for i, r in enumerate(resources)]))
    final = nodes.join(state, "word").select("word", each.alias("s")).where(F.col("s.seed").isNull())
    return final.select(F.col("s.r").alias("lexical_resource"), "word", F.coalesce("s.v", F.lit(0.0)).alias("score"))


def _word_blocks(messages: DataFrame) -> DataFrame:
    """Messages of two words or more, stored as one row per block.

    ``words`` are the distinct words of the block and ``weights`` how many others stand beside each.
    ``held`` are the places in ``words`` of every message's words, one message after another, and ``ends``
    tells where each message ends.
    """

    def pack(lists: list[pa.ListArray]) -> pa.RecordBatch:
        texts = pa.concat_arrays([x.flatten() for x in lists]).dictionary_encode()
        sizes = np.concatenate([x.value_lengths().to_numpy(zero_copy_only=False) for x in lists])
        held = texts.indices.to_numpy(zero_copy_only=False)
        weights = np.bincount(held, np.repeat(sizes - 1, sizes), len(texts.dictionary)).astype(np.int64)
        columns = [[texts.dictionary], [weights], [held.astype("<i4").tobytes()], [np.cumsum(sizes).astype("<i4").tobytes()]]
        types = [pa.list_(pa.string()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["words", "weights", "held", "ends"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, n = [], 0
        for batch in batches:
            lists.append(batch.column(0))
            n += len(lists[-1].flatten())
            if n >= BLOCK_WORDS:
                yield pack(lists)
                lists, n = [], 0
        if n:
            yield pack(lists)

    several = messages.select(F.array_distinct("words").alias("words")).where(F.size("words") > 1)
    packed = several.mapInArrow(gather, "words array<string>, weights array<long>, held binary, ends binary")
    packed = packed.select(F.monotonically_increasing_id().alias("block"), "*")
    folder = new_run_dir(messages.sparkSession, "word_blocks")
    packed.write.parquet(folder)
    return messages.sparkSession.read.schema(packed.schema).parquet(folder)


def _neighbour_sums(block: pa.Table, values: pa.Table) -> pa.Table:
    """For each word of a block, the values of the words beside it, added up; words with nothing but 0 are left out."""
    words = block["words"].combine_chunks().flatten()
    held, ends = (np.frombuffer(block[c][0].as_buffer(), "<i4") for c in ("held", "ends"))
    starts = np.concatenate(([0], ends[:-1]))
    at, sums = values["at"].to_numpy(), []
    for name in values.column_names[2:]:
        value = np.zeros(len(words))
        value[at] = np.nan_to_num(values[name].to_numpy())
        own = value[held]
        beside = np.repeat(np.add.reduceat(own, starts), ends - starts) - own
        sums.append(np.bincount(held, beside, len(words)))
    some = np.any(sums, axis=0)
    return pa.table([words.filter(pa.array(some)), *[s[some] for s in sums]], names=["word", *values.column_names[2:]])
