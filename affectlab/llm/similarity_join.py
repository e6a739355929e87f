"""Near-duplicate groups: an exact join of documents on the Jaccard similarity of word shingles.

Two sets that are similar enough must share tokens at the beginning of both, under any order of all
tokens. The join uses three orders. Under the first, tokens known to be frequent come last, so that
passages found in many documents seldom bring two of them together; documents that share enough of
its beginnings are candidates. They must share as much under two other orders before their whole
sets are compared.

Equal sets are joined once. Groups are held together by few links: documents are first compared with a
leading one, and only what is then still apart goes on. In a crowd of near copies that is compared in
blocks, as products of token matrices. Elsewhere only documents outside the main component of a shared
token are paired with the others, so that no large group yields all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affectlab.llm.columns import append_columns, documents, stored
from affectlab.llm.words import distinct_per_text, mix, shingles, split_words, text_slices
from affectlab.operators.graph import connected_components
from affectlab.runtime import materialize

# Tokens that similar sets must share at their beginnings, which are longer by as many.
SHARED = 6
# Only tokens below this bound are ever called frequent: those above seldom come early anyway.
COUNTED = np.uint64(int(0.35 * (1 << 48)))
FREQUENT, MAX_FREQUENT = 24, 500_000
# Documents around one leader that make a crowd, and the size of the blocks in which it is compared.
CROWD, BLOCK = 200, 400
BITMAP, SALTS = 1 << 22, 16


def _token_sets(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    values, offsets = distinct_per_text(*shingles(split_words(texts), size), len(texts))
    return values, np.array(offsets)


def _set_keys(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One 64-bit key per token set; equal sets have equal keys."""
    total = np.concatenate(([np.uint64(0)], np.cumsum(mix(values + np.uint64(1)), dtype=np.uint64)))
    return mix(total[offsets[1:]] - total[offsets[:-1]]).view(np.int64)


def frequent_tokens(df: DataFrame, column: str, size: int, parts: int) -> tuple[np.ndarray, int]:
    """The most frequent shingles below ``COUNTED``, at most ``MAX_FREQUENT``, and the bits that number ranges.

    Tasks send sorted runs of tokens, packed by range, instead of a row per token.
    """
    bits = max(6, (4 * parts - 1).bit_length())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch, "text"):
                values, _ = _token_sets(texts, size)
                tokens, counts = np.unique(values[values < COUNTED], return_counts=True)
                cut = np.searchsorted(tokens, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(48 - bits))
                used = np.flatnonzero(cut[1:] > cut[:-1])
                low = (tokens & np.uint64((1 << (48 - bits)) - 1)) >> np.uint64(16 - bits if bits < 16 else 0)
                low, more = low.astype("<u4"), np.minimum(counts, 65535).astype("<u2")
                single = [bool((more[cut[i] : cut[i + 1]] == 1).all()) for i in used]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(used.astype(np.int32)),
                        pa.array([low[cut[i] : cut[i + 1]].tobytes() for i in used], pa.binary()),
                        pa.array([None if s else more[cut[i] : cut[i + 1]].tobytes() for i, s in zip(used, single)], pa.binary()),
                    ],
                    names=["range", "tokens", "counts"],
                )

    def total(group: pa.Table) -> pa.Table:
        tokens, counts = [], []
        for run, more in zip(group["tokens"], group["counts"]):
            tokens.append(np.frombuffer(run.as_buffer(), "<u4"))
            counts.append(np.frombuffer(more.as_buffer(), "<u2") if more.is_valid else np.ones(len(tokens[-1]), "<u2"))
        seen, which = np.unique(np.concatenate(tokens), return_inverse=True)
        count = np.bincount(which, np.concatenate(counts)).astype(np.int64)
        often = count >= FREQUENT
        start = np.int64(group["range"][0].as_py()) << 32
        return pa.table({"token": start | seen[often].astype(np.int64), "count": count[often]})

    packed = df.select(F.col(column).alias("text")).mapInArrow(pack, "range int, tokens binary, counts binary")
    counts = packed.groupBy("range").applyInArrow(total, "token long, count long")
    top = counts.orderBy(F.desc("count"), "token").limit(MAX_FREQUENT).select("token").toPandas()
    return np.sort(top["token"].to_numpy(np.int64)).astype(np.uint64), bits


def _is_frequent(values: np.ndarray, frequent: np.ndarray, bits: int) -> np.ndarray:
    if not len(frequent):
        return np.zeros(len(values), bool)
    shift = np.uint64(48 - bits)
    low = (values & ((np.uint64(1) << shift) - np.uint64(1))) >> np.uint64(16 - bits if bits < 16 else 0)
    short = (values >> shift) << np.uint64(32) | low & np.uint64(0xFFFFFFFF)
    at = np.minimum(np.searchsorted(frequent, short), len(frequent) - 1)
    return (values < COUNTED) & (frequent[at] == short)


def _beginnings(values: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first ``lengths`` tokens of each set when sorted by ``order``."""
    sets = np.repeat(np.arange(len(lengths), dtype=np.uint64), np.diff(offsets))
    place = np.argsort(sets << np.uint64(48) | order)
    kept = np.arange(len(values)) - np.repeat(offsets[:-1], np.diff(offsets)) < np.repeat(lengths, np.diff(offsets))
    return values[place[kept]], np.concatenate(([0], np.cumsum(lengths)))


def _group(df: DataFrame, key: str, column: str, size: int, percent: int) -> DataFrame:
    """(id, version, n, group) of every row; ``group`` tells linked texts, ``version`` texts of one id."""
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(F.col(key).alias("id"), F.col(column).alias("text"))
    frequent, bits = frequent_tokens(rows, "text", size, parts)
    shared_frequent = spark.sparkContext.broadcast(frequent)

    def describe(texts: list[bytes], batch: pa.RecordBatch) -> list[pa.Array]:
        values, offsets = _token_sets(texts, size)
        n = np.diff(offsets)
        last = _is_frequent(values, shared_frequent.value, bits).astype(np.uint64) << np.uint64(47)
        first, ends = _beginnings(values, offsets, _length(n, percent), values >> np.uint64(1) | last)
        lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(first.astype(np.int64)))
        return [pa.array(n, pa.int32()), pa.array(_set_keys(values, offsets)), lists]

    versioned = rows.withColumn("version", F.xxhash64("text"))
    described = stored(append_columns(versioned, "text", "n int, node long, first array<long>", describe).drop("text"), "similarity")
    tokens = described.where("n > 0").dropDuplicates(["node"]).select("node", "n", F.explode("first").alias("token"))
    common = tokens.groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1").select("token")
    shared = stored(tokens.join(common, "token"), "similarity")
    enough = shared.groupBy("node", "n").agg(F.count("*").alias("c")).where(_enough("c", "n", "n", percent))
    candidates = materialize(enough.select("node"))
    shared = shared.join(candidates, "node")
    members = _members(rows, candidates, size)

    crowds = materialize(_crowds(shared))
    links = candidates.sparkSession.createDataFrame([], "u long, v long")
    groups = candidates.withColumn("component", F.col("node"))
    if not crowds.isEmpty():
        links, crowds = _leader_links(crowds, members, percent)
        links = materialize(links.unionByName(_within_blocks(_blocks(crowds), members, percent)))
        groups = _components(candidates, links)
    homes = crowds.select(F.col("node").alias("at"), "home")
    close = 100 * F.least("n", "m") >= percent * F.greatest("n", "m")
    away = F.col("home").isNull() | F.col("there").isNull() | (F.col("home") != F.col("there"))  # else compared in blocks
    for last in (False, True):
        housed = materialize(groups.join(homes, F.col("node") == F.col("at"), "left").drop("at"))
        now = shared.join(housed, "node")
        if last:
            mixed = now.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
            now = materialize(now.join(materialize(mixed.where("low != high").select("token")), "token"))
            main = now.groupBy("token").agg(F.mode("component").alias("main"))
            few = now.join(main, "token").where("component != main")
            other = now.select("token", "node", "n", "component", "home")
            apart = (F.col("far") == F.col("main")) | (F.col("component") < F.col("far"))
        else:
            few = now
            leader = F.min(F.struct(F.xxhash64("node"), "node", "n", "component", "home")).alias("l")
            mixed = now.groupBy("token").agg(leader, F.min("component").alias("low"), F.max("component").alias("high"))
            other = mixed.where("low != high").select("token", "l.node", "l.n", "l.component", "l.home")
            apart = F.col("component") != F.col("far")
        pairs = few.join(other.toDF("token", "other", "m", "far", "there"), "token").where(apart & close & away)
        pairs = pairs.groupBy("node", "other", "n", "m").agg(F.count("*").alias("c")).where(_enough("c", "n", "m", percent))
        pairs = materialize(pairs.select("node", "other"))
        if not pairs.isEmpty():
            links = materialize(links.unionByName(_verified(pairs, members, percent)))
            groups = _components(candidates, links)
    placed = described.drop("first").join(groups, "node", "left")
    return placed.select("id", "version", "n", F.coalesce("component", "node").alias("group"))


def _components(candidates: DataFrame, links: DataFrame) -> DataFrame:
    found = connected_components(candidates.sparkSession, links).withColumnRenamed("node", "at")
    joined = candidates.join(found, F.col("node") == F.col("at"), "left")
    return materialize(joined.select("node", F.coalesce("component", "node").alias("component")))


def _crowds(shared: DataFrame) -> DataFrame:
    """(node, home, common) of the documents that gather around one leader in large numbers.

    The leader of a token is its holder with the lowest hash; a document's home is the lowest leader
    of its tokens, which near copies have in common. ``common`` tells how many hold its tokens,
    those that nobody shares included.
    """
    leader = F.min(F.struct(F.xxhash64("node").alias("h"), F.col("node"))).alias("leader")
    leaders = shared.groupBy("token").agg(leader, F.count("*").alias("holders"))
    homes = shared.join(leaders, "token").groupBy("node").agg(F.min("leader").alias("l"), (F.sum("holders") / F.max("n")).alias("common"))
    homes = materialize(homes.select("node", F.col("l.node").alias("home"), "common"))
    crowded = homes.groupBy("home").agg(F.count("*").alias("c")).where(F.col("c") >= CROWD)
    return homes.join(crowded.select("home"), "home")


def _leader_links(crowds: DataFrame, members: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links of each crowd's most typical document, and of the most typical one not linked with it.

    Also returns the crowds with ``outside``: whether a member is linked with neither the leader that has
    more links, nor with the other if both are in one component.
    """
    links = []
    for turn in ("first", "second"):
        left = crowds if turn == "first" else crowds.where(~F.col("first"))
        leaders = materialize(left.groupBy("home").agg(F.max(F.struct("common", "node")).alias("l")).select("home", F.col("l.node").alias("other")))
        pairs = materialize(crowds.join(leaders, "home").where("node != other").select("node", "other"))
        links.append(materialize(_verified(pairs, members, percent)))
        linked = links[-1].select(F.col("u").alias("at")).unionByName(leaders.select(F.col("other").alias("at")))
        crowds = materialize(crowds.join(linked, F.col("node") == F.col("at"), "left").withColumn(turn, F.col("at").isNotNull()).drop("at"))
    number = lambda condition: F.count(F.when(condition, 1))
    totals = crowds.groupBy(F.col("home").alias("of")).agg(
        F.max(F.col("first") & F.col("second")).alias("one"), (number(F.col("first")) >= number(F.col("second"))).alias("more"), F.count("*").alias("c")
    )
    inside = F.when(F.col("one"), F.col("first") | F.col("second")).when(F.col("more"), F.col("first")).otherwise(F.col("second"))
    placed = crowds.join(totals, F.col("home") == F.col("of")).select("node", "home", "c", (~inside).alias("outside"))
    return links[0].unionByName(links[1]), materialize(placed)


def _blocks(crowds: DataFrame) -> DataFrame:
    """(home, i, j, node): whom to compare in each crowd, so that all members meet those outside its main component.

    Only members outside are dealt against all others, ``BLOCK`` against ``BLOCK``. A crowd in one component
    needs nothing, and few stragglers cost each member one comparison.
    """
    sizes = crowds.where("outside").groupBy(F.col("home").alias("of")).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("few"))
    deal = lambda blocks, seed: F.pmod(F.xxhash64("node", F.lit(seed)), F.col(blocks)).cast("int")
    placed = crowds.join(sizes, F.col("home") == F.col("of")).withColumn("all", F.ceil(F.col("c") / BLOCK).cast("int"))
    every = placed.select("home", deal("all", 1).alias("i"), F.explode(F.sequence(F.lit(0), F.col("few") - 1)).alias("j"), "node")
    outside = placed.where("outside").select("home", F.explode(F.sequence(F.lit(0), F.col("all") - 1)).alias("i"), deal("few", 2).alias("j"), "node")
    return every.unionByName(outside).distinct()


def _within_blocks(dealt: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links (u, v) that connect all similar documents of each (home, i, j)."""

    def compare(group: pa.Table) -> pa.Table:
        nodes = group["node"].to_numpy()
        sets = [_TokenSet(t.as_buffer(), percent) for t in group["tokens"]]
        n = np.array([len(s.values) for s in sets], np.float32)
        needed = np.minimum(SHARED, np.ceil(np.minimum(n[:, None], n) * percent / 100))
        likely = np.ones((len(sets), len(sets)), bool)
        for k in range(2):
            likely &= _shared_tokens([s.beginnings[k] for s in sets]) >= needed
        same = _shared_tokens([s.values for s in sets])
        linked = likely & (100 * same >= percent * (n[:, None] + n - same))
        np.fill_diagonal(linked, True)
        label, before = np.arange(len(sets)), None
        while before is None or (label != before).any():
            before = label
            label = np.where(linked, label, len(sets)).min(axis=1)
        return pa.table({"u": nodes[label != np.arange(len(sets))], "v": nodes[label[label != np.arange(len(sets))]]})

    return dealt.join(_named(members, dealt), "node").groupBy("home", "i", "j").applyInArrow(compare, "u long, v long")


def _shared_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets have in common, as products of a matrix of holders."""
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, token, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, token = row[holders[token] > 1], token[holders[token] > 1]
    _, token = np.unique(token, return_inverse=True)
    order = np.argsort(token, kind="stable")
    row, token = row[order], token[order]
    same = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(token[-1]) + 1 if len(token) else 0, 4096):
        a, b = np.searchsorted(token, (low, low + 4096))
        held = np.zeros((len(sets), 4096), np.float32)
        held[row[a:b], token[a:b] - low] = 1
        same += held @ held.T
    return same


def near_duplicate_groups(df: DataFrame, key: str = "doc_id", column: str = "text", size: int = 4, percent: int = 85) -> DataFrame:
    """(key, n_shingles, component_id) of every row: its group of linked documents.

    Rows are linked if 100 * shared shingles >= ``percent`` * shingles of either; shingles are runs
    of ``size`` lower-cased words, or the whole text if it has fewer. ``component_id`` is the smallest
    ``key`` in the group. Texts that are null or without words are linked with nothing and keep
    their own key; rows without a key take part, and have no ``component_id`` if none in their group
    has a key. Repeated rows stay.
    """
    placed = materialize(_group(df, key, column, size, percent))
    lowest = placed.where("n > 0").groupBy("group").agg(F.min("id").alias("lowest"))
    return placed.join(lowest, "group", "left").select(
        F.col("id").alias(key),
        F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("lowest")).otherwise(F.col("id")).alias("component_id"),
    )


def keep_first(df: DataFrame, key: str = "doc_id", column: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Only the row with the smallest ``key`` of each near-duplicate group, with all its columns.

    Texts without words are in no group and all stay. Rows that repeat both key and text count once.
    """
    placed = materialize(_group(df, key, column, size, percent))
    order = F.min(F.struct(F.col("id").isNull(), F.col("id"), F.col("version")))
    first = placed.where("n > 0").groupBy("group").agg(order.alias("f")).select("f.id", "f.version")
    kept = first.unionByName(placed.where("n = 0").select("id", "version").distinct())
    # The join and the removal of repeated rows are dealt by one column, so that texts are shuffled once.
    kept = kept.withColumn("place", F.xxhash64("id", "version"))
    rows = df.select(F.struct("*").alias("row"), F.col(key).alias("own"), F.xxhash64(column).alias("text"))
    chosen = rows.withColumn("place", F.xxhash64("own", "text")).join(kept, "place")
    chosen = chosen.where(F.col("own").eqNullSafe(F.col("id")) & (F.col("text") == F.col("version")))
    return chosen.dropDuplicates(["place", "own", "text"]).select("row.*")


def _length(n: np.ndarray, percent: int) -> np.ndarray:
    """Tokens at the beginning of a set of ``n`` among which similar sets must share enough."""
    needed = (n * percent + 99) // 100
    return n - needed + np.minimum(SHARED, needed)


def _enough(count: str, n: str, m: str, percent: int) -> Column:
    """Whether ``count`` shared tokens are as many as similar sets of these sizes must have."""
    return F.col(count) >= F.least(F.lit(SHARED), F.floor((F.least(n, m) * percent + 99) / 100))


def _bitmap(nodes: DataFrame) -> Broadcast:
    """A bitmap of fixed size that marks all ``nodes``, and few others as long as they are much fewer than its bits."""
    slots = nodes.select(F.pmod("node", F.lit(BITMAP)).cast("int").alias("slot")).distinct().toPandas()["slot"]
    bitmap = np.zeros(BITMAP, bool)
    bitmap[slots.to_numpy(np.int64)] = True
    return nodes.sparkSession.sparkContext.broadcast(np.packbits(bitmap, bitorder="little"))


def _marked(bitmap: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    slot = nodes % BITMAP
    return (bitmap[slot >> 3] >> (slot & 7) & 1).astype(bool)


def _named(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """The ``members`` that ``nodes`` name, and few others. Token sets are long, so the rest is not to be shuffled."""
    wanted = _bitmap(nodes)

    @F.pandas_udf("boolean")
    def may_be_named(node: pd.Series) -> pd.Series:
        return pd.Series(_marked(wanted.value, node.to_numpy(np.int64)))

    return members.where(may_be_named("node"))


def _members(rows: DataFrame, candidates: DataFrame, size: int) -> DataFrame:
    """(node, tokens) of the candidates, six bytes per token.

    The texts are read again and filtered by a bitmap of fixed size, so that few others are shuffled.
    """
    wanted = _bitmap(candidates)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch, "text"):
                values, offsets = _token_sets(texts, size)
                nodes, at = np.unique(_set_keys(values, offsets), return_index=True)
                kept = _marked(wanted.value, nodes) & (np.diff(offsets)[at] > 0)
                packed = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]
                sets = [packed[offsets[i] : offsets[i + 1]].tobytes() for i in at[kept]]
                yield pa.RecordBatch.from_arrays([pa.array(nodes[kept]), pa.array(sets, pa.binary())], names=["node", "tokens"])

    return stored(rows.mapInArrow(collect, "node long, tokens binary").dropDuplicates(["node"]), "similarity")


def _unpack(tokens: bytes) -> np.ndarray:
    return np.pad(np.frombuffer(tokens, np.uint8).reshape(-1, 6), ((0, 0), (0, 2))).view("<u8").reshape(-1)


class _TokenSet:
    """One set with its beginnings under the second and third order."""

    def __init__(self, tokens: bytes, percent: int):
        self.values = _unpack(tokens)
        length = int(_length(np.array([len(self.values)]), percent)[0])
        self.beginnings = []
        for seed in (1, 2):
            order = mix(self.values ^ np.uint64(seed))
            self.beginnings.append(np.sort(order)[:length])

    def similar(self, other: _TokenSet, percent: int) -> bool:
        n, m = len(self.values), len(other.values)
        needed = min(SHARED, (min(n, m) * percent + 99) // 100)
        for a, b in zip(self.beginnings, other.beginnings):
            if _overlap(a, b) < needed:
                return False
        same = _overlap(self.values, other.values)
        return 100 * same >= percent * (n + m - same)


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    both = np.sort(np.concatenate((a, b)))
    return int((both[1:] == both[:-1]).sum())


def _verified(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs (u, v) that share enough under the other two orders, and whose sets are similar.

    The partners of a document follow it in one stream; those of a popular one are spread over
    several streams.
    """
    salted = pairs.withColumn("salt", F.pmod(F.xxhash64("node"), F.lit(SALTS)))
    heads = salted.select(F.col("other").alias("node"), "other", "salt").distinct()
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = salted.select("node", "other", "salt").unionByName(heads)
    listed = listed.join(_named(members, listed), "node")
    streams = listed.repartition(parts, "other", "salt").sortWithinPartitions("other", "salt", F.col("node") != F.col("other"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, leader = None, None
        for batch in batches:
            u, v = [], []
            for node, other, tokens in zip(batch["node"].to_pylist(), batch["other"].to_pylist(), batch["tokens"]):
                own = _TokenSet(tokens.as_buffer(), percent)
                if node == other:
                    head, leader = node, own
                elif head == other and own.similar(leader, percent):
                    u.append(node), v.append(other)
            yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], names=["u", "v"])

    return streams.mapInArrow(compare, "u long, v long")


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, similarity of at least 0.85."""
    return near_duplicate_groups(documents(spark, root))
