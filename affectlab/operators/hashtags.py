"""Hashtag operators over cleaned messages.

A hashtag is any cleaned token containing '#' (so ``a#b`` counts). Counting keeps case
and repeats. All counts are hash aggregates with map-side partial aggregation, which
keeps a dominant emotion or hashtag from concentrating raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affectlab.functions.text import tokenize
from affectlab.operators.cleaning import with_clean
from affectlab.runtime import materialize
from affectlab.sources.dictionaries import TextDictionaries


def extract_hashtags(corpus: DataFrame, dictionaries: TextDictionaries, keep: tuple[str, ...] = ()) -> DataFrame:
    """(msg_id, feeling, *keep, position, hashtag): one row per hashtag token of the cleaned text.

    Hashtag tokens are picked out of the token array (with their positions) before the
    explode, so only hashtags become rows.
    """
    cleaned = with_clean(corpus, dictionaries)
    cols = ["msg_id", "feeling", *keep]
    indexed = F.transform(tokenize("clean"), lambda tok, i: F.struct(i.alias("position"), tok.alias("hashtag")))
    tags = F.filter(indexed, lambda x: x["hashtag"].contains("#"))
    # explode_outer keeps the optimizer from re-running the cleaning in a pushed-down
    # non-empty-array filter; messages without hashtags give one null row, dropped here.
    exploded = cleaned.select(*cols, F.explode_outer(tags).alias("t")).where(F.col("t").isNotNull())
    return exploded.select(*cols, F.col("t.position").cast("int").alias("position"), F.col("t.hashtag").alias("hashtag"))


def count_hashtags(hashtags: DataFrame, by: tuple[str, ...] = ("feeling",)) -> DataFrame:
    """(*by, hashtag, count)."""
    return hashtags.groupBy(*by, "hashtag").agg(F.count("*").alias("count"))


def hashtag_feeling_share(counts: DataFrame) -> DataFrame:
    """(hashtag, feeling, count, hashtag_total, share) from per-feeling hashtag counts."""
    totals = counts.groupBy("hashtag").agg(F.sum("count").alias("hashtag_total"))
    return counts.join(totals, "hashtag").select(
        "hashtag",
        "feeling",
        "count",
        F.col("hashtag_total").cast("bigint").alias("hashtag_total"),
        (F.col("count") / F.col("hashtag_total")).alias("share"),
    )


def top_k(counts: DataFrame, k: int, by: str = "feeling", item: str = "hashtag", buckets: int = 64) -> DataFrame:
    """Ranks 1..k per group by count descending, ties by item ascending (code-point order).

    Ranking runs in two stages so that no task has to sort every item of a large group:
    items are first ranked inside (group, hash bucket of the item), keeping k per
    bucket, and only those survivors (at most ``k * buckets`` per group) are ranked
    again per group. The global top k is always among the bucket-local top k.
    """
    order = (F.col("count").desc(), F.col(item).asc())
    local = counts.withColumn("_bucket", F.pmod(F.xxhash64(item), F.lit(buckets)))
    local_rank = F.row_number().over(Window.partitionBy(by, "_bucket").orderBy(*order))
    survivors = local.withColumn("_r", local_rank).where(F.col("_r") <= k).drop("_r", "_bucket")
    ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(by, F.col("rank").cast("int").alias("rank"), item, "count")


def hashtag_pairs(hashtags: DataFrame, by: tuple[str, ...] = ("feeling",), min_messages: int = 2) -> DataFrame:
    """(*by, hashtag_a, hashtag_b, messages): pairs of distinct hashtags used together in
    at least ``min_messages`` messages.

    A pair can reach ``min_messages`` only if each of its hashtags does, so hashtags
    used in fewer messages of the group are dropped before pairs are formed inside each
    message (a join on ``msg_id`` of its distinct hashtags). Pair counts are partial
    aggregates.
    """
    # read by two branches below: computed once
    per_msg = materialize(hashtags.select("msg_id", *by, "hashtag").distinct())
    counts = per_msg.groupBy(*by, "hashtag").agg(F.count("*").alias("_n"))
    # stored, because adaptive execution splits a very common hashtag only in joins of plain tables
    frequent = materialize(counts.where(F.col("_n") >= min_messages).select(*by, "hashtag"))
    kept = per_msg.join(frequent, [*by, "hashtag"], "left_semi")
    a = kept.select("msg_id", *by, F.col("hashtag").alias("hashtag_a"))
    b = kept.select("msg_id", *[F.col(c).alias(f"_b_{c}") for c in by], F.col("hashtag").alias("hashtag_b"))
    cond = [a["msg_id"] == b["msg_id"], a["hashtag_a"] < b["hashtag_b"]] + [
        a[c] == b[f"_b_{c}"] for c in by
    ]
    pairs = a.join(b, cond).select(*[a[c] for c in by], "hashtag_a", "hashtag_b")
    counted = pairs.groupBy(*by, "hashtag_a", "hashtag_b").agg(F.count("*").alias("messages"))
    return counted.where(F.col("messages") >= min_messages)
