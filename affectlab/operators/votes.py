"""The lexicon emotion that the words of a message speak for most."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affectlab.operators import blocks

TOLERANCE = 1e-9


def lexicon_emotions(messages: DataFrame, words: DataFrame, shares: DataFrame) -> DataFrame:
    """As ``emotions_of_messages``, with the words given as rows (msg_id, word), one per occurrence."""
    lists = words.groupBy("msg_id").agg(F.collect_list("word").alias("words"))
    return emotions_of_messages(messages.select("msg_id", "feeling").join(lists, "msg_id", "left"), shares)


def emotions_of_messages(messages: DataFrame, shares: DataFrame) -> DataFrame:
    """(msg_id, feeling, lexicon_feeling, matched, score): one row per message.

    ``messages`` has msg_id, feeling and words, and ``shares`` (feeling, lemma, percentage) each word's share of
    an emotion. An emotion's score is the sum of its shares over the words. The highest wins; scores within
    ``TOLERANCE`` of it are equal to it, and of those the emotion first in code-point order wins. Without any
    known word the emotion is null.
    """
    entries = shares.select(F.col("lemma").alias("word"), F.col("feeling").alias("item"), F.col("percentage").alias("value"))
    schema = "msg_id long, feeling string, lexicon_feeling string, matched long, score double"
    return blocks.with_entries(messages.select("msg_id", "feeling", "words"), entries, _winners, schema)


def _winners(block: pd.DataFrame, shares: pd.DataFrame) -> pd.DataFrame:
    sums = blocks.item_sums(block, shares)
    top = sums.groupby("at")["total"].transform("max")
    best = sums[top - sums["total"] < TOLERANCE * top].sort_values("item").drop_duplicates("at").set_index("at")
    judged = block[["msg_id", "feeling"]].join(best)
    judged["matched"] = judged["matched"].fillna(0).astype("int64")
    return judged[["msg_id", "feeling", "item", "matched", "total"]].set_axis(["msg_id", "feeling", "lexicon_feeling", "matched", "score"], axis=1)
