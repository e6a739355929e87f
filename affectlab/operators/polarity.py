"""Positive, negative or neutral: judging messages by their words, emoji and emoticons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affectlab.functions.text import strip_chars, tokenize
from affectlab.runtime import materialize
from affectlab.sources.dictionaries import SymbolLists, TextDictionaries


def word_polarity(lemmas: DataFrame, positive: str = "Positive", negative: str = "Negative") -> DataFrame:
    """(word, good, bad): words of the two emotions' lists among ``lemmas`` (feeling, lemma)."""
    listed = lemmas.where(F.col("feeling").isin(positive, negative))
    return listed.groupBy(F.col("lemma").alias("word")).agg(
        F.max(F.col("feeling") == positive).alias("good"), F.max(F.col("feeling") == negative).alias("bad")
    )


def message_polarity(corpus: DataFrame, dictionaries: TextDictionaries, symbols: SymbolLists, polarity: DataFrame) -> DataFrame:
    """(msg_id, feeling, positive, negative, polarity) of every message with text.

    A token that is a positive or negative emoji or emoticon counts as such. Any other token counts,
    without its punctuation, by its entry in ``polarity`` (word, good, bad); the two sides swap after a
    negation word. A token can count on both sides. The larger count decides.
    """
    exact = symbols.match_sets("exact")
    good, bad = exact["pos"] | exact["emoticon_pos"], exact["neg"] | exact["emoticon_neg"]
    plain = lambda t: strip_chars(t, dictionaries.punctuation)
    split = corpus.where(F.col("text").isNotNull()).select(
        "msg_id", "feeling", F.filter(tokenize("text"), lambda t: t != "").alias("tokens")
    )

    def judge(token: Column, i: Column) -> Column:
        before = plain(F.get("tokens", i - 1))
        return F.struct(
            token.isin(sorted(good)).alias("good_symbol"),
            token.isin(sorted(bad)).alias("bad_symbol"),
            F.when(~token.isin(sorted(good | bad)), plain(token)).alias("word"),
            F.coalesce(before.isin(list(dictionaries.negation)), F.lit(False)).alias("negated"),
        )

    # Symbols are judged before the tokens become rows: a count beside them would be made for every row.
    rows = split.select("msg_id", "feeling", F.explode_outer(F.transform("tokens", judge)).alias("t")).select("msg_id", "feeling", "t.*")
    # Stored, so that the tokens of a very common word can be split over tasks.
    judged = rows.join(materialize(polarity.where(F.col("word") != "")), "word", "left")
    side = lambda symbol, own, other: F.count(F.when(F.col(symbol) | F.when(F.col("negated"), F.col(other)).otherwise(F.col(own)), 1))
    totals = judged.groupBy("msg_id", "feeling").agg(
        side("good_symbol", "good", "bad").alias("positive"), side("bad_symbol", "bad", "good").alias("negative")
    )
    verdict = F.when(F.col("positive") > F.col("negative"), "positive").when(F.col("positive") < F.col("negative"), "negative")
    return totals.withColumn("polarity", verdict.otherwise("neutral"))
