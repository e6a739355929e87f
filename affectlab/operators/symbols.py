"""Symbol profile: per-message counts of emoji and emoticon tokens in the raw text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affectlab.functions.symbols import count_in_set
from affectlab.functions.text import tokenize
from affectlab.sources.dictionaries import SYMBOL_COLUMNS, SymbolLists


def symbol_counts(
    corpus: DataFrame,
    symbols: SymbolLists,
    match: str = "substring",
    columns: tuple[str, ...] = SYMBOL_COLUMNS,
    keep: tuple[str, ...] = ("msg_id", "feeling"),
) -> DataFrame:
    """(*keep, *columns): for each list, the number of raw tokens that match it.

    A token counts at most once per list and may count in several lists. Null text
    gives null counts.
    """
    sets = symbols.match_sets(match)
    # Tokens are computed once in their own projection and shared by all counts.
    tokenized = corpus.select(*keep, tokenize("text").alias("_tokens"))
    tokens = F.col("_tokens")
    return tokenized.select(*keep, *[count_in_set(tokens, sets[c]).alias(c) for c in columns])


def feeling_symbol_totals(profile: DataFrame) -> DataFrame:
    """Per feeling: number of messages and the sums of the six counts.

    Null counts (messages without text) are ignored, so a feeling whose messages all lack
    text has null sums."""
    return profile.groupBy("feeling").agg(
        F.count("*").alias("messages"),
        *[F.sum(c).cast("bigint").alias(c) for c in SYMBOL_COLUMNS],
    )


def symbol_frequencies(corpus: DataFrame, symbols: Iterable[str]) -> DataFrame:
    """(feeling, symbol, count, messages): uses of one-character symbols anywhere in the raw text.

    Every occurrence counts, alone, repeated or attached to a word; characters that are not listed are
    ignored. ``messages`` is the number of messages with at least one.
    """
    points = sorted({ord(s) for s in symbols})
    starts = [p for p in points if p - 1 not in points]
    ends = [p for p in points if p + 1 not in points]
    listed = "".join(f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in zip(starts, ends))  # a range is tested faster than its members
    if not listed:
        return corpus.where(F.lit(False)).select("feeling", F.lit("").alias("symbol"), F.lit(0).cast("long").alias("count"), F.lit(0).cast("long").alias("messages"))
    found = corpus.select("feeling", F.regexp_extract_all("text", F.lit(f"[{listed}]"), F.lit(0)).alias("found"))
    uses = F.transform(F.array_distinct("found"), lambda s: F.struct(s.alias("symbol"), F.size(F.filter("found", lambda x: x == s)).alias("n")))
    rows = found.select("feeling", F.explode_outer(uses).alias("u")).where(F.col("u").isNotNull())
    return rows.groupBy("feeling", "u.symbol").agg(F.sum("u.n").alias("count"), F.count("*").alias("messages"))
