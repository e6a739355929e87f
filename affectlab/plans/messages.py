"""Message jobs: each takes ``(spark, root)`` and reads ``<root>/<table>.parquet``.

The accepted corpus (labelled messages, one row per msg_id from its earliest delivery)
is the input of every message statistic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from affectlab.functions import text as T
from affectlab.operators import cleaning, hashtags, surges, symbols, words
from affectlab.sources import messages as M
from affectlab.sources.dictionaries import load_symbol_lists, load_text_dictionaries
from affectlab.sources.tables import Tables

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts) -> F.Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _corpus(t: Tables) -> DataFrame:
    return M.corpus_lines(t.message_lines())


def _dicts(t: Tables):
    return load_text_dictionaries(t.text_dictionaries())


def corpus_scan_lines(spark: SparkSession, root: str) -> DataFrame:
    return _corpus(_tables(spark, root))


def corpus_scan_files(spark: SparkSession, root: str) -> DataFrame:
    return M.corpus_files(_tables(spark, root).message_lines())


def message_rejects(spark: SparkSession, root: str) -> DataFrame:
    return M.message_rejects(_tables(spark, root).message_lines())


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.tokens_of(_corpus(_tables(spark, root)))


def strip_punctuation(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return cleaning.without_punctuation(_corpus(t), _dicts(t))


def drop_placeholders(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.without_placeholders(_corpus(_tables(spark, root)))


def drop_stop_words(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return cleaning.without_stop_words(_corpus(t), _dicts(t))


def expand_slang(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return cleaning.with_slang_expanded(_corpus(t), _dicts(t))


def squeeze_spaces(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.squeezed(_corpus(_tables(spark, root)))


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return cleaning.clean_corpus(_corpus(t), _dicts(t))


def extract_hashtags(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return hashtags.extract_hashtags(_corpus(t), _dicts(t))


def hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return hashtags.count_hashtags(hashtags.extract_hashtags(_corpus(t), _dicts(t)))


def hashtag_top_k(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return hashtags.top_k(hashtag_counts(spark, root), k)


def hashtag_feeling_share(spark: SparkSession, root: str) -> DataFrame:
    return hashtags.hashtag_feeling_share(hashtag_counts(spark, root))


def daily_hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    corpus = _corpus(t).where(F.col("posted_at").isNotNull())
    tags = hashtags.extract_hashtags(corpus, _dicts(t), keep=("posted_at",))
    daily = tags.withColumn("day", utc_day("posted_at"))
    return hashtags.count_hashtags(daily, by=("day", "feeling")).select("day", "feeling", "hashtag", "count")


def feeling_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    corpus = _corpus(t).where(F.col("posted_at").isNotNull())
    cleaned = cleaning.with_clean(corpus, _dicts(t))
    flagged = cleaned.select(
        utc_day("posted_at").alias("day"),
        "feeling",
        F.coalesce(F.exists(T.tokenize("clean"), lambda tok: tok.contains("#")), F.lit(False)).alias("tagged"),
    )
    return flagged.groupBy("day", "feeling").agg(
        F.count("*").alias("messages"),
        F.count(F.when(F.col("tagged"), 1)).alias("with_hashtag"),
    )


def hashtag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    tags = hashtags.extract_hashtags(_corpus(t), _dicts(t))
    return hashtags.hashtag_pairs(tags, by=("feeling",), min_messages=2)


def _symbols(t: Tables, dicts=None):
    dicts = dicts or _dicts(t)
    return load_symbol_lists(t.emoji_list_lines(), dicts)


def emoji_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return symbols.symbol_counts(
        _corpus(t), _symbols(t), "substring", ("pos", "neg", "others", "additional"), keep=("msg_id",)
    )


def emoticon_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return symbols.symbol_counts(
        _corpus(t), _symbols(t), "substring", ("emoticon_pos", "emoticon_neg"), keep=("msg_id",)
    )


def symbol_profile(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return symbols.symbol_counts(_corpus(t), _symbols(t), "substring")


def symbol_profile_exact(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return symbols.symbol_counts(_corpus(t), _symbols(t), "exact")


def feeling_symbol_totals(spark: SparkSession, root: str) -> DataFrame:
    return symbols.feeling_symbol_totals(symbol_profile_exact(spark, root))


def message_word_frequencies(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return words.word_frequencies(_corpus(t), _dicts(t))


def emoji_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Which emoji are used under each emotion, and how often, wherever they stand in the text."""
    t = _tables(spark, root)
    listed = _symbols(t).lists
    return symbols.symbol_frequencies(_corpus(t), [s for c in ("pos", "neg", "others", "additional") for s in listed[c]])


def emotion_surges(spark: SparkSession, root: str) -> DataFrame:
    """Each hour's messages per emotion against the emotion's preceding week."""
    return surges.emotion_surges(_corpus(_tables(spark, root)))


def message_length_stats(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return words.length_stats(_corpus(t), _dicts(t))


def message_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return words.message_duplicates(_tables(spark, root).message_lines())


def text_duplicates(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return words.text_duplicates(cleaning.clean_corpus(_corpus(t), _dicts(t)))


def approx_distinct_hashtags(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct hashtags per feeling (relative error ~rsd)."""
    t = _tables(spark, root)
    tags = hashtags.extract_hashtags(_corpus(t), _dicts(t))
    return tags.groupBy("feeling").agg(F.approx_count_distinct("hashtag", rsd).cast("double").alias("estimate"))


def approx_heavy_hitter_hashtags(spark: SparkSession, root: str, support: float = 0.01) -> DataFrame:
    """Hashtags holding at least ``support`` of their feeling's hashtag uses.

    Counts come from a partial aggregate per (feeling, hashtag), so they are exact; the
    per-feeling total is a second aggregate over those counts.
    """
    counts = hashtag_counts(spark, root)
    totals = counts.groupBy("feeling").agg(F.sum("count").alias("n"))
    heavy = counts.join(totals, "feeling").where(F.col("count") >= F.lit(support) * F.col("n"))
    return heavy.select("feeling", "hashtag", F.col("count").cast("double").alias("estimate"))


def approx_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return words.length_quantiles(_corpus(t), _dicts(t))


def sampled_messages(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each accepted message kept independently with probability ``fraction``.

    The draw is a hash of (msg_id, seed), so a recomputed partition keeps the same rows.
    """
    corpus = _corpus(_tables(spark, root))
    u = F.pmod(F.xxhash64("msg_id", F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return corpus.where(u < F.lit(fraction))


def emoji_dictionary(spark: SparkSession, root: str) -> DataFrame:
    from affectlab.sources.emoji import emoji_dictionary as parse

    return parse(_tables(spark, root).emoji_list_lines())


def dictionary_checks(spark: SparkSession, root: str) -> DataFrame:
    from affectlab.operators.quality import dictionary_checks as checks

    return checks(_tables(spark, root).text_dictionaries())


def week_start(day) -> F.Column:
    """The Monday on or before a date."""
    return F.date_sub(day, F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)))


def hashtag_weekly_share(spark: SparkSession, root: str) -> DataFrame:
    """How each hashtag's uses split across emotions, week by week (UTC weeks from Monday).

    One row per (week, hashtag, feeling) with the count, the hashtag's total that week and
    the share; a hashtag whose shares move between weeks is changing emotion.
    """
    t = _tables(spark, root)
    corpus = _corpus(t).where(F.col("posted_at").isNotNull())
    tags = hashtags.extract_hashtags(corpus, _dicts(t), keep=("posted_at",))
    weekly = tags.withColumn("week", week_start(utc_day("posted_at")))
    counts = hashtags.count_hashtags(weekly, by=("week", "feeling"))
    total = F.sum("count").over(Window.partitionBy("week", "hashtag"))
    return counts.select(
        "week",
        "hashtag",
        "feeling",
        "count",
        total.cast("bigint").alias("week_total"),
        (F.col("count") / total).alias("share"),
    )
