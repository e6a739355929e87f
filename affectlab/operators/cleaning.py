"""DataFrame operators that apply the text functions to a message corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affectlab.functions import text as T
from affectlab.sources.dictionaries import TextDictionaries


def with_clean(corpus: DataFrame, dictionaries: TextDictionaries, text_col: str = "text") -> DataFrame:
    """Adds ``clean``: the cleaned text (null stays null).

    Same chain as ``functions.text.clean_text``, staged in two projections: the
    punctuation-free text becomes a column of its own, so the tokeniser (which looks at
    its input several times) reuses it instead of deleting punctuation again.
    """
    stripped = corpus.withColumn("_stripped", T.strip_chars(text_col, dictionaries.punctuation))
    tokens = T.drop_words(T.drop_placeholders(T.tokenize("_stripped")), dictionaries.stop_words)
    tokens = T.expand_slang(tokens, dictionaries.slang)
    return stripped.withColumn("clean", T.squeeze_spaces(T.join_tokens(tokens))).drop("_stripped")


def clean_corpus(corpus: DataFrame, dictionaries: TextDictionaries) -> DataFrame:
    """(msg_id, feeling, clean)."""
    return with_clean(corpus, dictionaries).select("msg_id", "feeling", "clean")


def tokens_of(corpus: DataFrame) -> DataFrame:
    """(msg_id, tokens): raw text split on single spaces."""
    return corpus.select("msg_id", T.tokenize("text").alias("tokens"))


def without_placeholders(corpus: DataFrame) -> DataFrame:
    return corpus.select("msg_id", T.drop_placeholders(T.tokenize("text")).alias("tokens"))


def without_stop_words(corpus: DataFrame, dictionaries: TextDictionaries) -> DataFrame:
    return corpus.select("msg_id", T.drop_words(T.tokenize("text"), dictionaries.stop_words).alias("tokens"))


def with_slang_expanded(corpus: DataFrame, dictionaries: TextDictionaries) -> DataFrame:
    return corpus.select("msg_id", T.expand_slang(T.tokenize("text"), dictionaries.slang).alias("tokens"))


def without_punctuation(corpus: DataFrame, dictionaries: TextDictionaries) -> DataFrame:
    return corpus.select("msg_id", T.strip_chars("text", dictionaries.punctuation).alias("text"))


def squeezed(corpus: DataFrame) -> DataFrame:
    return corpus.select("msg_id", T.squeeze_spaces("text").alias("text"))


def clean_words(corpus: DataFrame, dictionaries: TextDictionaries, keep: tuple[str, ...] = ("msg_id", "feeling")) -> DataFrame:
    """Adds ``words``: the non-empty tokens of the cleaned text (null text gives null)."""
    cleaned = with_clean(corpus, dictionaries)
    return cleaned.select(*keep, T.words_of("clean").alias("words"))


def word_rows(corpus: DataFrame, dictionaries: TextDictionaries, keep: tuple[str, ...] = ("msg_id", "feeling")) -> DataFrame:
    """One row per cleaned word occurrence: (*keep, word)."""
    # explode_outer: a plain explode makes the optimizer add a non-empty-array filter
    # below the projections, which would run the whole cleaning chain twice per row.
    rows = clean_words(corpus, dictionaries, keep).select(*keep, F.explode_outer("words").alias("word"))
    return rows.where(F.col("word").isNotNull())
