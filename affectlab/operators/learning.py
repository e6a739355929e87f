"""Models over cleaned message words: emotion classification and word-emotion inference."""

from __future__ import annotations

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affectlab.operators import blocks


def train_and_label(
    train: DataFrame, test: DataFrame, num_features: int = 1 << 18, smoothing: float = 1.0
) -> DataFrame:
    """Fit a multinomial naive Bayes model on (words, feeling) and label the test rows.

    Words are hashed into ``num_features`` term-count features. Training is one
    distributed aggregation of per-class term counts; prediction is a per-row dot
    product, so both scale with the data. Returns (msg_id, predicted).
    """
    indexer = StringIndexer(inputCol="feeling", outputCol="label", handleInvalid="skip")
    tf = HashingTF(inputCol="words", outputCol="features", numFeatures=num_features)
    nb = NaiveBayes(smoothing=smoothing, modelType="multinomial", featuresCol="features", labelCol="label")
    model = Pipeline(stages=[indexer, tf, nb]).fit(train)
    labels = model.stages[0].labels
    to_name = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    featurised = model.stages[1].transform(test)
    scored = model.stages[2].transform(featurised)
    return to_name.transform(scored).select("msg_id", "predicted")


def infer_word_emotions(word_rows: DataFrame, lemmas: DataFrame) -> DataFrame:
    """As ``emotions_of_unlisted_words``, with the words given as rows (msg_id, word), one per occurrence."""
    return emotions_of_unlisted_words(word_rows.groupBy("msg_id").agg(F.collect_list("word").alias("words")), lemmas)


def emotions_of_unlisted_words(messages: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Assign each message word that no word list contains to a lexicon emotion.

    For an unlisted word w and a lexicon emotion F, ``cooccurrences`` is the number of
    tokens that are lemmas of F in the messages holding w (summed over those messages).
    The word goes to the emotion with the most co-occurrences (ties to the smaller
    name); ``share`` is that emotion's part of all of w's co-occurrences and
    ``messages`` the number of messages holding w. Emotions are counted once per message
    and added up within each block of messages, so no word pairs are formed.
    """
    listed = lemmas.select(F.col("lemma").alias("word"), F.col("feeling").alias("item"), F.lit(1.0).alias("value")).distinct()
    parts = blocks.with_entries(messages.select("words"), listed, _cooccurrences, "word string, feeling string, hits long, messages long")
    sums = parts.groupBy("word", "feeling").agg(F.sum("hits").alias("hits"), F.sum("messages").alias("messages"))
    place = F.when(F.col("hits") > 0, F.struct(-F.col("hits"), "feeling"))
    words = sums.groupBy("word").agg(
        F.min_by(F.struct("feeling", "hits"), place).alias("best"), F.sum("hits").alias("all"), F.sum("messages").alias("messages")
    )
    return words.where(F.col("all") > 0).select(
        "word",
        "best.feeling",
        F.col("best.hits").alias("cooccurrences"),
        (F.col("best.hits") / F.col("all")).alias("share"),
        "messages",
    )


def _cooccurrences(block: pd.DataFrame, listed: pd.DataFrame) -> pd.DataFrame:
    """(word, feeling, hits, messages) of the unlisted words; the number of messages has a row of its own."""
    unlisted = blocks.occurrences(block).drop_duplicates()
    unlisted = unlisted[~unlisted["word"].isin(listed["word"])]
    pairs = unlisted.merge(blocks.item_sums(block, listed), on="at")
    hits = pairs.groupby(["word", "item"], as_index=False, dropna=False).agg(hits=("matched", "sum")).assign(messages=0)
    counts = unlisted.groupby("word", as_index=False).agg(messages=("at", "size")).assign(item=None, hits=0)
    columns = ["word", "item", "hits", "messages"]
    return pd.concat([hits[columns].astype({"item": object}), counts[columns]]).set_axis(["word", "feeling", "hits", "messages"], axis=1)
