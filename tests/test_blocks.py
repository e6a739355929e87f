"""Looking up the words of messages block by block."""

import pandas as pd

from affectlab.operators import learning, votes

SCORES = [("a", "good", 1.0), ("a", "good", 3.0), ("a", "bad", -1.0), ("b", "good", 5.0), ("", "good", 9.0)]


def _messages(spark, rows):
    return spark.createDataFrame(rows, "msg_id long, feeling string, words array<string>")


def test_messages_without_known_words_keep_their_row(spark):
    shares = spark.createDataFrame([("Joy", "q", 0.1)], "feeling string, lemma string, percentage double")
    got = votes.emotions_of_messages(_messages(spark, [(1, "joy", ["z"]), (2, None, None)]), shares).collect()
    assert sorted((r.msg_id, r.feeling, r.lexicon_feeling, r.matched, r.score) for r in got) == [(1, "joy", None, 0, None), (2, None, None, 0, None)]


def test_unlisted_words_add_up_over_blocks(spark):
    lemmas = spark.createDataFrame([("Joy", "a"), ("Fear", "b"), ("Joy", "b")], "feeling string, lemma string")
    messages = _messages(spark, [(1, "joy", ["w", "w", "b"]), (2, "joy", ["w", "a", "a"]), (3, "joy", ["w", "v"])]).repartition(3)
    got = [tuple(r) for r in learning.emotions_of_unlisted_words(messages, lemmas).collect()]
    assert got == [("w", "Joy", 3, 0.75, 3)]
