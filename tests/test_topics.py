"""Planted topics are found again in made-up messages."""

import math
import random

import numpy as np

from affectlab.operators import topics
from affectlab.operators.topics import topics_by_feeling

SCHEMA = "feeling string, words array<string>"


def test_planted_topics_and_their_feelings(spark):
    rng = random.Random(6)
    themes = {"joy": [f"sun{i}" for i in range(12)], "fear": [f"storm{i}" for i in range(12)], "trust": [f"home{i}" for i in range(12)]}
    rows = []
    for _ in range(900):
        theme = rng.choice(list(themes))
        feeling = theme if rng.random() < 0.9 else rng.choice(list(themes))
        rows.append((feeling, rng.choices(themes[theme], k=12)))
    rows += [("joy", []), ("joy", None), ("joy", ["never-again"])]
    got = topics_by_feeling(spark.createDataFrame(rows, SCHEMA), topics=3, top=8).collect()
    assert math.isclose(sum(r.messages for r in got), 900, rel_tol=1e-6)
    found = {}
    for r in got:
        if r.share > 0.5:
            kinds = {w.rstrip("0123456789") for w in r.words}
            assert len(kinds) == 1 and r.lift > 1.5
            found[kinds.pop()] = r.feeling
    assert found == {"sun": "joy", "storm": "fear", "home": "trust"}
    for topic in {r.topic for r in got}:
        assert math.isclose(sum(r.share for r in got if r.topic == topic), 1)


def test_no_frequent_word(spark):
    assert topics_by_feeling(spark.createDataFrame([("joy", ["a", "a", "a"]), ("joy", ["b"])], SCHEMA)).count() == 0
    assert topics_by_feeling(spark.createDataFrame([], SCHEMA)).count() == 0


def test_messages_worked_out_together_match_single_ones():
    rng = np.random.default_rng(3)
    factors, prior = rng.random((40, 4)), np.full(4, 0.25)
    lengths = np.array([1, 7, 3, 30])
    words = rng.integers(0, 40, lengths.sum())
    together = topics.message_topics(words, lengths, factors, prior)
    assert np.allclose(together.sum(axis=1), lengths + 1)
    for own, weights in zip(np.split(words, lengths.cumsum()[:-1]), together):
        assert np.allclose(weights, topics.message_topics(own, np.array([len(own)]), factors, prior)[0])


def test_every_message_is_in_one_batch(spark):
    rows = spark.createDataFrame([("joy", ["a", "x", "b", "a"])] * 9 + [("fear", ["x"])], SCHEMA).coalesce(1)
    assert topics.frequent_words(rows, 2, 3) == ["a", "x"]
    got = topics._numbered(rows, ["a", "b"], 3).collect()
    assert sorted(r.batch for r in got) == [0, 0, 0, 1, 1, 1, 2, 2, 2]
    assert all(r.words == [0, 1, 0] and r.feeling == "joy" for r in got)
