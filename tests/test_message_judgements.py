"""Hand-worked cases of polarity, keywords, surges, symbol uses and lexicon emotions (made-up messages)."""

import datetime as dt
import math

from affectlab.operators import polarity, surges, symbols, votes
from affectlab.operators.lexicon import build_lexicon
from affectlab.sources.dictionaries import SymbolLists, TextDictionaries
from affectlab.sources.lexicon import lexicon_scan, score_scan

DICTS = TextDictionaries(punctuation=("!", ",", "."), negation=("not", "dont"))
SYMBOLS = SymbolLists({"pos": ("😀",), "neg": ("😡",), "emoticon_pos": (":)", "!!"), "emoticon_neg": (":(",)})


def test_negation_swaps_the_next_word_only(spark):
    texts = ["not calm! :)", "not, :) calm", "grim 😀 😀", "don't. dont. mixed", "", None, "!! ! calm calm", "😀😀 not not grim"]
    corpus = spark.createDataFrame([(i, "joy", t) for i, t in enumerate(texts)], "msg_id long, feeling string, text string")
    lemmas = spark.createDataFrame([("Positive", "calm"), ("Positive", "mixed"), ("Negative", "mixed"), ("Negative", "grim"), ("Joy", "not")], "feeling string, lemma string")
    got = {r.msg_id: (r.positive, r.negative, r.polarity) for r in polarity.message_polarity(corpus, DICTS, SYMBOLS, polarity.word_polarity(lemmas)).collect()}
    assert got == {
        0: (1, 1, "neutral"), 1: (2, 0, "positive"), 2: (2, 1, "positive"), 3: (1, 1, "neutral"),
        4: (0, 0, "neutral"), 6: (3, 0, "positive"), 7: (1, 0, "positive"),
    }


def test_surge_counts_silent_hours(spark):
    start = dt.datetime(2026, 1, 1, 5, tzinfo=dt.timezone.utc)
    at = lambda hours, n, feeling="joy": [(feeling, start + dt.timedelta(hours=hours, minutes=7))] * n
    rows = at(0, 1, "fear") + at(1, 2) + at(100, 4) + at(168, 7) + at(168, 1, "anger") + at(169, 3) + [("joy", None)]
    got = {(r.feeling, r.messages): (r.expected, r.surge) for r in surges.emotion_surges(spark.createDataFrame(rows, "feeling string, posted_at timestamp")).collect()}
    deviation = lambda past: math.sqrt(sum(x * x for x in past) / 168 - (sum(past) / 168) ** 2)
    assert got.pop(("anger", 1)) == (0.0, None)
    for n, past in ((7, [2, 4]), (3, [2, 4, 7])):
        expected, surge = got.pop(("joy", n))
        assert math.isclose(expected, sum(past) / 168) and math.isclose(surge, (n - expected) / deviation(past))
    assert not got


def test_symbols_count_wherever_they_stand(spark):
    texts = [("joy", "a😀😀b ☺"), ("joy", "😀‍😡"), ("sad", "]^-\\"), ("sad", None), ("sad", "👍")]
    found = symbols.symbol_frequencies(spark.createDataFrame(texts, "feeling string, text string"), ["😀", "☺", "]", "-", "^", "😀"])
    got = {(r.feeling, r.symbol, r["count"], r.messages) for r in found.collect()}
    assert got == {("joy", "😀", 3, 2), ("joy", "☺", 1, 1), ("sad", "]", 1, 1), ("sad", "^", 1, 1), ("sad", "-", 1, 1)}
    assert symbols.symbol_frequencies(spark.createDataFrame(texts, "feeling string, text string"), []).count() == 0


def test_nearly_equal_emotions_are_tied(spark):
    shares = spark.createDataFrame([("Joy", "a", 0.1), ("Joy", "b", 0.2), ("Fear", "c", 0.3), ("Anger", "a", 0.05)], "feeling string, lemma string, percentage double")
    messages = spark.createDataFrame([(1, "joy"), (2, None), (3, "joy")], "msg_id long, feeling string")
    rows = spark.createDataFrame([(1, "a"), (1, "c"), (1, "b"), (2, "a"), (2, "a"), (3, "z")], "msg_id long, word string")
    got = {r.msg_id: (r.feeling, r.lexicon_feeling, r.matched) for r in votes.lexicon_emotions(messages, rows, shares).collect()}
    assert got == {1: ("joy", "Fear", 1), 2: (None, "Joy", 2), 3: ("joy", None, 0)}
