"""Withdrawn messages leave every stored table and stay out (made-up messages)."""

import datetime as dt

import pytest

from affectlab.operators import hashtags, symbols
from affectlab.plans.message_store import MessageStore
from affectlab.sources.dictionaries import SymbolLists, TextDictionaries
from affectlab.sources.messages import corpus_lines
from tests.support import bag

SCHEMA = "msg_id long, path string, line_no long, text string, posted_at timestamp, ingested_at timestamp"
DICTS = TextDictionaries(punctuation=("!",), stop_words=("the",))
SYMBOLS = SymbolLists({"pos": ("😀",), "emoticon_neg": (":(",)})


def _lines(spark, ids, day=1):
    path = lambda i: "tweets/nolabel.txt" if i % 10 == 9 else f"tweets/a_en_{'joy' if i % 2 else 'fear'}_1.txt"
    when = dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)
    rows = [(i, path(i), i, None if i == 4 else f"#tag{i % 3} the 😀 #only{i}", when, when) for i in ids]
    return spark.createDataFrame(rows, SCHEMA)


def _assert_holds(store, lines):
    """All three tables equal those computed from ``lines`` alone."""
    corpus = corpus_lines(lines)
    assert bag(store.read("corpus").collect()) == bag(corpus.collect())
    assert bag(store.read("symbol_profile").collect()) == bag(symbols.symbol_counts(corpus, SYMBOLS, "substring").collect())
    counts = hashtags.count_hashtags(hashtags.extract_hashtags(corpus, DICTS))
    assert bag(store.read("hashtag_counts").collect()) == bag(counts.collect())


def test_withdrawals_reach_all_tables_and_last(spark, tmp_path, monkeypatch):
    store = MessageStore(spark, str(tmp_path / "store"), DICTS, SYMBOLS)
    store.withdraw(spark.createDataFrame([(3,)], "msg_id long"))  # before anything was delivered
    store.deliver(_lines(spark, range(20)))
    store.deliver(_lines(spark, range(15, 30), day=2))
    _assert_holds(store, _lines(spark, [i for i in range(20) if i != 3]).unionByName(_lines(spark, range(20, 30), day=2)))

    # the run stops after the list was stored and before the tables were changed
    listed = spark.createDataFrame([(1,), (1,), (4,), (9,), (22,), (777,), (None,)], "msg_id long")
    monkeypatch.setattr(store, "apply_withdrawals", lambda: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError):
        store.withdraw(listed)
    monkeypatch.undo()
    out = {1, 3, 4, 9, 22}
    left = _lines(spark, set(range(20)) - out).unionByName(_lines(spark, set(range(20, 30)) - out, day=2))
    store.withdraw(listed)
    _assert_holds(store, left)
    before = store.parts()
    store.withdraw(listed)
    assert store.parts() == before
    store.deliver(_lines(spark, [1, 4, 777, 5, 40], day=3))  # withdrawn ones come again
    _assert_holds(store, left.unionByName(_lines(spark, [40], day=3)))
    assert "#only1" not in {r.hashtag for r in store.read("hashtag_counts").collect()}
    assert len(store.superseded()) >= 4 and not set(store.superseded()) & {f"{store.folder}/corpus/{p}" for p in store.parts()["corpus"]}


def test_untouched_deliveries_are_not_written_again(spark, tmp_path):
    store = MessageStore(spark, str(tmp_path / "store"), DICTS, SYMBOLS)
    store.deliver(_lines(spark, range(5)))
    store.deliver(_lines(spark, range(5, 9)))
    first, second = store.parts()["corpus"]
    store.withdraw(spark.createDataFrame([(7,)], "msg_id long"))
    assert first in store.parts()["corpus"] and second not in store.parts()["corpus"]
