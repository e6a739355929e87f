"""Hot keys: one message delivered thousands of times, one file and one hashtag holding a
third of all rows. Results must stay exact; the rows here are made up for the test."""

import datetime as dt
import random
import tempfile

import pytest

from affectlab.plans import messages
from affectlab.plans import messages_sql as MS
from tests.support import assert_same_bag


@pytest.fixture(scope="module")
def skewed_root(spark, sf0001):
    rng = random.Random(7)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in ("text_dictionaries", "emoji_list_lines", "word_list_lines", "score_lines"):
        spark.read.parquet(f"{sf0001}/{t}.parquet").write.parquet(f"{root}/{t}.parquet")
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    # one message delivered 3000 times, later copies sometimes without text
    for k in range(3000):
        text = "#hot hello :) 😁" if k == 0 or rng.random() < 0.5 else None
        rows.append((1, "tweets/feed_en_joy_hot.txt", 0, text, base, base + dt.timedelta(seconds=k + 10)))
    msg = 2
    words = ["#hot", "#cold", "#Joy", "a#b", "hi", "USERNAME", "the", "lol", ":(", "xD", "🍕", ""]
    for i in range(6000):
        path = "tweets/feed_en_joy_hot.txt" if i % 3 == 0 else f"tweets/crawl_it_{rng.choice(['anger', 'fear'])}_{i % 7}.txt"
        n = rng.randint(0, 8)
        text = " ".join(["#hot"] + [rng.choice(words) for _ in range(n)]) if i % 3 == 0 else " ".join(
            rng.choice(words) for _ in range(n)
        )
        ts = base + dt.timedelta(minutes=i)
        rows.append((msg, path, i, text, ts, ts + dt.timedelta(seconds=5)))
        if i % 50 == 0:
            rows.append((msg, path, i, text, ts, ts + dt.timedelta(seconds=5)))
        msg += 1
    df = spark.createDataFrame(
        rows, "msg_id long, path string, line_no long, text string, posted_at timestamp, ingested_at timestamp"
    )
    df.repartition(8).write.parquet(f"{root}/message_lines.parquet")
    return root


@pytest.mark.parametrize(
    "job, sql",
    [
        (messages.corpus_scan_lines, MS.CORPUS_SCAN_LINES),
        (messages.hashtag_counts, MS.HASHTAG_COUNTS),
        (messages.hashtag_top_k, MS.HASHTAG_TOP_K),
        (messages.hashtag_cooccurrence, MS.HASHTAG_COOCCURRENCE),
        (messages.symbol_profile, MS.SYMBOL_PROFILE),
        (messages.message_duplicates, MS.MESSAGE_DUPLICATES),
        (messages.message_word_frequencies, MS.MESSAGE_WORD_FREQUENCIES),
        (messages.corpus_scan_files, MS.CORPUS_SCAN_FILES),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_exact_under_hot_keys(spark, skewed_root, job, sql):
    assert_same_bag(job(spark, skewed_root), skewed_root, sql)


def test_hot_message_keeps_its_first_delivery(spark, skewed_root):
    row = messages.corpus_scan_lines(spark, skewed_root).where("msg_id = 1").collect()
    assert len(row) == 1 and row[0]["text"] == "#hot hello :) 😁"
