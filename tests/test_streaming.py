"""Streaming jobs fed in ingestion order, stopped and restarted, against batch results."""

import tempfile

import pytest
from pyspark.sql import functions as F

from affectlab.plans import messages
from affectlab.plans import messages_sql as MS
from affectlab.sources.dictionaries import load_symbol_lists, load_text_dictionaries
from affectlab.sources.tables import Tables
from affectlab.streaming import jobs
from affectlab.streaming import windows_sql as WS
from tests.streaming_support import arrival_bounds, stage_slices
from tests.support import assert_same_bag, bag

SLICES = 5


@pytest.fixture(scope="module")
def arrivals(spark, odd):
    t = Tables(spark, odd)
    dicts = load_text_dictionaries(t.text_dictionaries())
    symbols = load_symbol_lists(t.emoji_list_lines(), dicts)
    return dicts, symbols, arrival_bounds(spark, odd, SLICES)


def _run_in_two_sittings(spark, odd, bounds, run):
    """Stage the first slices, run, stop; stage the rest, run again from the checkpoint."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{work}/landing"
    stage_slices(spark, odd, landing, bounds, 0, 2)
    run(f"{landing}/*", work)
    stage_slices(spark, odd, landing, bounds, 2, len(bounds) + 1)
    return run(f"{landing}/*", work), work


def test_streaming_hashtag_counts_equal_batch(spark, odd, arrivals):
    dicts, _, bounds = arrivals
    out, _ = _run_in_two_sittings(spark, odd, bounds, lambda src, w: jobs.run_hashtag_counts(spark, src, w, dicts))
    assert_same_bag(out, odd, MS.HASHTAG_COUNTS)


def test_streaming_symbol_profile_appends_each_message_once(spark, odd, arrivals):
    dicts, symbols, bounds = arrivals
    out, _ = _run_in_two_sittings(
        spark, odd, bounds, lambda src, w: jobs.run_symbol_profile(spark, src, w, dicts, symbols)
    )
    assert_same_bag(out, odd, MS.SYMBOL_PROFILE)


def test_incremental_message_analysis(spark, odd, arrivals):
    dicts, symbols, bounds = arrivals
    out, work = _run_in_two_sittings(
        spark, odd, bounds, lambda src, w: jobs.run_message_analysis(spark, src, w, dicts, symbols)
    )
    assert_same_bag(out, odd, MS.HASHTAG_COUNTS)
    assert_same_bag(spark.read.parquet(f"{work}/symbol_profile").drop("batch"), odd, MS.SYMBOL_PROFILE)


def test_streaming_dedup_keeps_earliest_delivery(spark, odd, arrivals):
    _, _, bounds = arrivals
    out, work = _run_in_two_sittings(spark, odd, bounds, lambda src, w: jobs.run_dedup_messages(spark, src, w))
    assert_same_bag(out, odd, MS.CORPUS_SCAN_LINES)
    assert_same_bag(spark.read.parquet(f"{work}/rejects"), odd, MS.MESSAGE_REJECTS)


def test_streaming_hourly_hashtags(spark, odd, arrivals):
    dicts, _, bounds = arrivals
    out, work = _run_in_two_sittings(spark, odd, bounds, lambda src, w: jobs.run_hourly_hashtags(spark, src, w, dicts))
    assert_same_bag(out, odd, WS.HOURLY_HASHTAGS)
    late = spark.read.parquet(f"{work}/late/batch=*")
    corpus = messages.corpus_scan_lines(spark, odd)
    lag = F.unix_micros("ingested_at") - F.unix_micros("posted_at")
    expected = corpus.where(F.col("posted_at").isNull() | (lag > 86_400_000_000))
    assert bag(late.select("msg_id").collect()) == bag(expected.select("msg_id").collect())


def test_streaming_sliding_volume(spark, odd, arrivals):
    _, _, bounds = arrivals
    out, _ = _run_in_two_sittings(spark, odd, bounds, lambda src, w: jobs.run_sliding_volume(spark, src, w))
    assert_same_bag(out, odd, WS.SLIDING_VOLUME)


def test_streaming_trending_hashtags(spark, odd, arrivals):
    dicts, _, bounds = arrivals
    out, _ = _run_in_two_sittings(spark, odd, bounds, lambda src, w: jobs.run_trending_hashtags(spark, src, w, dicts))
    assert_same_bag(out, odd, WS.TRENDING_HASHTAGS)
    assert bag(out.select("window_start", "rank").collect()) == bag(out.select("window_start", "rank").distinct().collect())


def _lines(spark, rows):
    """Made-up message lines: (msg_id, minute posted, minute ingested) after a fixed midnight."""
    at = lambda minute: f"timestamp_seconds(1704067200 + 60 * {minute})"
    parts = [
        f"select {i}L msg_id, 'made/up_file_joy.txt' path, {i}L line_no, 'hi #a' text, {at(p)} posted_at, {at(g)} ingested_at"
        for i, p, g in rows
    ]
    return spark.sql(" union all ".join(parts)).coalesce(1)


def test_future_posting_time_loses_no_later_message(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = 24 * 60
    sittings = [
        [(1, 10, 11), (2, 40 * day, 12)],  # the second claims a posting time weeks ahead
        [(3, 70, 80), (4, 20, 81)],
        [(5, 75, 3 * 60), (6, 5, 3 * 60)],
        [(7, 3 * day, 3 * day + 1)],
        [(8, 3 * day + 4, 3 * day + 9)],
    ]
    for i, rows in enumerate(sittings):
        _lines(spark, rows).write.parquet(f"{work}/landing/slice={i}")
        out = jobs.run_sliding_volume(spark, f"{work}/landing/*", work)
    seen = [p for rows in sittings for _, p, _ in rows]
    want = {}
    for minute in seen:
        for start in range(minute // 15 * 15 - 45, minute // 15 * 15 + 1, 15):
            want[start] = want.get(start, 0) + 1
    got = out.select((F.unix_micros("window_start") / 60_000_000 - 1704067200 / 60).cast("int"), "messages").collect()
    assert {r[0]: r[1] for r in got} == want and len(got) == len(want)


def test_interrupted_batch_write_counts_once(spark, monkeypatch):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/counts"
    rows = spark.createDataFrame([("JOY", "#a", 1)], jobs.HASHTAG_COUNT_SCHEMA)
    write = jobs.batch_folder_writer(table)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(jobs, "rename_folder", stop)
        with pytest.raises(KeyboardInterrupt):
            write(rows, 0)
    assert jobs.read_batch_folders(spark, table, jobs.HASHTAG_COUNT_SCHEMA).count() == 0
    write(rows, 0)
    write(rows, 0)
    assert [r["count"] for r in jobs.summed_counts(spark, table).collect()] == [1]
