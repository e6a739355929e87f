"""Stored tables and exports: round trips, idempotent reruns, upserts."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from affectlab.plans import exports
from affectlab.plans import lexicon_sql as LS
from affectlab.plans import messages_sql as MS
from affectlab.runtime import list_files
from affectlab.sinks import files
from tests.support import assert_same_bag, bag


def _fresh(prefix="run-"):
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def test_csv_export_single_part_file_round_trip(spark, sf001):
    out = exports.lexicon_csv_export(spark, sf001)
    assert_same_bag(out, sf001, LS.LEXICON_CONSOLIDATION)


def test_csv_overwrite_and_awkward_text(spark):
    folder = os.path.join(_fresh(), "csv")
    schema = exports.LEXICON_SCHEMA
    # made-up rows for the test: separators, quotes, line breaks, empty and null text
    tricky = [
        ("Joy", 'a,b', 'res "q"', "count", 1.0, 0.5, 2),
        ("Joy", "line\nbreak", "", "score", -0.25, 0.5, 2),
        ("Pos", None, "r", "count", 3.0, 1.0, 1),
        ("Pos", "", "r", "count", 1e-4, 1.0, 1),
    ]
    files.write_csv(spark.createDataFrame([("Old", "x", "r", "count", 1.0, 1.0, 1)], schema), folder)
    files.write_csv(spark.createDataFrame(tricky, schema), folder)
    assert len(list_files(spark, folder, ".csv")) == 1
    back = files.read_csv(spark, folder, schema).collect()
    assert bag(back) == bag(tricky)


def test_csv_refuses_to_replace_a_folder_it_did_not_create(spark):
    folder = _fresh()
    with pytest.raises(FileExistsError):
        files.write_csv(spark.createDataFrame([("Old", "x", "r", "count", 1.0, 1.0, 1)], exports.LEXICON_SCHEMA), folder)


def test_relational_upsert_reruns_keep_lemma_table(spark, sf001):
    out = exports.lexicon_relational_upsert(spark, sf001, runs=3)
    assert_same_bag(out, sf001, LS.LEMMA_TABLE)


def test_message_ingest_is_idempotent(spark, odd):
    store = _fresh()
    first = exports.message_ingest(spark, odd, store, runs=1)
    n = first.count()
    again = exports.message_ingest(spark, odd, store, runs=1)
    assert again.count() == n
    assert_same_bag(again, odd, MS.CORPUS_SCAN_LINES)
    quarantine = spark.read.parquet(f"{store}/quarantine")
    assert_same_bag(quarantine, odd, MS.MESSAGE_REJECTS)


def test_message_analysis_writes_its_tables(spark, odd):
    out_dir = os.path.join(_fresh(), "analysis")
    counts = exports.message_analysis(spark, odd, out_dir)
    assert_same_bag(counts, odd, MS.HASHTAG_COUNTS)
    assert_same_bag(spark.read.parquet(f"{out_dir}/symbol_profile"), odd, MS.SYMBOL_PROFILE)
    assert_same_bag(spark.read.parquet(f"{out_dir}/rejects"), odd, MS.MESSAGE_REJECTS)
    # every accepted message has exactly one profile row
    prof = spark.read.parquet(f"{out_dir}/symbol_profile")
    assert prof.count() == prof.select("msg_id").distinct().count()
    assert Counter(r[0] for r in counts.select(F.col("count") > 0).collect()) == Counter({True: counts.count()})
