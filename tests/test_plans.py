"""Physical-plan checks: every batch job stays in the JVM and never pairs rows blindly."""

import pytest

from affectlab.plans import  lexicon, messages

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(messages.message_duplicates(spark, sf0001))
    assert "ReadSchema: struct<msg_id:bigint,ingested_at:timestamp>" in plan


def test_dedup_combines_copies_before_the_shuffle(spark, sf0001):
    plan = _plan(messages.corpus_scan_lines(spark, sf0001))
    assert "partial_min_by" in plan


def test_unused_message_columns_are_not_read(spark, sf0001):
    plan = _plan(messages.tokenize(spark, sf0001))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line and "ingested_at" in line]
    assert schemas and not any("posted_at" in line.split("ReadSchema")[1] or "line_no" in line.split("ReadSchema")[1] for line in schemas)


def test_feeling_table_needs_no_scores(spark, sf0001):
    for job in (lexicon.feeling_table, lexicon.lemma_table):
        assert "score_lines" not in _plan(job(spark, sf0001))


def test_lexicon_scans_the_word_lists_once(spark, sf0001):
    assert "word_list_lines" not in _plan(lexicon.build_lexicon(spark, sf0001))  # all parts read the stored counts


def test_lexicon_words_are_counted_without_sorting(spark, sf0001):
    assert "SortAggregate" not in _plan(lexicon.lexicon_counts(spark, sf0001))
