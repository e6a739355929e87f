"""Approximate and sampled jobs, checked against exact values and their stated bounds."""

import json
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from affectlab.plans import lexicon, messages
from tests.support import bag


def test_approx_distinct_within_five_percent(spark, sf001):
    est = {r["feeling"]: r["estimate"] for r in messages.approx_distinct_hashtags(spark, sf001).collect()}
    exact = Counter(r["feeling"] for r in messages.hashtag_counts(spark, sf001).collect())
    assert est.keys() == exact.keys()
    for f, n in exact.items():
        assert abs(est[f] - n) <= 0.05 * n


def test_heavy_hitters_bounds(spark, sf001):
    counts = messages.hashtag_counts(spark, sf001).collect()
    totals = defaultdict(int)
    for r in counts:
        totals[r["feeling"]] += r["count"]
    got = {(r["feeling"], r["hashtag"]): r["estimate"] for r in messages.approx_heavy_hitter_hashtags(spark, sf001).collect()}
    for r in counts:
        key, n = (r["feeling"], r["hashtag"]), totals[r["feeling"]]
        if r["count"] >= 0.01 * n:
            assert key in got and abs(got[key] - r["count"]) <= 0.001 * n
        if r["count"] < 0.009 * n:
            assert key not in got


def test_length_quantiles_rank_error(spark, sf001):
    from affectlab.operators.cleaning import clean_words
    from affectlab.sources.dictionaries import load_text_dictionaries
    from affectlab.sources.messages import corpus_lines
    from affectlab.sources.tables import Tables

    t = Tables(spark, sf001)
    words = clean_words(corpus_lines(t.message_lines()).where(F.col("text").isNotNull()), load_text_dictionaries(t.text_dictionaries()))
    lengths = defaultdict(list)
    for r in words.select("feeling", F.size("words").alias("n")).collect():
        lengths[r["feeling"]].append(r["n"])
    for r in messages.approx_length_quantiles(spark, sf001).collect():
        xs = sorted(lengths[r["feeling"]])
        n = len(xs)
        for q, v in ((0.5, r["q50"]), (0.9, r["q90"]), (0.99, r["q99"])):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_sample_is_independent_per_message(spark, sf001):
    corpus = messages.corpus_scan_lines(spark, sf001)
    sample = messages.sampled_messages(spark, sf001)
    rows = sample.collect()
    assert len(rows) == len({r["msg_id"] for r in rows})
    assert bag(sample.join(corpus, list(corpus.columns), "left_anti").collect()) == Counter()
    sizes = Counter(r["feeling"] for r in rows)
    for r in corpus.groupBy("feeling").count().collect():
        n = r["count"]
        sd = math.sqrt(n * 0.01 * 0.99)
        assert abs(sizes.get(r["feeling"], 0) - 0.01 * n) <= 4 * sd + 1e-9
    again = messages.sampled_messages(spark, sf001)
    assert bag(again.collect()) == bag(rows)


def test_json_documents_parse_back(spark, sf001):
    docs = {r["FEELING"]: r["lemmas"] for r in lexicon.nest_lemmas(spark, sf001).collect()}
    for r in lexicon.lexicon_json(spark, sf001).collect():
        parsed = json.loads(r["json"])
        assert parsed["FEELING"] == r["FEELING"]
        want = [
            {"LEMMA": x["LEMMA"], "PERCENTAGE": x["PERCENTAGE"],
             "lexicalRes": [{"LEXICAL_RESOURCE": y["LEXICAL_RESOURCE"], "count": y["count"]} for y in x["lexicalRes"]]}
            for x in docs[r["FEELING"]]
        ]
        assert parsed["lemmas"] == want
