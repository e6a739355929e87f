"""Graph, similarity and model jobs against brute-force versions on small inputs."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from affectlab.operators import graph, learning
from affectlab.plans import messages


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    return {x: min(g) for g in groups.values() for x in g}


def test_components_on_a_long_chain_and_stars(spark):
    # a path of 200 nodes (diameter 199), two stars and an isolated edge
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(199)]
    stars = [("hub", f"s{i}") for i in range(30)] + [("zz", "aa")] + [("k1", "k2")]
    edges = chain + stars
    df = spark.createDataFrame(edges, "u string, v string")
    got = {r["node"]: r["component"] for r in graph.connected_components(spark, df).collect()}
    assert got == _union_find(edges)


def test_few_edges_are_contracted_without_a_shuffle(spark):
    edges = spark.range(0, 100, 1, 8).selectExpr("id AS u", "id + 1 AS v").checkpoint().coalesce(1)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the size of the graph were overestimated
    try:
        plan = graph._small_star(graph._large_star(edges, True), True)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning" not in plan


def _brute_jaccard(sets, threshold):
    out = {}
    items = sorted(sets.items())
    for (ia, a), (ib, b) in combinations(items, 2):
        j = len(a & b) / len(a | b)
        if j >= threshold:
            out[(ia, ib)] = j
    return out


def _brute_propagation(msgs, seeds, rounds):
    words = sorted({w for m in msgs for w in m})
    w = defaultdict(int)
    for m in msgs:
        for a, b in combinations(sorted(set(m)), 2):
            w[(a, b)] += 1
            w[(b, a)] += 1
    out = {}
    for res, seed in seeds.items():
        s = {x: seed.get(x, 0.0) for x in words}
        for _ in range(rounds):
            nxt = dict(s)
            for v in words:
                if v in seed:
                    continue
                den = sum(w[(v, u)] for u in words if u != v)
                if den:
                    nxt[v] = sum(w[(v, u)] * s[u] for u in words if u != v) / den
            s = nxt
        for v in words:
            if v not in seed and any(w[(v, u)] for u in words if u != v):
                out[(res, v)] = s[v]
    return out


def test_score_propagation_matches_pairwise_definition(spark):
    # made-up messages as word lists, and two score resources
    msgs = [["a", "b", "c"], ["b", "c", "d"], ["d", "e"], ["a", "e", "f", "f"], ["g"], ["c", "h"]]
    seeds = {"r1": {"a": 1.0, "d": -2.0}, "r2": {"c": 0.5}}
    inc = spark.createDataFrame([(i, x) for i, m in enumerate(msgs) for x in m], "msg_id long, word string")
    seed_df = spark.createDataFrame(
        [(r, x, v) for r, d in seeds.items() for x, v in d.items()], "lexical_resource string, word string, seed double"
    )
    got = {(r[0], r[1]): r[2] for r in graph.propagate_scores(spark, inc, seed_df, rounds=10).collect()}
    expected = _brute_propagation(msgs, seeds, 10)
    assert got.keys() == expected.keys()
    for k in got:
        assert got[k] == pytest.approx(expected[k], abs=1e-9)


def test_word_emotion_inference_brute_force(spark):
    # made-up messages: lexicon words l1 (Joy), l2 (Anger); x and y are unlisted
    msgs = {1: ["x", "l1", "l1"], 2: ["x", "l2"], 3: ["y", "l2", "l2", "x"], 4: ["z"]}
    rows = spark.createDataFrame([(m, w) for m, ws in msgs.items() for w in ws], "msg_id long, word string")
    lemmas = spark.createDataFrame([("Joy", "l1"), ("Anger", "l2")], "feeling string, lemma string")
    got = {r["word"]: (r["feeling"], r["cooccurrences"], r["messages"]) for r in learning.infer_word_emotions(rows, lemmas).collect()}
    assert got == {"x": ("Anger", 3, 3), "y": ("Anger", 2, 1)}


def test_score_propagation_moves_each_word_once_per_block(spark):
    # made-up messages: 3,000 times the same words in changing pairs
    messages = spark.range(3000).selectExpr("array('a', concat('w', id % 7)) AS words").coalesce(1)
    blocks = graph._word_blocks(messages).collect()
    assert [sorted(b["words"]) for b in blocks] == [["a", *[f"w{i}" for i in range(7)]]]
    assert sum(blocks[0]["weights"]) == 6000
