"""Near-duplicate groups equal those of a comparison of all pairs."""

import random

import pytest

from affectlab.llm import similarity_join
from affectlab.llm.similarity_join import group_documents


def _shingles(text):
    words = [w for w in (text or "").lower().split()]
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def _expected(rows):
    sets = [_shingles(t) for _, t in rows]
    group = list(range(len(rows)))

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            same = len(a & sets[j])
            if same and 100 * same >= 85 * (len(a) + len(sets[j]) - same):
                group[find(i)] = find(j)
    lowest = {}
    for i, (doc_id, _) in enumerate(rows):
        lowest[find(i)] = min((x for x in (lowest.get(find(i)), doc_id) if x is not None), default=None)
    return sorted(((d, len(sets[i]), lowest[find(i)] if sets[i] else d) for i, (d, _) in enumerate(rows)), key=str)


def _rows():
    """Made-up texts: chains of ever more edited copies, a passage in most texts, short and odd rows."""
    rng = random.Random(4)
    vocab = [f"w{i}" for i in range(800)]
    passage = " ".join(rng.choices(vocab, k=40))
    rows, texts = [], []
    for _ in range(12):
        base = rng.choices(vocab, k=rng.choice([12, 60, 200]))
        for _ in range(rng.randint(1, 25)):
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                base[rng.randrange(len(base))] = rng.choice(vocab)
            texts.append(" ".join(base))
    texts += [" ".join(rng.choices(vocab, k=80)) + " " + passage for _ in range(60)]
    texts += ["one", "ONE", "one two", "one  two\n", "", None, " ", "a b c d", "a b c d e", "x " * 30000]
    rng.shuffle(texts)
    rows = [(7 * i % 1009, t) for i, t in enumerate(texts)]
    return rows + [(5000, texts[0]), (5000, texts[1]), (None, texts[2]), (None, "alone without id"), rows[3]]


@pytest.mark.parametrize("crowd", [200, 5])
def test_same_groups_as_all_pairs(spark, documents_of, monkeypatch, crowd):
    monkeypatch.setattr(similarity_join, "CROWD", crowd)
    monkeypatch.setattr(similarity_join, "BLOCK", 4)
    rows = _rows()
    got = sorted(map(tuple, group_documents(spark, documents_of(rows)).collect()), key=str)
    assert got == _expected(rows)


def test_empty_table(spark, documents_of):
    assert group_documents(spark, documents_of([])).count() == 0


def test_work_grows_with_a_crowd_not_its_square(spark, documents_of, monkeypatch):
    """Token sets that are sent to be compared, for one group of near copies and one four times as large."""
    sent = []
    for name in ("_verified", "_within_blocks"):

        def counted(rows, *rest, call=getattr(similarity_join, name)):
            sent.append(rows.count())
            return call(rows, *rest)

        monkeypatch.setattr(similarity_join, name, counted)
    totals = []
    for size in (300, 1200):
        rng = random.Random(1)
        base = [f"w{i}" for i in range(400)]
        rows = [(i, " ".join(base[:k] + [f"x{i}"] + base[k + 1 :])) for i, k in ((i, rng.randrange(400)) for i in range(size))]
        rows += [(size + i, " ".join(base[: 340 - i] + [f"y{i}.{k}" for k in range(60)])) for i in range(3)]  # stragglers
        sent.clear()
        found = group_documents(spark, documents_of(rows)).collect()
        assert {r.component_id for r in found if r.doc_id < size} == {0}
        totals.append(sum(sent))
    assert totals[1] <= 5 * totals[0] and totals[1] < 10 * 1200


def test_columns_with_clashing_names_stay(spark):
    rows = [(1, "a b c d e f", 5, "x"), (2, "a b c d e f", 6, "y"), (3, None, 7, "z"), (3, None, 7, "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, id long, _version string")
    assert sorted(map(tuple, similarity_join.keep_first(df).collect())) == [rows[0], rows[2]]


def test_only_named_token_sets_are_moved(spark):
    members = spark.range(-500, 500).selectExpr("id * 7919 AS node", "CAST('tokens' AS BINARY) AS tokens")
    nodes = members.where("node % 5 = 0").select("node")
    assert {r.node for r in similarity_join._named(members, nodes).collect()} == {r.node for r in nodes.collect()}


def test_texts_are_shuffled_once(spark):
    df = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "d e f"), (None, "")], "doc_id long, text string")
    kept = similarity_join.keep_first(df)
    assert "hashpartitioning(own" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(kept.collect(), key=str) == sorted(df.distinct().collect(), key=str)
