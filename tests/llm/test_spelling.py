"""Spelling variants equal those found by comparing all words."""

import random

import numpy as np
import pytest

from affectlab.llm import spelling
from affectlab.llm.spelling import choose_pivots, group_variants


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(counts):
    near = {w: sorted(((-n, v) for v, n in counts.items() if _near(w, v))) for w in counts}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 2 * counts[w] else None for w in counts}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def _counts():
    """Made-up words of few letters, so that many are near each other and hold repeated pairs."""
    rng = random.Random(8)
    words = {"".join(rng.choices(rng.choice(["ab", "abcdé", "abcdefghijklmnopÿ"]), k=rng.randint(5, 9))) for _ in range(1500)}
    words |= {"x" * 40, "x" * 41, "x" * 20 + "y" + "x" * 20, "aaaaa", "aaaaaa", "ababab", "bababa", "😀abcd", "😀abcé"}
    return {w: rng.choice([3, 3, 4, 6, 8, 12, 30, 100]) for w in sorted(words)}


@pytest.mark.parametrize("compared", [spelling.COMPARED, 50])
def test_same_variants_as_all_pairs(spark, monkeypatch, compared):
    monkeypatch.setattr(spelling, "COMPARED", compared)
    monkeypatch.setattr(spelling, "CHUNK", 1000)
    counts = _counts()
    occurrences = [(w, "x") for w, n in counts.items() for _ in range(n)]
    occurrences += [("seldom", "x")] * 2 + [("abcd", "x")] * 9 + [(None, "x")] * 9 + [("", "x")] * 9
    got = group_variants(spark.createDataFrame(occurrences, "word string, near string")).collect()
    assert len(got) == len(counts) and {tuple(r) for r in got} == _expected(counts)


def test_pivots_do_not_overlap_and_cost_least():
    rng = np.random.default_rng(3)
    places = np.sort(np.argsort(rng.random((500, 6)), axis=1)[:, :3], axis=1)
    costs = rng.integers(1, 50, (500, 3))
    for place, cost, chosen in zip(places, costs, choose_pivots(places, costs)):
        options = [(cost[i] + cost[j], (place[i], place[j])) for i in range(3) for j in range(i + 1, 3) if place[j] - place[i] >= 2]
        assert (min(options)[0], tuple(chosen)) in options


def test_empty_table(spark):
    assert group_variants(spark.createDataFrame([], "word string")).count() == 0
