"""Induced suffix order and common prefixes against plain sorting."""

import random

import numpy as np
import pytest

from affectlab.llm import suffixes


@pytest.mark.parametrize("spool", [1, 1 << 20])
def test_same_order_as_sorting(monkeypatch, spool):
    monkeypatch.setattr(suffixes, "SPOOL_BYTES", spool)
    rng = random.Random(3)
    for case in range(150):
        letters = rng.choice(["ab", "abc", "a", "\x00\xff", "abcdefgh "])
        parts = ["".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(rng.randint(1, 12))]
        parts += rng.choices(parts, k=3)
        text = [x for p in parts for x in [*(ord(c) + 1 for c in p), 0]]
        n = len(text)
        out = np.concatenate(list(suffixes.sorted_suffixes(np.array(text))), axis=1)
        got = [(int(i), int(s)) for i, s in out.T if text[i]]
        order = sorted((i for i in range(n) if text[i]), key=lambda i: text[i:])
        assert sorted(i for i, _ in got) == sorted(order)
        before = None
        for (i, shared), expected in zip(got, order):
            assert text[i : i + 100] == text[expected : expected + 100], case
            if before is not None:
                a, b = text[before : before + 200], text[i : i + 200]
                exact = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
                assert min(shared, 100) == min(exact, 100), (case, before, i, shared, exact)
            before = i
