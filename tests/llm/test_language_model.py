"""Word-frequency scores against a plain count; the model must do better on held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np

from affectlab.llm.language_model import _row_sums, score_documents


def _base(rows):
    words = lambda t: (t or "").encode().lower().split() + [None]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 10 == 0
    counts = Counter(w for i, t in rows if not held(i) for w in words(t))
    total, kinds = sum(counts.values()), len(counts)
    score = lambda t: sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words(t))
    return [(i, held(i), len(words(t)), sum(counts[w] > 0 for w in words(t)), total, score(t)) for i, t in rows]


def test_scores(spark, documents_of, monkeypatch):
    rng = random.Random(12)
    frequent = [["the", "of", "and"], ["der", "und", "die"]]
    rare = [[f"{rng.randrange(900)}ing" for _ in range(700)], [f"{rng.randrange(900)}ung" for _ in range(700)]]
    rows = []
    for i in range(600):
        k = rng.randrange(2)
        rows.append((i, " ".join(rng.choice(frequent[k] if j % 2 else rare[k]) for j in range(rng.randint(1, 150)))))
    rows += [(700, None), (701, ""), (702, "the " * 40000 + "zing " * 300), (5, rows[5][1]), (None, "never seen before"), (703, "The OF Ünd")]
    out = score_documents(spark, documents_of(rows)).collect()
    key = lambda r: (str(r[0]), r[2], r[5])
    got, expected = sorted((tuple(r)[:6] for r in out), key=key), sorted(_base(rows), key=key)
    for a, b in zip(got, expected, strict=True):
        assert a[:5] == b[:5] and abs(a[5] - b[5]) < 1e-6 * max(1, abs(b[5]))
    held = [r for r in out if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.1 * sum(r.n_tokens for r in held)
    assert score_documents(spark, documents_of([])).count() == 0


def test_word_three_back_predicts_frequent_words(spark, documents_of):
    """Made-up texts of 60 equally frequent words, each settled by the one three places before it."""
    rng = random.Random(4)
    rows = []
    for i in range(400):
        words = [rng.randrange(60) for _ in range(3)]
        while len(words) < 900:
            words.append((words[-3] * 7 + 1) % 60)
        rows.append((i, " ".join(f"w{w}" for w in words)))
    held = [r for r in score_documents(spark, documents_of(rows)).collect() if r.held_out]
    gain = sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held)
    assert gain > 0.9, gain


def test_gradient_sums_by_row():
    """Rows used once, some times and very often get the plain sum of their occurrences."""
    draw = np.random.default_rng(3)
    for high in (2, 40, 16384):
        rows, slope = draw.integers(0, high, (500, 4)), draw.random((500, 7)).astype(np.float32)
        expected = np.zeros((high, 7))
        np.add.at(expected, rows.reshape(-1), np.repeat(slope, 4, axis=0))
        row, count, total = _row_sums(rows, slope)
        assert len(set(row.tolist())) == len(row) and (count == np.bincount(rows.reshape(-1), minlength=high)[row]).all()
        assert count.sum() == rows.size and np.allclose(total, expected[row], rtol=1e-4)
