"""Codes equal those of a plain k-means in whole numbers."""

import hashlib
import math
import random

import numpy as np
import pytest

from affectlab.llm.vector_codes import compress, compress_embeddings, nearest, nearest_from

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def _expected(rows, parts=16, entries=64, rounds=2):
    kept = [(i, [math.floor(256 * x) for x in v], lab) for i, v, lab, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0], r[1]))
    width = len(kept[0][1]) // parts
    cut = lambda v: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)]
    books = [list(b) for b in zip(*(cut(v) for _, v, _ in kept[:entries]))]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    codes = lambda v: [min(range(len(b)), key=lambda e: (away(x, b[e]), e)) for x, b in zip(cut(v), books)]
    for _ in range(rounds):
        members = {}
        for _, v, _ in kept:
            for p, (x, e) in enumerate(zip(cut(v), codes(v))):
                members.setdefault((p, e), []).append(x)
        for (p, e), own in members.items():
            books[p][e] = tuple(sum(c) // len(own) for c in zip(*own))
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    final = [(i, codes(v), v, lab) for i, v, lab in kept]
    error = [sum(away(x, b[e]) for x, b, e in zip(cut(v), books, c)) for _, c, v, _ in final]
    of = {}
    for (*_, lab), e in zip(final, error):
        of[lab] = of.get(lab, 0) + e
    return sorted((i, bytes(c).hex(), e, of[lab], digest) for (i, c, _, lab), e in zip(final, error))


def _rows(n, width=2):
    """Made-up vectors in clusters, with repeats and odd ones."""
    rng = random.Random(n)
    centres = [[rng.uniform(-1, 1) for _ in range(16 * width)] for _ in range(9)]
    rows = [(i * 7 % 1009, [x + rng.gauss(0, 0.2) for x in rng.choice(centres)], rng.choice([1, 2, None]), "x") for i in range(n)]
    odd = [None, [None] + [0.0] * (16 * width - 1), [float("nan")] * 16 * width, [float("inf")] * 16 * width]
    rows += [(2000 + i, v, 1, "x") for i, v in enumerate(odd)] + rows[:5] + [(3000 + i, rows[3][1], 2, "x") for i in range(30)]
    return [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], lab, c) for i, v, lab, c in rows]


@pytest.mark.parametrize("n", [400, 20])
def test_same_codes_as_plain_k_means(spark, tmp_path, n):
    rows = _rows(n)
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(map(tuple, compress_embeddings(spark, str(tmp_path)).collect())) == _expected(rows)


def test_balls_find_the_nearest_entry():
    rng = np.random.default_rng(5)
    for spread in (1, 6, 50):
        entries = rng.integers(-spread, spread, (40, 3)).astype(float)
        x = rng.integers(-spread, spread, (3000, 3)).astype(float)
        want = nearest(x, entries)
        assert (nearest_from(x, entries, rng.integers(0, 40, 3000)) == want).all()
        assert (nearest_from(x, entries, want) == want).all()


def test_empty_table_and_unequal_lengths(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert compress_embeddings(spark, str(tmp_path)).count() == 0
    with pytest.raises(ValueError):
        compress(spark.createDataFrame([(1, [0.0] * 15, 1, "x")], SCHEMA))
