"""Fingerprints against exact shingle sets, and edits against a plain loop."""

import hashlib
import random

import numpy as np

from affectlab.llm import fingerprints as fp


def _shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _texts():
    """Made-up texts: near copies, short and empty ones, one very long."""
    rng = random.Random(1)
    vocab = [f"w{i}" for i in range(500)]
    base = rng.choices(vocab, k=400)
    texts = []
    for edits in (0, 1, 5, 20, 60):
        words = list(base)
        for i in rng.sample(range(400), edits):
            words[i] = "changed"
        texts.append(" ".join(words))
    return texts + [" ".join(rng.choices(vocab, k=30000)), "one", "", "a b", " \n", "é漢😀" * 50]


def test_estimates_are_close_to_exact_sets():
    texts = _texts()
    found = fp.sketches([t.encode() for t in texts])
    for a, x in zip(texts, found):
        assert np.array_equal(fp.from_text(fp.to_text(x)), x)
        assert abs(fp.distinct_shingles(x) - len(_shingles(a))) <= 0.35 * len(_shingles(a))
        for b, y in zip(texts, found):
            one, two = _shingles(a), _shingles(b)
            exact = len(one & two) / len(one | two) if one | two else 1.0
            assert abs(fp.resemblance(x, y) - exact) < 0.2
            assert abs(fp.containment(x, y) - (len(one & two) / len(one) if one else 1.0)) < 0.25
            assert np.array_equal(fp.merge(x, y), fp.sketches([b""])[0]) or len(fp.merge(x, y)) == min(128, len(one | two))


def _expected(rows):
    rows = sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is None, r[0] or 0, r[1].encode()))
    out = []
    for k, (i, text) in enumerate(rows):
        following = rows[(k + 1) % len(rows)][1]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        out.append((i, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    return sorted(out, key=str)


def test_edits_follow_the_order_of_ids(spark, documents_of):
    rows = [(3 * i, t) for i, t in enumerate(_texts() * 4)] + [(7, None), (7, "again"), (7, "again"), (None, "no id é")]
    out = fp.compare_edits(spark, documents_of(rows)).collect()
    assert sorted(((r.doc_id, r.n_chars, r.edited_sha256) for r in out), key=str) == _expected(rows)
    by_id = {r.doc_id: r for r in out}
    assert by_id[0].fingerprint == by_id[33].fingerprint and 0.2 < by_id[0].near_edited <= 1.0
    one = fp.compare_edits(spark, documents_of([(5, "a b c d")])).collect()
    assert [(r.doc_id, r.near_next) for r in one] == [(5, 1.0)]
    assert fp.compare_edits(spark, documents_of([])).count() == 0


def test_merged_parts(spark):
    texts = _texts()
    df = spark.createDataFrame([(k % 2, t, "x") for k, t in enumerate(texts)], "part int, text string, SKETCH string")
    merged = {r.part: r.sketch for r in fp.merge_parts(fp.add_sketches(df), "part").collect()}
    for part in (0, 1):
        expected = np.zeros(0, np.uint64)
        for s in fp.sketches([t.encode() for t in texts[part::2]]):
            expected = fp.merge(expected, s)
        assert merged[part] == expected.astype(np.int64).tolist()
