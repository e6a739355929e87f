"""Benchmark passages found by the pattern search equal those of a plain scan."""

import hashlib
import random
import re

from affectlab.llm import contamination
from affectlab.llm.contamination import benchmark_overlap, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _expected(doc, items):
    words, hit, found = _words(doc), set(), set()
    for item_id, text in items:
        own = _words(text)
        size = min(10, len(own))
        for a in range(len(own) - size + 1 if own else 0):
            for b in range(len(words) - size + 1):
                if words[b : b + size] == own[a : a + size]:
                    hit.update(range(b, b + size))
                    found.add(item_id)
    ids = ",".join(sorted(str(i) for i in found if i is not None))
    return len(words), len(hit), len(found - {None}), hashlib.sha256(ids.encode()).hexdigest(), bool(hit)


def _case(seed=3):
    """Made-up items and documents over a small vocabulary, so that passages overlap by chance."""
    rng = random.Random(seed)
    vocab = ["ab", "Cd", "é", "x1", "漢", "b-b", "zz", "q"]
    items = [(i, " ".join(rng.choices(vocab, k=rng.choice([1, 3, 8, 10, 14, 30])))) for i in range(9, 21)]
    items = [(i, t) for i, t in items if len(_words(t)) != 1] + [(30, None), (31, "  ..."), (32, "rare"), items[-1], (9, "another text of that id")]
    docs = []
    for i in range(60):
        parts = [" ".join(rng.choices(vocab, k=rng.randint(0, 30)))]
        for _ in range(rng.randint(0, 3)):
            words = (rng.choice(items)[1] or "").split()
            cut = rng.randint(0, 4)
            parts += [" ".join(words[cut:]), rng.choice(["", "\n", "rare", "tail."])]
        docs.append((i, " ".join(parts)))
    return docs + [(90, None), (91, ""), (92, "lone"), (92, "lone"), (93, items[3][1] + " gap " * 3000 + items[3][1])], items


def test_same_as_plain_scan(spark, documents_of, monkeypatch):
    docs, items = _case()
    bench = spark.createDataFrame(items, "item_id long, text string")
    root = documents_of(docs, benchmark=bench)
    expected = sorted((i, *_expected(t, items)) for i, t in docs)
    assert sorted(map(tuple, benchmark_overlap(spark, root).collect())) == expected
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 200)  # several passes give the same
    assert sorted(map(tuple, benchmark_overlap(spark, root).collect())) == expected


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b c", "kept")], "doc_id long, text string, N_WORDS string")
    bench = spark.createDataFrame([(None, "b c")], "item_id long, text string")
    row = find_passages(docs, bench).first()
    assert (row.n_words, row.hit_spans, row.hit_items) == (3, [(1, 3)], [])
    assert find_passages(docs, bench.limit(0)).first().hit_spans == []
    assert find_passages(docs.limit(0), bench).count() == 0
