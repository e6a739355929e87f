"""Removed passages equal those of a scan over all 100-byte strings in document order."""

import hashlib
import random
import zlib

from affectlab.llm import repeats
from affectlab.llm.repeats import deduplicate_passages


def _expected(rows):
    seen, out = {}, []
    unique = {(d, t or "") for d, t in rows}
    order = sorted(unique, key=lambda r: (r[0] is None, r[0] or 0, zlib.crc32(r[1].encode()) >> 1))
    for doc_id, text in order:
        data = text.encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen[data[i : i + 100]] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append(((doc_id, text), (doc_id, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())))
    by_row = dict(out)
    return sorted((by_row[d, t or ""] for d, t in rows), key=str)


def _rows():
    """Made-up texts with copies, shared passages of many lengths, and runs of one character."""
    rng = random.Random(8)
    vocab = [f"wörd{i}" for i in range(60)] + ["a", "of"]
    passages = [" ".join(rng.choices(vocab, k=k)) for k in (5, 14, 16, 18, 25, 80)]
    texts = []
    for _ in range(120):
        parts = [" ".join(rng.choices(vocab, k=rng.randint(0, 60)))]
        for _ in range(rng.randint(0, 3)):
            parts += [rng.choice(passages)[rng.randint(0, 9) :], " ".join(rng.choices(vocab, k=rng.randint(0, 9)))]
        texts.append(" ".join(parts))
    texts += [texts[3], texts[3], "x" * 350, "y" + "x" * 120, "ab" * 200, "", None, "z" * 99, "\0" * 230, passages[5] + "!" + passages[5]]
    rows = [(i * 7 % 1000, t) for i, t in enumerate(texts)]
    return rows + [rows[5], (rows[6][0], texts[9]), (None, texts[12]), (None, "q" * 150)]


def test_same_as_plain_scan(spark, documents_of):
    rows = _rows()
    got = sorted(map(tuple, deduplicate_passages(spark, documents_of(rows)).collect()), key=str)
    assert got == _expected(rows)


def test_empty_table(spark, documents_of):
    assert deduplicate_passages(spark, documents_of([])).count() == 0


def test_only_short_texts(spark, documents_of):
    rows = [(1, "short"), (2, "short"), (3, None), (4, "")]
    got = sorted(map(tuple, deduplicate_passages(spark, documents_of(rows)).collect()), key=str)
    assert got == _expected(rows)


def test_lines_in_many_surroundings_split(spark, documents_of, monkeypatch):
    """Made-up texts that repeat lines of 45 to 99 bytes, mostly between different words."""
    monkeypatch.setattr(repeats, "CROWD", 20)
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    lines = [letters(n) for n in (45, 70, 93, 99)]
    rows = [(i, letters(rng.randint(0, 70)) + rng.choice(lines) + letters(rng.randint(0, 70))) for i in range(500)]
    rows += [(500 + i, rows[i][1][rng.randint(0, 30) :] + letters(5)) for i in range(100)] + [rows[7], (None, rows[8][1])]
    root = documents_of(rows)
    compared = repeats.compared_runs(spark.read.parquet(f"{root}/documents.parquet"))[1]
    sizes = [r["count"] for r in compared.groupBy("anchor").count().collect()]
    assert sizes and max(sizes) <= 20
    got = sorted(map(tuple, deduplicate_passages(spark, root).collect()), key=str)
    assert got == _expected(rows)
