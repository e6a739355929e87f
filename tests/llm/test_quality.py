"""Quality scores: held-out accuracy on made-up text, and shrinkage of small sites."""

import random

from affectlab.llm.quality import score_documents, shrunken_rates


def test_sparse_sites_stay_near_the_rate_above(spark):
    rows = [("big", "a", 0.9)] * 300 + [("big", "b", 0.9)] * 200 + [("bad", "a", 0.1)] * 400 + [("new", "a", 0.0), (None, None, 1.0)]
    rates = {(r.host, r.path): r.rate for r in shrunken_rates(spark.createDataFrame(rows, "host string, path string, evidence double"), ["host", "path"]).collect()}
    assert len(rates) == 5 and rates["big", "a"] > 0.85 and rates["bad", "a"] < 0.15
    assert 0.0 < rates["new", "a"] < 0.5 and 0.5 < rates[None, None] < 1.0


def test_held_out_documents(spark, documents_of):
    rng = random.Random(9)
    vocab = [f"wort{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400)]
    rows, labels = [], []
    for i in range(500):
        good = rng.random() < 0.7
        words = rng.choices(vocab, k=rng.randint(5, 80))
        rows.append((i, " ".join(words) + "." if good else " ".join(w + "%%&" for w in words)))
        labels.append((i, int(good), 0))
    rows += [(900, None), (901, ""), (1, rows[1][1]), (None, "some text")]
    root = documents_of(rows, labels=spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    out = score_documents(spark, root).collect()
    assert len(out) == len(rows)
    truth = {i: bool(q) for i, q, _ in labels}
    held = [r for r in out if r.held_out and r.doc_id in truth]
    assert sum(r.keep == truth[r.doc_id] for r in held) >= 0.97 * len(held) > 50
    empty = documents_of([], labels=spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert score_documents(spark, empty).count() == 0
