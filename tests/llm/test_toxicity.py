"""Toxicity learned from made-up document labels: held-out accuracy and located sentences."""

import random

from pyspark.sql import functions as F

from affectlab.llm.toxicity import fit, labelled_sample, score, score_documents

INSULTS = ["blargh", "snorkfool", "snorkhead", "zibbet"]  # invented insults


def _rows(n=600, seed=2):
    rng = random.Random(seed)
    vocab = [f"plain{i}" for i in range(300)]
    rows = []
    for i in range(n):
        toxic = rng.random() < 0.2
        sentences = [" ".join(rng.choices(vocab, k=rng.randint(3, 15))) for _ in range(rng.randint(1, 12))]
        if toxic:
            k = rng.randrange(len(sentences))
            sentences[k] += " " + rng.choice(INSULTS)
        rows.append((i, ". ".join(sentences) + ".", int(toxic)))
    return rows


def test_held_out_documents_and_sentences(spark, documents_of):
    rows = _rows()
    odd = [(1000, None), (1001, ""), (1002, "blargh"), (1002, "blargh"), (1003, "fine words. " * 20000 + "You zibbet!"), (None, "x")]
    labels = [(i, y) for i, _, y in rows] + [(1, None), (2, rows[2][2]), (None, 1)]
    table = spark.createDataFrame([(i, 1, y) for i, y in labels], "doc_id long, quality int, toxic int")
    root = documents_of([(i, t) for i, t, _ in rows] + odd, labels=table)
    out = score_documents(spark, root).collect()
    assert len(out) == len(rows) + len(odd)
    truth = {i: y for i, _, y in rows}
    held = [r for r in out if r.held_out and r.doc_id in truth]
    assert len(held) > 80 and sum(r.predicted == truth[r.doc_id] for r in held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in out)
    by_id = {r.doc_id: r for r in out}
    assert by_id[1000].predicted == by_id[1001].predicted == 0 and by_id[1002].predicted == 1
    assert [s.strip() for s in by_id[1003].toxic_sentences] == ["You zibbet"]


def test_one_class_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (2, None, "y")], "doc_id long, text string, Toxicity string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    model = fit(labelled_sample(docs, labels))
    out = score(docs, model)
    assert out.columns == ["doc_id", "text", "toxicity", "toxic_sentences"]
    assert all(abs(r.toxicity - 0.75) < 0.01 for r in out.collect())
    assert score(docs.limit(0), fit(labelled_sample(docs, labels.limit(0)))).where(F.lit(True)).count() == 0
