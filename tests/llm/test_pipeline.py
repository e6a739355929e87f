"""The corpus pipeline on made-up documents with planted cases."""

import hashlib
import random

import corpus_pipeline


def test_planted_cases(spark, documents_of):
    rng = random.Random(11)
    vocab = [f"word{i}" for i in range(3000)]
    text = lambda n: " ".join(rng.choices(vocab, k=n))
    rows = [(i, text(rng.randint(60, 120)) + (". You blargh!" if i % 5 == 0 else ".")) for i in range(300)]
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    passage, item = text(60), text(30)
    clean = text(100)
    planted = [(1000, clean), (1001, clean), (1002, clean + " more"), (1003, f"{text(50)} {passage} {text(50)}"),
               (1004, f"{text(50)} {passage} {text(50)}"), (1005, f"{text(40)} {item} {text(40)}"), (1006, None), (1007, "")]
    root = documents_of(rows + planted, labels=labels, benchmark=spark.createDataFrame([(1, item)], "item_id long, text string"))
    docs = spark.read.parquet(f"{root}/documents.parquet")
    tables = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = spark.createDataFrame(stage(spark, docs, root).collect(), None if name == "token ids" else docs.schema)
        tables[name] = {r.doc_id: r for r in docs.collect()}
        assert name == "token ids" or docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert set(tables["toxicity"]) == {i for i in range(300) if i % 5} | set(range(1000, 1008))
    assert set(tables["toxicity"]) - set(tables["near duplicates"]) == {1001, 1002}
    cut = tables["repeated passages"]
    assert passage in cut[1003].text and len(cut[1004].text) < len(tables["toxicity"][1004].text) - len(passage) + 10
    assert cut[1004].n_chars == len(cut[1004].text) and cut[1006].text is None
    assert set(cut) - set(tables["benchmark passages"]) == {1005}
    assert set(tables["token ids"]) == set(tables["benchmark passages"])
    for i, row in tables["token ids"].items():
        text = tables["benchmark passages"][i].text or ""
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def _all_stages(spark, docs, root):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, root).collect(), docs.schema)
    return docs


def test_repeated_rows_and_clashing_names(spark, documents_of):
    """Made-up documents with columns named like those that the stages add."""
    words = lambda seed: " ".join(random.Random(seed).choices([f"word{i}" for i in range(3000)], k=80))
    rows = [(i, words(i)) for i in range(40)] + [(3, words(3)), (50, None), (50, None)]
    labels = spark.createDataFrame([(i, 1, int(i < 2)) for i in range(10)], "doc_id long, quality int, toxic int")
    root = documents_of(rows, labels=labels, benchmark=spark.createDataFrame([(1, "some other text")], "item_id long, text string"))
    names = ["_id", "_version", "toxicity", "n_words", "hit_spans", "kept", "version", "repeat_doc"]
    docs = spark.read.parquet(f"{root}/documents.parquet")
    docs = docs.selectExpr("*", *[f"concat(doc_id, '{n}') as {n}" for n in names])
    kept = _all_stages(spark, docs, root)
    assert kept.columns == docs.columns
    found = kept.collect()
    assert sorted(r.doc_id for r in found) == [*range(2, 40), 50]  # the first two are labelled toxic
    assert all(r[n] == f"{r.doc_id}{n}" for r in found for n in names)


def test_empty_tables(spark, documents_of):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    root = documents_of([], labels=labels, benchmark=spark.createDataFrame([], "item_id long, text string"))
    assert corpus_pipeline.run(spark, root).count() == 0
