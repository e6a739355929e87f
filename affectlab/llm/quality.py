"""Document quality by hierarchical empirical Bayes.

A classifier gives each document's own evidence from the shape of its text. Hosts, and paths below
them, get posterior rates of good documents: the mean of their documents' evidence, drawn towards the
level above as strongly as the spread between groups suggests, so that a site with few documents
stays near the global rate. The final score combines the document's evidence with its path's rate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affectlab.llm.columns import append_columns, documents
from affectlab.llm.toxicity import MAX_LABELLED, held_out, labelled_sample
from affectlab.llm.words import distinct_per_text, split_words
from affectlab.runtime import materialize

KINDS = (b"aeiouAEIOU", b"0123456789", b".,;:!?", b"%&$#*|<>{}[]=_^~@", b" ", b"\n", bytes(range(65, 91)), bytes(range(128, 256)))


def text_shape(texts: list[bytes]) -> np.ndarray:
    """One row of features per text: shares of kinds of bytes, repetition of words and lines, lengths."""
    words = split_words(texts)
    distinct, offsets = distinct_per_text(words.texts(), words.hashes, len(texts))
    varied = np.diff(offsets) / np.maximum(words.counts, 1)
    rows = []
    for text, n, share in zip(texts, words.counts.tolist(), varied.tolist()):
        size, lines = max(1, len(text)), text.split(b"\n")
        kinds = [1 - len(text.translate(None, kind)) / size for kind in KINDS]
        rows.append([1.0, *kinds, share, len(set(lines)) / len(lines), np.log1p(n), len(text) / (n + 1) / 10, np.log1p(size / len(lines))])
    shape = np.array(rows)
    return np.concatenate((shape, shape[:, 1:] ** 2, np.sqrt(np.abs(shape[:, 1:]))), axis=1)


def fit(labelled: DataFrame, column: str = "text", label: str = "quality") -> np.ndarray:
    """Logistic weights over ``text_shape``, from a bounded number of labelled rows (0 or 1)."""
    rows = labelled.where(F.col(label).isin(0, 1)).select(column, F.col(label).cast("double").alias("label"))
    shaped = append_columns(rows, column, "shape array<double>", _shapes).select("label", "shape").toPandas()
    width = text_shape([b""]).shape[1]
    if shaped["label"].nunique() < 2:
        rate = (shaped["label"].sum() + 0.5) / (len(shaped) + 1)
        return np.array([np.log(rate / (1 - rate))] + [0.0] * (width - 1))
    x, y = np.stack(shaped["shape"]), shaped["label"].to_numpy()
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    mean[0], spread[0] = 0, 1
    x, w = (x - mean) / spread, np.zeros(width)
    for _ in range(25):  # Newton steps with a ridge
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p) + 1e-4)) @ x + np.eye(width), x.T @ (p - y) + w)
    w /= spread
    w[0] -= (w[1:] * mean[1:]).sum()
    return w


def _shapes(texts: list[bytes], rows: pa.RecordBatch) -> list[pa.Array]:
    return [pa.array(list(text_shape(texts)), pa.list_(pa.float64()))]


def shrunken_rates(df: DataFrame, levels: list[str], evidence: str = "evidence") -> DataFrame:
    """(levels, rate): the posterior rate of every group of the last level.

    Each level groups the one before more finely. A group of n documents with mean m gets
    (n * m + k * rate above) / (n + k); k follows from the spread of group means at its level, by the
    method of moments. Only sums per group are shuffled; null is a group of its own.
    """
    groups = materialize(df.groupBy(*levels).agg(F.count("*").alias("n"), F.sum(evidence).alias("s")))
    total = groups.agg(F.sum("n").alias("n"), F.sum("s").alias("s")).first()
    rates = groups.withColumn("rate", F.lit(total.s / total.n if total.n else 0.5))
    for depth in range(1, len(levels) + 1):
        own = rates.groupBy(*levels[:depth]).agg(F.sum("n").alias("own_n"), F.sum("s").alias("own_s"), F.first("rate").alias("above"))
        mean = F.col("own_s") / F.col("own_n")
        moments = own.agg(
            F.sum(F.col("own_n") * (mean - F.col("above")) ** 2).alias("between"),
            F.sum(F.col("above") * (1 - F.col("above"))).alias("within"),
            F.sum(F.col("own_n") * F.col("above") * (1 - F.col("above"))).alias("scale"),
        ).first()
        excess = max((moments.between or 0) - (moments.within or 0), 1e-3 * (moments.scale or 1))
        k = float(np.clip((moments.scale or 1) / excess, 1.0, 1000.0))
        own = own.withColumn("rate", (F.col("own_s") + k * F.col("above")) / (F.col("own_n") + k)).drop("own_n", "own_s", "above")
        own = own.withColumnsRenamed({c: f"_{c}" for c in levels[:depth]})
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in levels[:depth]]
        rates = rates.drop("rate").join(own, same).select(*levels, "n", "s", "rate")
    return rates.drop("n", "s")


def add_evidence(df: DataFrame, weights: np.ndarray, column: str = "text") -> DataFrame:
    """Add ``evidence``, the classifier's probability that a text is good; it replaces a column of that name.

    Null and empty texts are judged like any other.
    """

    def compute(texts: list[bytes], rows: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(1 / (1 + np.exp(-np.clip(text_shape(texts) @ weights, -30, 30))), pa.float64())]

    return append_columns(df, column, "evidence double", compute)


def combine(df: DataFrame, levels: list[str]) -> DataFrame:
    """Add ``site_rate`` and ``quality_score`` (0 to 1) to rows with ``evidence``; they replace such columns."""
    rates = shrunken_rates(df, levels).toDF(*(f"_{c}" for c in levels), "_rate")
    overall = df.agg(F.avg("evidence")).first()[0] or 0.5
    joined = df.drop("site_rate", "quality_score").join(rates, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in levels], "left")
    odds = _log_odds(F.col("evidence")) + _log_odds(F.col("_rate")) - _log_odds(F.lit(overall))
    added = {"site_rate": F.col("_rate"), "quality_score": 1 / (1 + F.exp(-odds))}
    return joined.withColumns(added).drop("_rate", *(f"_{c}" for c in levels))


def _log_odds(p: Column) -> Column:
    safe = F.greatest(F.least(p, F.lit(1 - 1e-9)), F.lit(1e-9))
    return F.log(safe / (1 - safe))


def score_documents(spark: SparkSession, root: str, limit: int = MAX_LABELLED) -> DataFrame:
    """Quality of every document, with its source as the host and its language as the path below.

    Learned from at most ``limit`` labelled documents outside the held-out fifth.
    """
    docs = documents(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out(5))
    weights = fit(labelled_sample(docs, labels, "quality", limit))
    judged = add_evidence(docs.select("doc_id", "text", "source", "lang"), weights).drop("text")
    return combine(materialize(judged), ["source", "lang"]).select(
        "doc_id",
        held_out(5).alias("held_out"),
        "evidence",
        "site_rate",
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).alias("keep"),
    )
