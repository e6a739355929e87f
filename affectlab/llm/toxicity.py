"""Toxicity by multiple-instance learning: only documents are labelled, sentences are scored.

A sentence's probability comes from its words and word beginnings; a document is toxic if any of
its sentences is (noisy-or), so training on document labels teaches which sentences offend.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affectlab.llm.columns import append_columns, documents
from affectlab.llm.words import ALPHANUMERIC, TAIL, mix, split_words, text_slices
from affectlab.runtime import materialize

SLOT_BITS = 20
BEGINNINGS = (4, 5, 6, 7, 8)
MAX_LABELLED = 20_000
MIN_DOCUMENTS = 2
SENTENCE_ENDS = np.isin(np.arange(256), np.frombuffer(b".!?\n", np.uint8))


@dataclass
class Sentences:
    """Feature slots of each word, and where words, sentences and texts begin."""

    slots: np.ndarray
    first_word: np.ndarray
    text: np.ndarray
    span: np.ndarray


def sentences(texts: list[bytes]) -> Sentences:
    """Cut texts at line ends, full stops, question and exclamation marks; features of every word.

    A word's features are itself and its first 4 to 8 bytes, hashed to slots; slot 0 means none.
    """
    words = split_words(texts, ALPHANUMERIC)
    raw = np.frombuffer(words.data, np.uint8)
    part = np.cumsum(SENTENCE_ENDS[raw], dtype=np.int32)[words.starts]
    text = words.texts()
    new = np.ones(len(text), bool)
    new[1:] = (part[1:] != part[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(text))[: len(first)] - 1
    eight = np.ndarray(len(words.data) - 7, "<u8", words.data, strides=(1,))[words.starts]
    length = words.ends - words.starts
    shift = np.uint64(64 - SLOT_BITS)
    slots = np.empty((len(text), 1 + len(BEGINNINGS)), np.int32)
    slots[:, 0] = mix(words.hashes) >> shift
    for j, n in enumerate(BEGINNINGS, 1):
        slots[:, j] = np.where(length >= n, mix((eight & TAIL[n]) + np.uint64(n << 56)) >> shift, 0)
    begin = np.cumsum([0] + [len(t) + 1 for t in texts])[text[first]]
    return Sentences(slots, first, text[first], np.stack([words.starts[first] - begin, words.ends[last] - begin], 1))


@dataclass
class ToxicityModel:
    """Weight of each feature slot, log-odds of a sentence without signs, and share of unexplained labels."""

    weights: np.ndarray
    bias: float
    leak: float

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, Sentences, np.ndarray]:
        """Probability of each text, its sentences, and their probabilities."""
        found = sentences(texts)
        signs = self.weights[found.slots].sum(axis=1)
        z = self.bias + (np.add.reduceat(signs, found.first_word) if len(signs) else signs)
        none = self.leak + np.bincount(found.text, np.logaddexp(0, z), len(texts))
        return 1 - np.exp(-none), found, 1 / (1 + np.exp(-z))


def fit(labelled: DataFrame, column: str = "text", label: str = "toxic") -> ToxicityModel:
    """Train on document labels (0 or 1; other rows are left out).

    Meant for a bounded number of rows: the signs found in their sentences go to the driver.
    Features count that occur in at least ``MIN_DOCUMENTS`` toxic documents and there at least four
    times as often as elsewhere. Without toxic or without clean rows every text gets the same score.
    """
    rows = materialize(labelled.where(F.col(label).isin(0, 1)).select(F.col(column).alias("text"), F.col(label).cast("int").alias("label")))
    totals = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    rate = (toxic + 0.5) / (clean + toxic + 1)
    model = ToxicityModel(np.zeros(1 << SLOT_BITS, np.float32), -12.0, -np.log1p(-rate))
    if not clean or not toxic:
        return model

    def occurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                found, label = sentences(texts), part["label"].to_numpy()
                text = np.repeat(found.text, np.diff(np.append(found.first_word, len(found.slots))))
                pairs = np.unique((text[:, None].astype(np.int64) << SLOT_BITS | found.slots).reshape(-1))
                slot, one = pairs & ((1 << SLOT_BITS) - 1), label[pairs >> SLOT_BITS]
                seen, which = np.unique(slot, return_inverse=True)
                ones = np.bincount(which, one, len(seen)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seen), pa.array(ones), pa.array(np.bincount(which, minlength=len(seen)) - ones)],
                    names=["slot", "toxic", "clean"],
                )

    counts = rows.mapInArrow(occurring, "slot long, toxic long, clean long").groupBy("slot")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    signs = counts.where(
        (F.col("slot") > 0)
        & (F.col("toxic") >= MIN_DOCUMENTS)
        & (F.col("toxic") / toxic >= 4 * (F.col("clean") + 0.5) / (clean + 1))
    )
    known = np.sort(np.array([r.slot for r in signs.select("slot").collect()], np.int64))
    if not len(known):
        return model

    def signs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                found = sentences(texts)
                at = np.minimum(np.searchsorted(known, found.slots), len(known) - 1)
                word, feature = np.nonzero(known[at] == found.slots)
                sentence = np.searchsorted(found.first_word, word, "right") - 1
                n = np.bincount(found.text, minlength=len(texts))
                cut = np.searchsorted(found.text[sentence], np.arange(len(texts) + 1))
                inner = (sentence - np.searchsorted(found.text, found.text[sentence])).astype("<i4")
                sign = at[word, feature].astype("<i4")
                yield pa.RecordBatch.from_arrays(
                    [
                        part["label"],
                        pa.array(n, pa.int64()),
                        pa.array([inner[a:b].tobytes() for a, b in zip(cut, cut[1:])], pa.binary()),
                        pa.array([sign[a:b].tobytes() for a, b in zip(cut, cut[1:])], pa.binary()),
                    ],
                    names=["label", "n", "sentences", "signs"],
                )

    docs = rows.mapInArrow(signs_of, "label int, n long, sentences binary, signs binary").collect()
    weights, bias, leak = _noisy_or(docs, len(known))
    model.weights[known] = weights
    return ToxicityModel(model.weights, bias, leak)


def _noisy_or(docs: list, n_signs: int, steps: int = 400) -> tuple[np.ndarray, float, float]:
    """Fit non-negative weights by Adam on the likelihood of the document labels.

    Sentences without signs are all alike, so they enter as a count per document.
    """
    label = np.array([d.label for d in docs])
    parts = [np.frombuffer(d.sentences, "<i4") for d in docs]
    keys = np.concatenate([p.astype(np.int64) + (i << 32) for i, p in enumerate(parts)])
    sign = np.concatenate([np.frombuffer(d.signs, "<i4") for d in docs])
    unique, sentence = np.unique(keys, return_inverse=True)
    doc = unique >> 32
    plain = np.array([d.n for d in docs]) - np.bincount(doc, minlength=len(docs))
    theta = np.concatenate((np.full(n_signs, 1.0), [-8.0, -4.0]))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = theta[-2] + np.bincount(sentence, theta[sign], len(unique))
        p, quiet = 1 / (1 + np.exp(-z)), 1 / (1 + np.exp(-theta[-2]))
        total = np.logaddexp(0, theta[-1]) + plain * np.logaddexp(0, theta[-2]) + np.bincount(doc, np.logaddexp(0, z), len(docs))
        slope = np.where(label == 1, -1 / np.expm1(np.clip(total, 1e-9, 500)), 1.0)
        pull = slope[doc] * p
        grad = np.concatenate((
            np.bincount(sign, pull[sentence], n_signs) + 0.02,
            [pull.sum() + (slope * plain).sum() * quiet, slope.sum() / (1 + np.exp(-theta[-1]))],
        ))
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad**2
        theta -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        theta[:-2] = np.maximum(theta[:-2], 0)
    return theta[:-2].astype(np.float32), float(theta[-2]), float(np.logaddexp(0, theta[-1]))


def score(df: DataFrame, model: ToxicityModel, column: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_sentences``, the sentences more likely toxic than not.

    Null and empty texts get the share of toxic documents that no sentence explains. Existing
    columns with these names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def compute(texts: list[bytes], rows: pa.RecordBatch) -> list[pa.Array]:
        value, found, probability = shared.value.score(texts)
        located = [[] for _ in texts]
        for s in np.flatnonzero(probability >= 0.5):
            a, b = found.span[s]
            located[found.text[s]].append(texts[found.text[s]][a:b].decode("utf-8", "replace"))
        return [pa.array(value, pa.float64()), pa.array(located, pa.list_(pa.string()))]

    return append_columns(df, column, "toxicity double, toxic_sentences array<string>", compute)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str = "toxic", limit: int = MAX_LABELLED) -> DataFrame:
    """Up to ``limit`` labelled documents, chosen by a hash of their id, with their texts.

    A document labelled more than once counts as 1 if any label is. Only the chosen labels are
    sent to the tasks that read the documents.
    """
    own = labels.where(f"doc_id is not null and {label} in (0, 1)").groupBy("doc_id").agg(F.max(label).alias(label))
    chosen = own.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def held_out(folds: int):
    """Rows kept from learning: the checksum of the id is divisible by ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))


def score_documents(spark: SparkSession, root: str, limit: int = MAX_LABELLED) -> DataFrame:
    """Toxicity of every document, learned from at most ``limit`` labelled ones outside the held-out fifth."""
    docs = documents(spark, root).select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out(5))
    model = fit(labelled_sample(docs, labels, limit=limit))
    return score(docs, model).select(
        "doc_id",
        held_out(5).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "toxic_sentences",
    )
