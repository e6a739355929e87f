"""Compressing vectors to short codes with ball k-means over their parts.

Every vector is cut into equal parts, and each part is replaced by the number of the nearest entry in
the codebook of its position. Entries move to the mean of their parts between rounds. All numbers are
integers, so that the result does not depend on how the rows are dealt out.

A part that was in an entry before is compared with few others. An entry's members lie in a ball around
it. Only entries nearer than twice its radius are its neighbours. A member less than half as far away
as the nearest neighbour is in the stable core and stays. The others lie in rings, each bounded by half
the distance to one more neighbour, and are compared with the neighbours up to their ring.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affectlab.llm.columns import stored

# Larger components would make squared distances inexact.
LIMIT = 1 << 22


def nearest(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Nearest entry of every row, of equally near ones the first."""
    return (((entries**2).sum(1) - 2 * (x @ entries.T))).argmin(axis=1)


def nearest_from(x: np.ndarray, entries: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The same as ``nearest``, using the entry that every row was in before."""
    apart = ((entries[:, None] - entries) ** 2).sum(2)
    np.fill_diagonal(apart, -1)
    order = np.argsort(apart, axis=1, kind="stable")[:, 1:]
    apart = np.take_along_axis(apart, order, 1)
    own = ((x - entries[before]) ** 2).sum(1)
    radius = np.zeros(len(entries))
    np.maximum.at(radius, before, own)
    neighbours = (apart <= 4 * radius[:, None]).sum(1)
    ring = np.zeros(len(x), np.int64)
    for k in range(int(neighbours.max(initial=0))):
        ring += apart[before, k] <= 4 * own
    moving = np.argsort(-ring, kind="stable")
    moving = moving[: int((ring > 0).sum())]  # the others are in a stable core
    best, least = before.copy(), own.copy()
    rings = -ring[moving]
    for k in range(int(ring.max(initial=0))):
        rows = moving[: np.searchsorted(rings, -k)]
        other = order[before[rows], k]
        distance = ((x[rows] - entries[other]) ** 2).sum(1)
        closer = (distance < least[rows]) | ((distance == least[rows]) & (other < best[rows]))
        best[rows[closer]], least[rows[closer]] = other[closer], distance[closer]
    return best


def _matrix(column: pa.Array, scale: int, parts: int) -> np.ndarray:
    """(rows, parts, width) whole numbers of a column of vectors."""
    flat = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    size = len(flat) // max(1, len(column))
    if size % parts or (np.diff(column.offsets.to_numpy()) != size).any():
        raise ValueError(f"all vectors must have the same length, a multiple of {parts}")
    if len(flat) and np.abs(flat).max() > LIMIT:
        raise ValueError(f"components must be below {LIMIT // scale}")
    return flat.reshape(len(column), parts, size // parts)


def _assign(df: DataFrame, codebooks: np.ndarray, scale: int) -> DataFrame:
    """Adds ``code``, one byte per part, and ``error``, starting from the codes that ``df`` may have."""
    shared = df.sparkSession.sparkContext.broadcast(codebooks)
    again = "code" in df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            books = shared.value
            x = _matrix(batch["vector"], scale, len(books))
            if again:
                before = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(len(x), -1).astype(np.int64)
            codes, error = np.empty(x.shape[:2], np.uint8), np.zeros(len(x))
            for p, entries in enumerate(books):
                part = np.ascontiguousarray(x[:, p])
                own = nearest_from(part, entries, before[:, p]) if again else nearest(part, entries)
                codes[:, p] = own
                error += ((part - entries[own]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"], batch["vector"], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error.astype(np.int64))],
                names=["id", "label", "vector", "code", "error"],
            )

    kinds = dict(df.dtypes)
    return df.mapInArrow(run, f"id {kinds['id']}, label {kinds['label']}, vector {kinds['vector']}, code binary, error long")


def _moved(coded: DataFrame, codebooks: np.ndarray, scale: int) -> np.ndarray:
    """The codebooks with every used entry at the mean of its parts, rounded down."""
    parts, size, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * size, width + 1), np.int64)
        for batch in batches:
            if len(batch):
                x = _matrix(batch["vector"], scale, parts).astype(np.int64)
                codes = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(len(x), parts)
                at = (codes + np.arange(parts) * size).reshape(-1)
                np.add.at(total, at, np.concatenate((x, np.ones((len(x), parts, 1), np.int64)), 2).reshape(-1, width + 1))
        used = np.flatnonzero(total[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c) for c in total[used].T)], names=["entry", *names])

    names = [f"s{k}" for k in range(width)] + ["n"]
    sums = coded.select("vector", "code").mapInArrow(add, ", ".join(f"{c} long" for c in ["entry", *names]))
    out = codebooks.astype(np.int64).reshape(parts * size, width)
    for r in sums.groupBy("entry").agg(*(F.sum(c).alias(c) for c in names)).collect():  # one row per entry
        out[r.entry] = [r[c] // r.n for c in names[:-1]]
    return out.reshape(codebooks.shape).astype(np.float64)


def compress(
    df: DataFrame, key: str = "vec_id", column: str = "embedding", label: str = "label", parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, (id, label, vector, code, error), and the codebooks (parts, entries, width).

    Components are multiplied by ``scale`` and rounded down. Rows whose vector is null or has null or
    non-finite components are left out. Codebooks start as the parts of the ``entries`` (at most 256)
    rows with the smallest keys; with fewer rows they are smaller, and without any there are none. Equal
    entries and equal distances go to the first entry. Repeated rows count as often as they occur.
    Vectors of different lengths, or with components too large for exact sums, raise an error.
    """
    sound = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(column).alias("vector")).where(sound)
    first = rows.orderBy("id", "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    if not len(first):
        return rows.select("*", F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error")), np.zeros((parts, 0, 0))
    codebooks = _matrix(first, scale, parts).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        rows = stored(_assign(rows, codebooks, scale), "vector-codes")
        codebooks = _moved(rows, codebooks, scale)
    return _assign(rows, codebooks, scale), codebooks


def compress_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) of all embeddings.

    ``code`` has two hex digits per part. ``label_error`` is the error of all vectors with the same label.
    """
    coded, codebooks = compress(spark.read.parquet(f"{root}/embeddings.parquet"))
    coded = stored(coded.drop("vector"), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(str(int(x)) for x in codebooks.reshape(-1)).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"),
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
