"""Document fingerprints: the k smallest hashes of a text's five-word shingles.

Such a bottom-k sketch has a fixed size, can be merged across parts of a corpus without the texts,
and estimates how much two texts resemble or contain each other and how many distinct shingles
they have. Below k shingles the estimates are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from affectlab.llm.columns import append_columns, documents
from affectlab.llm.words import distinct_per_text, shingles, split_words, text_slices

K = 128
SHINGLE = 5
HASHES = float(1 << 48)


def sketches(texts: list[bytes], k: int = K) -> list[np.ndarray]:
    """Ascending bottom-k hashes of each text; none for a text without words."""
    text, runs = shingles(split_words(texts), SHINGLE)
    values, offsets = distinct_per_text(text, runs, len(texts))
    return [values[a : min(b, a + k)] for a, b in zip(offsets, offsets[1:])]


def merge(a: np.ndarray, b: np.ndarray, k: int = K) -> np.ndarray:
    """Sketch of the union of two texts (or of two parts of a corpus)."""
    return np.union1d(a, b)[:k]


def resemblance(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated Jaccard similarity of the shingle sets; 1 for two texts without words."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = np.sort(np.concatenate((a, b)))
    repeated = both[1:] == both[:-1]
    union = min(k, len(both) - int(repeated.sum()))
    within = np.cumsum(np.concatenate(([True], ~repeated))) <= union
    return float((repeated & within[1:]).sum() / union)


def distinct_shingles(a: np.ndarray, k: int = K) -> float:
    """Estimated number of distinct shingles behind a sketch."""
    return float(len(a)) if len(a) < k else (k - 1) * HASHES / float(a[k - 1])


def containment(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated share of a's shingles that b has too; 1 if a has none."""
    if not len(a):
        return 1.0
    alike = resemblance(a, b, k)
    shared = alike * distinct_shingles(merge(a, b, k), k)
    return min(1.0, shared / distinct_shingles(a, k))


def to_text(sketch: np.ndarray) -> str:
    """Twelve hexadecimal digits per hash, ascending."""
    return sketch.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    """The sketch that ``to_text`` wrote."""
    packed = np.frombuffer(bytes.fromhex(fingerprint), np.uint8).reshape(-1, 6)
    return np.pad(packed, ((0, 0), (2, 0))).copy().view(">u8").reshape(-1).astype(np.uint64)


def add_sketches(df: DataFrame, column: str = "text", sketch: str = "sketch", k: int = K) -> DataFrame:
    """Add the bottom-k hashes of ``column`` as an ascending array; null and empty texts get an empty one.

    An existing column named ``sketch`` is replaced.
    """

    def compute(texts: list[bytes], rows: pa.RecordBatch) -> list[pa.Array]:
        found = sketches(texts, k)
        offsets = np.cumsum([0] + [len(s) for s in found]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found).astype(np.int64)))]

    return append_columns(df, column, f"`{sketch}` array<long>", compute)


def merge_parts(df: DataFrame, by: str, sketch: str = "sketch", k: int = K) -> DataFrame:
    """One merged sketch for each value of ``by`` (a source, a crawl, a shard).

    Only the k smallest hashes of a group leave each task, so a group of any size stays cheap.
    Groups whose texts have no words are absent.
    """
    hashes = df.select(by, F.explode(sketch).alias("hash")).distinct()
    first = Window.partitionBy(by).orderBy("hash")
    lowest = hashes.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k)
    return lowest.groupBy(by).agg(F.array_sort(F.collect_list("hash")).alias(sketch))


def with_successors(df: DataFrame, key: str, column: str, parts: int) -> DataFrame:
    """Sort rows so that each is followed by its successor in the order of ``key``.

    The rows are dealt to ranges of keys; the first row of a range also closes the range before it
    (that of the first range closes the last), marked ``ahead``. Null keys come last, equal keys
    are ordered by text. Only the range bounds go through the driver.
    """
    rows = df.withColumn("order_key", F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1)))
    shares = [i / parts for i in range(parts)]
    found = rows.agg(F.min("order_key"), F.percentile_approx("order_key", shares, 100 * parts)).first()
    if found[0] is None:
        return rows.withColumns({"part": F.lit(0), "ahead": F.lit(False)})
    bounds = sorted({found[0], *found[1]})
    place = F.lit(0)
    step = 1 << (len(bounds) - 1).bit_length()
    table = F.array(*map(F.lit, bounds))
    while step := step // 2:  # binary search for the last bound that is not above the key
        probe = place + step
        place = F.when((probe < len(bounds)) & (F.get(table, probe) <= F.col("order_key")), probe).otherwise(place)
        rows = rows.withColumn("part", place)
        place = F.col("part")
    rows = rows.withColumn("part", place)
    previous = F.pmod(F.col("part") - 1, F.lit(len(bounds)))
    opens = F.get(table, F.col("part")) == F.col("order_key")
    own, closing = F.struct("part", F.lit(False).alias("ahead")), F.struct(previous.alias("part"), F.lit(True).alias("ahead"))
    dealt = rows.withColumn("to", F.explode(F.when(opens, F.array(own, closing)).otherwise(F.array(own))))
    dealt = dealt.withColumns({"part": F.col("to.part"), "ahead": F.col("to.ahead")}).drop("to")
    return dealt.repartition(parts, "part").sortWithinPartitions("part", "ahead", "order_key", column)


def compare_edits(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint each document and an edited version of it, and compare them.

    The edited text keeps the first half of the document and continues with as many code points
    from the start of the next document by id (after the last: the first). ``near_edited`` and
    ``near_next`` are the estimated resemblances to the edited text and to the next document.
    """
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = documents(spark, root).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = with_successors(rows, "doc_id", "text", parts).select("doc_id", "text", "part", "ahead")
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        "near_edited double, near_next double"
    )
    names = [part.split()[0] for part in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                ids, ahead = rows["doc_id"].to_pylist(), rows["ahead"].to_pylist()
                own = [(i, a, t, s) for i, a, t, s in zip(ids, ahead, texts, sketches(texts))]
                if last:
                    own.insert(0, last)
                last = own[-1]
                pairs = [(a, b) for a, b in zip(own, own[1:]) if not a[1]]
                if pairs:
                    yield pa.RecordBatch.from_arrays(_compare(pairs), names=names)

    return ordered.mapInArrow(run, schema)


def _compare(pairs: list[tuple]) -> list[pa.Array]:
    edited, lengths = [], []
    for (_, _, text, _), (_, _, following, _) in pairs:
        chars = text.decode()
        half = len(chars) // 2
        lengths.append(len(chars))
        # At most four bytes make a code point; a character cut at the end falls beyond the half.
        edited.append((chars[: len(chars) - half] + following[: 4 * half].decode("utf-8", "ignore")[:half]).encode())
    found = sketches(edited)
    return [
        pa.array([a[0] for a, _ in pairs], pa.int64()),
        pa.array(lengths, pa.int64()),
        pa.array([hashlib.sha256(t).hexdigest() for t in edited]),
        pa.array([to_text(a[3]) for a, _ in pairs]),
        pa.array([to_text(s) for s in found]),
        pa.array([resemblance(a[3], s) for (a, _), s in zip(pairs, found)], pa.float64()),
        pa.array([resemblance(a[3], b[3]) for a, b in pairs], pa.float64()),
    ]
