"""Removing passages that already occurred earlier in a corpus, byte for byte.

Every 100-byte window of every text belongs to the 40-byte string inside it with the lowest hash,
its anchor. Equal windows have equal anchors, so a window can only recur if its anchor does. Runs of
windows around recurring anchors are compared: whole runs by hash, and runs that differ somewhere by
suffix sorting, shard by shard, where neighbours that share 100 bytes or more are repeats.

An anchor in very many different surroundings would make a shard that no task can hold. Its runs are
cut into stretches of windows that all have some longer string in common, which takes the anchor's
place; equal windows still meet. What is still crowded is cut again, in the end into single windows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from affectlab.llm.columns import append_columns, documents, free_names, stored
from affectlab.llm.suffixes import chosen, sorted_suffixes
from affectlab.llm.words import hash_ranges, mix, text_slices

WINDOW, GRAM = 100, 40
BLOCK = 1 << 20
# Text sorted at once, in memory; a shard is larger by the runs of one anchor at most.
SHARD_BYTES = 1 << 20
# An anchor with more runs than this is crowded, and its runs are cut into stretches of so many windows.
CROWD, STRETCHES = 1 << 13, (8, 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _grams(eight: np.ndarray, low: int, n: int) -> np.ndarray:
    """Hashes of the ``n`` 40-byte strings from ``low`` on."""
    grams = eight[low : low + n].copy()
    for at in range(8, GRAM, 8):
        grams *= _STEP
        grams ^= eight[low + at : low + at + n]
    return mix(grams)


def anchored_runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text index, start in it, number of windows, anchor and content hash."""
    data = b"".join(texts) + bytes(WINDOW + 8)
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    ends = np.cumsum([len(t) for t in texts])
    width = WINDOW - GRAM + 1
    out = []
    for low in range(0, int(ends[-1]), BLOCK):
        starts = np.arange(low, min(low + BLOCK, int(ends[-1]) - WINDOW + 1))
        if not len(starts):
            break
        n = len(starts) + width - 1
        grams = _grams(eight, low, n)
        # The lowest hash of every window, by minima from both sides of blocks of one window's width.
        places = (grams & ~np.uint64((1 << 21) - 1)) | np.arange(n, dtype=np.uint64)
        full = np.append(places, np.full(-n % width, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, width)
        left = np.minimum.accumulate(full, axis=1).reshape(-1)
        right = np.minimum.accumulate(full[:, ::-1], axis=1)[:, ::-1].reshape(-1)
        anchor = (np.minimum(right[: len(starts)], left[width - 1 : width - 1 + len(starts)]) & np.uint64((1 << 21) - 1)).astype(np.int64)
        text = np.searchsorted(ends, starts, "right") if len(ends) > 1 else np.zeros(len(starts), np.int64)
        valid = ends[text] - starts >= WINDOW
        change = np.ones(len(starts) + 1, bool)
        change[1:-1] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (valid[1:] != valid[:-1])
        edges = np.flatnonzero(change)
        first = edges[:-1][valid[edges[:-1]]]
        count = np.diff(edges)[valid[edges[:-1]]]
        begin = starts[first]
        owner = text[first]
        content = hash_ranges(data, begin, begin + count + WINDOW - 1)
        out.append((owner, begin - (ends[owner] - [len(texts[i]) for i in owner]), count, grams[anchor[first]], content))
    if not out:
        return tuple(np.zeros(0, kind) for kind in [np.int64] * 3 + [np.uint64] * 2)
    return tuple(np.concatenate(column) for column in zip(*out))


def stretches(contents: list[bytes], windows: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Cut runs into stretches of up to ``size`` windows: run, start in it, windows, key and content hash.

    Where a window is cut depends on the place of its anchor in it, and the key is the hash of what all
    windows of a full stretch share. So equal windows get equal keys, whatever surrounds them.
    """
    data = b"".join(contents) + bytes(WINDOW + 8)
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    begins = np.cumsum([0] + [len(c) for c in contents])[:-1]
    width = WINDOW - GRAM + 1
    grams = _grams(eight, 0, len(data) - WINDOW - 8) & ~np.uint64((1 << 21) - 1)
    anchor = grams[begins[:, None] + np.arange(width)].argmin(axis=1)  # the first window's is that of all
    row = np.repeat(np.arange(len(contents)), windows)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    part = (anchor[row] - offset) // size  # by the bytes before the anchor
    first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (part[1:] != part[:-1])))
    count = np.diff(np.append(first, len(row)))
    row, offset, part = row[first], offset[first], part[first]
    begin, core = begins[row] + offset, begins[row] + anchor[row] - part * size
    key = mix(hash_ranges(data, core, core + WINDOW + 1 - size) + part.astype(np.uint64) * _STEP)
    return row, offset, count, key, hash_ranges(data, begin, begin + count + WINDOW - 1)


def _later(content: np.ndarray, doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Runs that equal one of these runs with a lower (doc, at)."""
    order = np.lexsort((at, doc, content))
    before, own = order[:-1], order[1:]
    later = np.zeros(len(content), bool)
    later[own] = (content[own] == content[before]) & ((doc[own] != doc[before]) | (at[own] != at[before]))
    return later


def repeated_windows(runs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Windows of the given runs that equal an earlier one: row and offset.

    Earlier is lower by (doc, version, start). Rows have ``doc``, ``at`` (version and start),
    ``windows`` and ``content``.
    """
    texts = [v.as_buffer().to_pybytes() for v in runs["content"].combine_chunks()]
    windows = runs["windows"].to_numpy()
    joined = np.frombuffer(b"".join(t + b"\0" for t in texts), np.uint8).astype(np.int64) + 1
    ends = np.cumsum([len(t) + 1 for t in texts])
    joined[ends - 1] = 0
    starts = ends - [len(t) + 1 for t in texts]
    row = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    offset = np.arange(len(joined)) - starts[row]
    found, shared = chosen(sorted_suffixes(joined), offset < windows[row])
    group = np.cumsum(shared < WINDOW)
    doc, at = runs["doc"].to_numpy()[row[found]], runs["at"].to_numpy()[row[found]] + offset[found]
    order = np.lexsort((at, doc, group))
    later = np.zeros(len(found), bool)
    later[order[1:]] = group[order[1:]] == group[order[:-1]]
    same = np.zeros(len(found), bool)  # rows of equal id and text stand for one document
    same[order[1:]] = later[order[1:]] & (doc[order[1:]] == doc[order[:-1]]) & (at[order[1:]] == at[order[:-1]])
    later &= ~same
    return row[found[later]], offset[found[later]]


def _marked(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs that equal an earlier one as a whole, and those to compare, of which ``crowded`` ones are too many for a task.

    Per anchor, the first run of each content is compared if there are others.
    """
    ordered = Window.partitionBy("anchor").orderBy("hash", "doc", "at")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = runs.select(
        "*",
        F.coalesce(F.lag("hash").over(ordered) == F.col("hash"), F.lit(False)).alias("again"),
        ((F.lag("doc").over(ordered) == F.col("doc")) & (F.lag("at").over(ordered) == F.col("at"))).alias("same"),
        (F.min("hash").over(whole) != F.max("hash").over(whole)).alias("varied"),
        (F.count("hash").over(whole) > CROWD).alias("crowded"),
    )
    copy = F.col("later") | (F.col("again") & ~F.col("same"))
    kept = [c for c in runs.columns if c not in ("hash", "later")]
    found = marked.select(*kept, "crowded", copy.alias("copy"), (~F.col("again") & F.col("varied")).alias("open"))
    found = stored(found.where("copy or open").drop("open"), "repeats")
    return found.where("copy").select("doc", "at", "windows"), found.where("not copy").drop("copy")


def compared_runs(df: DataFrame, key: str = "doc_id", column: str = "text") -> tuple[DataFrame, DataFrame]:
    """Runs that equal an earlier one as a whole, and the runs to compare by ``anchor``, with their content."""
    rows = df.select(_order(key).alias("doc"), F.col(column).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "text", 2 << 20):
                text, start, count, anchor, content = anchored_runs(texts)
                doc = part["doc"].to_numpy()[text]
                at = np.array([zlib.crc32(t) >> 1 for t in texts], np.int64)[text] << 32 | start
                later = _later(content, doc, at)
                # A known copy needs no comparison: any key will do, so that copies spread over all tasks.
                anchor = np.where(later, mix(content + doc.view(np.uint64) * _STEP + at.view(np.uint64)), anchor)
                arrays = [doc, at, count.astype(np.int32), anchor.view(np.int64), content.view(np.int64), later]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, arrays)), names=["doc", "at", "windows", "anchor", "hash", "later"])

    copies, first = _marked(rows.mapInArrow(find, "doc long, at long, windows int, anchor long, hash long, later boolean"))
    version = F.shiftright("at", 32).alias("version")
    start = F.col("at").bitwiseAND((1 << 32) - 1).cast("int").alias("start")

    def located(wanted: DataFrame) -> DataFrame:
        wanted = wanted.groupBy("doc", version).agg(F.collect_list(F.struct("anchor", start, "windows")).alias("runs"))
        found = rows.withColumn("version", _version("text")).join(wanted, ["doc", "version"]).dropDuplicates(["doc", "version"])
        return found.select("doc", "version", "text", F.explode("runs").alias("r")).select(
            "r.anchor",
            "doc",
            (F.shiftleft("version", 32) + F.col("r.start")).alias("at"),
            "r.windows",
            F.expr(f"substring(cast(text as binary), r.start + 1, r.windows + {WINDOW - 1})").alias("content"),
        )

    compared, crowded = located(first.where("not crowded")), first.where("crowded")
    if crowded.isEmpty():
        return copies, compared
    crowded = located(crowded)
    for size in STRETCHES:
        again, first = _marked(_cut(crowded, size))
        copies = copies.unionByName(again)
        compared = compared.unionByName(first.where("not crowded").drop("crowded"))
        crowded = first.where("crowded")
        if crowded.isEmpty():
            break
    return copies, compared


def _cut(runs: DataFrame, size: int) -> DataFrame:
    """Stretches of the runs, by a key that takes the anchor's place."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, contents in text_slices(batch, "content", 1 << 18):
                row, offset, count, anchor, content = stretches(contents, part["windows"].to_numpy(), size)
                doc, at = part["doc"].to_numpy()[row], part["at"].to_numpy()[row] + offset
                pieces = [contents[r][o : o + n + WINDOW - 1] for r, o, n in zip(row.tolist(), offset.tolist(), count.tolist())]
                arrays = [doc, at, count.astype(np.int32), anchor.view(np.int64), content.view(np.int64), _later(content, doc, at), pieces]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a, pa.binary()) if a is pieces else pa.array(a) for a in arrays],
                    names=["doc", "at", "windows", "anchor", "hash", "later", "content"],
                )

    return runs.select("doc", "at", "windows", "content").mapInArrow(
        cut, "doc long, at long, windows int, anchor long, hash long, later boolean, content binary"
    )


def repeated_spans(df: DataFrame, key: str = "doc_id", column: str = "text") -> DataFrame:
    """(doc, version, spans): starts and lengths of runs of repeated windows in each text that has any.

    ``doc`` is the key (null: after all others) and ``version`` the checksum of the text, which
    orders texts that share a key.
    """
    copies, compared = compared_runs(df, key, column)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = compared.repartition(parts, "anchor").sortWithinPartitions("anchor")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            row, offset = repeated_windows(shard)
            order = np.lexsort((offset, row))
            row, offset = row[order], offset[order]
            new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (offset[1:] != offset[:-1] + 1))[: len(row)])
            size = np.diff(np.append(new, len(row)))
            at = shard["at"].to_numpy()[row[new]] + offset[new]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard["doc"].to_numpy()[row[new]]), pa.array(at), pa.array(size.astype(np.int32))], names=["doc", "at", "windows"]
            )

    partial = shards.mapInArrow(compare, "doc long, at long, windows int")
    version = F.shiftright("at", 32).alias("version")
    start = F.col("at").bitwiseAND((1 << 32) - 1).cast("int").alias("start")
    return copies.unionByName(partial).groupBy("doc", version).agg(F.collect_list(F.struct(start, "windows")).alias("spans"))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut a stream sorted by anchor into tables of about SHARD_BYTES that keep anchors whole."""
    held, size = [], 0
    for batch in batches:
        anchor = batch["anchor"].to_numpy()
        lengths = batch["windows"].to_numpy().astype(np.int64) + WINDOW
        begin = 0
        for cut in [*(np.flatnonzero(np.diff(anchor)) + 1).tolist(), len(anchor)]:
            if held and size >= SHARD_BYTES and held[-1]["anchor"][-1].as_py() != anchor[begin]:
                yield pa.Table.from_batches(held)
                held, size = [], 0
            held.append(batch.slice(begin, cut - begin))
            size += int(lengths[begin:cut].sum())
            begin = cut
    if held:
        yield pa.Table.from_batches(held)


def _order(key: str):
    return F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1))


def _version(column: str):
    return F.shiftright(F.crc32(F.coalesce(F.col(column), F.lit("")).cast("binary")), 1)


def remove_repeats(df: DataFrame, key: str = "doc_id", column: str = "text") -> DataFrame:
    """Add ``kept``, the UTF-8 bytes of ``column`` without those covered by a repeated 100-byte string.

    A string is repeated if it also starts earlier: in a document with a smaller ``key``, or before
    in the same one. Also adds ``n_removed`` and ``n_spans``, the removed bytes and their runs. Null and
    empty texts keep an empty value. Rows without a key come last; different texts under one key are
    ordered by checksum, equal ones are one document and lose the same bytes. Existing columns with
    the added names are replaced.
    """

    def describe(kept: list[bytes], removed: list[int], runs: list[int], old: pa.Array) -> list[pa.Array]:
        return [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())]

    return _cut_out(df, key, column, "kept binary, n_removed long, n_spans long", describe)


def _cut_out(df: DataFrame, key: str, column: str, added: str, result) -> DataFrame:
    """Cut repeated passages out of the texts and add the columns that ``result`` makes of the rest."""
    doc, version, found_in = free_names(df, "repeat_doc", "repeat_version", "repeat_spans")
    spans = repeated_spans(df, key, column).toDF(doc, version, found_in)
    both = df.join(spans, (_order(key) == spans[doc]) & (_version(column) == spans[version]), "left")

    def cut(texts: list[bytes], rows: pa.RecordBatch) -> list[pa.Array]:
        kept, removed, runs = [], [], []
        for text, found in zip(texts, rows[found_in]):
            if not found.is_valid:
                kept.append(text), removed.append(0), runs.append(0)
                continue
            start, windows = (found.values.field(i).to_numpy() for i in (0, 1))
            order = np.argsort(start)
            start, end = start[order], np.maximum.accumulate((start + windows + WINDOW - 1)[order])
            new = np.append(True, start[1:] > end[:-1])
            begins, ends = start[new].tolist(), end[np.append(new[1:], True)].tolist()
            kept.append(b"".join(text[a:b] for a, b in zip([0, *ends], [*begins, len(text)])))
            removed.append(len(text) - len(kept[-1]))
            runs.append(len(begins))
        return result(kept, removed, runs, rows[rows.schema.get_field_index(column)])

    return append_columns(both, column, added, cut).drop(doc, version, found_in)


def rewrite(df: DataFrame, key: str = "doc_id", column: str = "text", size: str = "n_chars") -> DataFrame:
    """Replace each text by what ``remove_repeats`` keeps; all rows and columns stay.

    Characters cut in half at the edge of a removed run go too. ``size`` is set to the new number
    of characters if there is such a column. Null texts stay null.
    """

    def decode(kept: list[bytes], removed: list[int], runs: list[int], old: pa.Array) -> list[pa.Array]:
        return [pa.array([k.decode("utf-8", "ignore") if t.is_valid else None for k, t in zip(kept, old)], pa.string())]

    out = _cut_out(df, key, column, f"`{column}` string", decode)
    if size in df.columns:
        out = out.withColumn(size, F.length(column).cast(df.schema[size].dataType))
    return out.select(df.columns)


def deduplicate_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document once repeated 100-byte strings are removed, as sizes and a digest."""
    out = remove_repeats(documents(spark, root).select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return out.select("doc_id", size.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
