"""Structured Streaming jobs over arriving message lines.

The source is a folder (or glob) of Parquet files with the ``message_lines`` schema,
read in file-arrival order. Every job keeps its progress in a checkpoint folder, so it
can be stopped and started again and resumes where it stopped. Results are written
exactly once:

* append-only results go to Spark's file sink, whose commit log makes each micro-batch
  visible once, even when a batch is replayed after a failure;
* results derived per micro-batch are written to a folder of their own for each attempt and
  then renamed to ``<table>/batch=<id>``. The rename is the commit: an interrupted attempt
  stays invisible, and a batch that is already there is never written again. The table
  folder must be on a file system that renames folders in one step.

Each message counts once: an aggregate keyed by ``msg_id`` keeps its earliest delivery in the
state store (checkpointed with the query), so a copy delivered in a later batch or
after a restart is recognised.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from affectlab.functions.names import file_name_of, has_label
from affectlab.operators.hashtags import count_hashtags, extract_hashtags, top_k
from affectlab.operators.symbols import symbol_counts
from affectlab.runtime import list_children, path_exists, rename_folder
from affectlab.sources.dictionaries import SymbolLists, TextDictionaries
from affectlab.sources.messages import CORPUS_COLUMNS, message_rejects, with_label

MESSAGE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

CORPUS_SCHEMA = T.StructType(
    [
        MESSAGE_LINES_SCHEMA["msg_id"],
        MESSAGE_LINES_SCHEMA["path"],
        MESSAGE_LINES_SCHEMA["line_no"],
        T.StructField("feeling", T.StringType()),
        MESSAGE_LINES_SCHEMA["text"],
        MESSAGE_LINES_SCHEMA["posted_at"],
        MESSAGE_LINES_SCHEMA["ingested_at"],
    ]
)

# A message counts in posting-time windows only if it arrived within this delay.
LATE_AFTER = "24 hours"
LATE_AFTER_SECONDS = 24 * 3600

HOUR_MICROS = 3_600_000_000


def read_message_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(MESSAGE_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def read_message_batch(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.schema(MESSAGE_LINES_SCHEMA).parquet(source)


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Run streaming queries (and their micro-batch jobs) with ``n`` shuffle partitions."""
    if n is None:
        yield
        return
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def run_until_caught_up(writer, checkpoint: str) -> StreamingQuery:
    """Process everything available now, record progress, and stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def batch_folder_writer(table_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``<table>/batch=<id>`` once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        name = f"batch={batch_id:012d}"
        if path_exists(batch.sparkSession, f"{table_dir}/{name}"):
            return
        attempt = f"{table_dir}-attempts/{name}-{uuid.uuid4().hex[:10]}"
        batch.write.parquet(attempt)
        rename_folder(batch.sparkSession, attempt, f"{table_dir}/{name}")

    return write


def read_batch_folders(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """All committed micro-batch folders of a table, with their ``batch`` number."""
    done = [n for n in list_children(spark, table_dir) if n.startswith("batch=")]
    if not done:
        return spark.createDataFrame([], T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())]))
    paths = [f"{table_dir}/{n}" for n in done]
    rows = spark.read.schema(schema).parquet(*paths)
    return rows.withColumn("batch", F.regexp_extract(F.col("_metadata.file_path"), r"batch=(\d+)", 1).cast("long"))


def labelled_stream(lines: DataFrame) -> DataFrame:
    return with_label(lines.where(has_label(file_name_of("path"))))


# ------------------------------------------------------------- first deliveries


CORPUS_PAYLOAD = tuple(c for c in CORPUS_COLUMNS if c not in ("msg_id", "ingested_at"))
# What the counting outputs need from a message; the state keeps no more than that.
TEXT_PAYLOAD = ("feeling", "text")


def first_arrivals(lines: DataFrame, payload: tuple[str, ...] = CORPUS_PAYLOAD) -> DataFrame:
    """Streaming aggregate: per labelled msg_id, its earliest delivery so far.

    ``current_timestamp()`` is the micro-batch time, so ``_first_seen`` is the time of
    the batch that first saw the message and ``_last_seen`` the time of the latest
    batch that saw it. In update mode a batch emits every message it touched; the
    message is new in that batch exactly when both times are equal. Keeping the
    earliest copy with ``min_by`` makes the choice independent of the order in which
    copies reach the operator inside a batch.
    """
    labelled = labelled_stream(lines).withColumn("_seen", F.current_timestamp())
    return labelled.groupBy("msg_id").agg(
        F.min_by(F.struct(*payload), "ingested_at").alias("_first"),
        F.min("ingested_at").alias("ingested_at"),
        F.min("_seen").alias("_first_seen"),
        F.max("_seen").alias("_last_seen"),
    )


def new_first_deliveries(batch: DataFrame, payload: tuple[str, ...] = CORPUS_PAYLOAD) -> DataFrame:
    """Rows of an update batch of ``first_arrivals`` for messages seen for the first time."""
    fresh = batch.where(F.col("_first_seen") == F.col("_last_seen"))
    return fresh.select("msg_id", *[F.col(f"_first.{c}").alias(c) for c in payload], "ingested_at")


def run_first_deliveries(
    spark: SparkSession,
    source: str,
    work: str,
    outputs: dict[str, Callable[[DataFrame], DataFrame]],
    name: str,
    max_files: int | None = 1,
    payload: tuple[str, ...] = CORPUS_PAYLOAD,
) -> None:
    """Derive tables from the messages first seen in each micro-batch.

    ``outputs`` maps a table name to a function of the batch's new messages; each
    result goes to ``<work>/<table>/batch=<id>`` exactly once. ``payload`` lists the
    columns of the earliest delivery the outputs need (the state keeps them per message).
    """
    arrivals = first_arrivals(read_message_stream(spark, source, max_files), payload)
    writers = {table: batch_folder_writer(f"{work}/{table}") for table in outputs}

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = new_first_deliveries(batch, payload).persist()
        try:
            for table, derive in outputs.items():
                writers[table](derive(fresh), batch_id)
        finally:
            fresh.unpersist()

    writer = arrivals.writeStream.outputMode("update").foreachBatch(write)
    run_until_caught_up(writer, f"{work}/checkpoints/{name}")


# ----------------------------------------------------------------- running counts


HASHTAG_COUNT_SCHEMA = T.StructType(
    [T.StructField("feeling", T.StringType()), T.StructField("hashtag", T.StringType()), T.StructField("count", T.LongType())]
)


def hashtag_deltas(dicts: TextDictionaries) -> Callable[[DataFrame], DataFrame]:
    return lambda fresh: count_hashtags(extract_hashtags(fresh, dicts))


def summed_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current counts: the per-batch count increments summed per key."""
    deltas = read_batch_folders(spark, table_dir, HASHTAG_COUNT_SCHEMA)
    return deltas.groupBy("feeling", "hashtag").agg(F.sum("count").cast("bigint").alias("count"))


def run_hashtag_counts(spark: SparkSession, source: str, work: str, dicts: TextDictionaries, max_files: int | None = 1) -> DataFrame:
    """Running hashtag counts per feeling, each message counted once; returns the counts."""
    run_first_deliveries(
        spark, source, work, {"hashtag_counts": hashtag_deltas(dicts)}, "hashtag_counts", max_files, TEXT_PAYLOAD
    )
    return summed_counts(spark, f"{work}/hashtag_counts")


# ------------------------------------------------------------------ symbol profile

PROFILE_SCHEMA = T.StructType(
    [T.StructField("msg_id", T.LongType()), T.StructField("feeling", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("pos", "neg", "others", "additional", "emoticon_pos", "emoticon_neg")]
)


def profile_rows(symbols: SymbolLists) -> Callable[[DataFrame], DataFrame]:
    return lambda fresh: symbol_counts(fresh, symbols, "substring")


def run_symbol_profile(
    spark: SparkSession, source: str, work: str, dicts: TextDictionaries, symbols: SymbolLists, max_files: int | None = 1
) -> DataFrame:
    """Append one symbol-profile row per accepted message at its first arrival."""
    run_first_deliveries(
        spark, source, work, {"symbol_profile": profile_rows(symbols)}, "symbol_profile", max_files, TEXT_PAYLOAD
    )
    return read_batch_folders(spark, f"{work}/symbol_profile", PROFILE_SCHEMA).drop("batch")


def run_message_analysis(
    spark: SparkSession, source: str, work: str, dicts: TextDictionaries, symbols: SymbolLists, max_files: int | None = 1
) -> DataFrame:
    """Incremental message analysis: one pass updates the hashtag counts and appends
    the symbol profile of every new message; returns the current hashtag counts."""
    outputs = {"hashtag_counts": hashtag_deltas(dicts), "symbol_profile": profile_rows(symbols)}
    run_first_deliveries(spark, source, work, outputs, "message_analysis", max_files, TEXT_PAYLOAD)
    return summed_counts(spark, f"{work}/hashtag_counts")


# ------------------------------------------------------------------ deduplication


def run_dedup_messages(spark: SparkSession, source: str, work: str, max_files: int | None = 1) -> DataFrame:
    """Write each labelled message once, from its earliest delivery; rejects go aside."""
    lines = read_message_stream(spark, source, max_files)
    rejects = message_rejects(lines).writeStream.outputMode("append").format("parquet").option("path", f"{work}/rejects")
    run_until_caught_up(rejects, f"{work}/checkpoints/rejects")
    run_first_deliveries(spark, source, work, {"corpus": lambda fresh: fresh}, "corpus", max_files)
    return read_corpus(spark, work)


def read_corpus(spark: SparkSession, work: str) -> DataFrame:
    return read_batch_folders(spark, f"{work}/corpus", CORPUS_SCHEMA).select(*CORPUS_COLUMNS)


def read_corpus_stream(spark: SparkSession, work: str) -> DataFrame:
    """The stored first deliveries, read as a stream in the order they were written."""
    return spark.readStream.schema(CORPUS_SCHEMA).parquet(f"{work}/corpus/batch=*")


# ---------------------------------------------------------- posting-time windows


def _lag_micros() -> F.Column:
    return F.unix_micros("ingested_at") - F.unix_micros("posted_at")


def on_time(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("posted_at").isNotNull() & (_lag_micros() <= F.lit(LATE_AFTER_SECONDS * 1_000_000)))


def late_messages(messages: DataFrame) -> DataFrame:
    reason = F.when(F.col("posted_at").isNull(), F.lit("no_posted_at")).otherwise(F.lit("late"))
    late = messages.where(F.col("posted_at").isNull() | (_lag_micros() > F.lit(LATE_AFTER_SECONDS * 1_000_000)))
    return late.select("msg_id", "path", "line_no", "feeling", "posted_at", "ingested_at", reason.alias("reason"))


def _stage_first_deliveries(spark: SparkSession, source: str, work: str, max_files: int | None) -> None:
    outputs = {"corpus": lambda fresh: fresh, "late": late_messages}
    run_first_deliveries(spark, source, work, outputs, "first_deliveries", max_files)


def with_event_time(messages: DataFrame) -> DataFrame:
    """Adds ``event_at``: the posting time, or the arrival if the posting time lies after it.

    Watermarks follow this time, so a posting time in the future cannot close windows early.
    """
    return messages.withColumn("event_at", F.least("posted_at", "ingested_at"))


def window_counts(rows: DataFrame, by: tuple[str, ...], every: str = "1 hour") -> DataFrame:
    """(event_hour, window_start, *by, n): rows per one-hour posting window, in parts by event hour."""
    placed = rows.select("event_at", *by, F.window("posted_at", "1 hour", every)["start"].alias("window_start"))
    parts = placed.groupBy(F.window("event_at", "1 hour"), "window_start", *by).agg(F.count("*").alias("n"))
    return parts.select(F.col("window.start").alias("event_hour"), "window_start", *by, "n")


def _unfinished(corpus: DataFrame, emitted: DataFrame) -> DataFrame:
    """The messages of event hours after the last one that the stream has emitted.

    Computed on epoch microseconds, so the session time zone plays no part.
    """
    last = emitted.agg(F.max(F.unix_micros("event_hour")).alias("m")).collect()[0]["m"]
    rows = with_event_time(on_time(corpus))
    return rows if last is None else rows.where(F.unix_micros("event_at") >= last + HOUR_MICROS)


def _windowed(
    spark: SparkSession,
    source: str,
    work: str,
    name: str,
    by: tuple[str, ...],
    max_files: int | None,
    derive: Callable[[DataFrame], DataFrame] = lambda messages: messages,
    every: str = "1 hour",
) -> DataFrame:
    """(window_start, *by, n): counts of derived rows per posting-time window over the first deliveries.

    The stream counts each event hour by itself and emits it once it is final: the watermark
    trails the largest event time by the lateness bound, and a message that arrives within the
    bound is never behind it. Hours still open when the input ends are counted from the stored
    deliveries. A window's count is the sum of its parts.
    """
    _stage_first_deliveries(spark, source, work, max_files)
    firsts = with_event_time(on_time(read_corpus_stream(spark, work))).withWatermark("event_at", LATE_AFTER)
    parts = window_counts(derive(firsts), by, every)
    writer = parts.writeStream.outputMode("append").format("parquet").option("path", f"{work}/{name}")
    run_until_caught_up(writer, f"{work}/checkpoints/{name}")
    emitted = spark.read.schema(parts.schema).parquet(f"{work}/{name}")
    rest = window_counts(derive(_unfinished(read_corpus(spark, work), emitted)), by, every)
    return emitted.unionByName(rest).groupBy("window_start", *by).agg(F.sum("n").alias("n"))


def _hashtags(dicts: TextDictionaries) -> Callable[[DataFrame], DataFrame]:
    return lambda messages: extract_hashtags(messages, dicts, keep=("posted_at", "event_at"))


def run_hourly_hashtags(spark: SparkSession, source: str, work: str, dicts: TextDictionaries, max_files: int | None = 1) -> DataFrame:
    """Hashtag counts per feeling in hourly posting-time windows; late messages go to
    ``<work>/late``."""
    counts = _windowed(spark, source, work, "hourly_hashtags", ("feeling", "hashtag"), max_files, _hashtags(dicts))
    return counts.withColumnRenamed("n", "count")


def run_sliding_volume(spark: SparkSession, source: str, work: str, max_files: int | None = 1) -> DataFrame:
    """Messages per feeling in one-hour windows sliding every 15 minutes (posting time)."""
    counts = _windowed(spark, source, work, "sliding_volume", ("feeling",), max_files, every="15 minutes")
    return counts.withColumnRenamed("n", "messages")


def run_trending_hashtags(
    spark: SparkSession, source: str, work: str, dicts: TextDictionaries, k: int = 3, max_files: int | None = 1
) -> DataFrame:
    """The k most used hashtags of each posting hour, across feelings.

    Ranks go by count descending, then hashtag ascending.
    """
    counts = _windowed(spark, source, work, "trending", ("hashtag",), max_files, _hashtags(dicts))
    return top_k(counts.withColumnRenamed("n", "count"), k, by="window_start", item="hashtag")
