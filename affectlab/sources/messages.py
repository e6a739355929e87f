"""Readers for delivered message lines.

A message line arrives with the path of the file it belongs to; the emotion label is
the third '_'-separated field of the file name. Lines may be delivered more than once
(same ``msg_id``, later ``ingested_at``); the corpus keeps each message once, from its
earliest delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affectlab.functions.names import file_name_of, has_label, label_of

CORPUS_COLUMNS = ("msg_id", "path", "line_no", "feeling", "text", "posted_at", "ingested_at")

# Lines of one file are first joined in blocks of this many line numbers, so a very
# large file is assembled by many tasks before its blocks are put together.
FILE_BLOCK_LINES = 4096


def with_label(message_lines: DataFrame) -> DataFrame:
    """Adds ``feeling``: the label from the file name, or null when the name has none."""
    return message_lines.withColumn("feeling", label_of(file_name_of("path")))


def labelled(message_lines: DataFrame) -> DataFrame:
    return message_lines.where(has_label(file_name_of("path")))


def first_deliveries(lines: DataFrame) -> DataFrame:
    """One row per ``msg_id``: the copy with the smallest ``ingested_at``.

    ``min_by`` is an ordinary aggregate, so Spark combines copies inside each map task
    before the shuffle; a message delivered very many times never lands whole in a
    single task. Each column is an aggregate of its own, so columns that a job does not
    use are neither read nor shuffled.
    """
    payload = [c for c in lines.columns if c not in ("msg_id", "ingested_at")]
    return lines.groupBy("msg_id").agg(
        *[F.min_by(c, "ingested_at").alias(c) for c in payload], F.min("ingested_at").alias("ingested_at")
    )


def corpus_lines(message_lines: DataFrame) -> DataFrame:
    """Accepted messages: labelled, one row per ``msg_id`` from its earliest delivery."""
    accepted = with_label(labelled(message_lines))
    return first_deliveries(accepted).select(*CORPUS_COLUMNS)


def message_rejects(message_lines: DataFrame) -> DataFrame:
    """Every delivered row whose file name carries no label, with reason ``no_label``."""
    return message_lines.where(~has_label(file_name_of("path"))).select(
        "msg_id", "path", "line_no", "ingested_at", F.lit("no_label").alias("reason")
    )


def corpus_files(message_lines: DataFrame, block_lines: int = FILE_BLOCK_LINES) -> DataFrame:
    """One row per labelled file: its lines joined with '\\n' in ascending ``line_no`` order.

    Each (path, line_no) counts once (earliest delivery); a null line is an empty line.
    """
    lines = labelled(message_lines)
    per_line = lines.groupBy("path", "line_no").agg(
        F.min_by(F.coalesce(F.col("text"), F.lit("")), "ingested_at").alias("text")
    )
    blocks = (
        per_line.withColumn("block", F.floor(F.col("line_no") / F.lit(block_lines)))
        .groupBy("path", "block")
        .agg(
            F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("items"),
            F.count("*").alias("lines"),
        )
        .select(
            "path",
            "block",
            "lines",
            F.array_join(F.transform("items", lambda x: x["text"]), "\n").alias("chunk"),
        )
    )
    files = blocks.groupBy("path").agg(
        F.array_sort(F.collect_list(F.struct("block", "chunk"))).alias("chunks"),
        F.sum("lines").alias("lines"),
    )
    return files.select(
        "path",
        label_of(file_name_of("path")).alias("feeling"),
        F.col("lines").cast("bigint").alias("lines"),
        F.array_join(F.transform("chunks", lambda x: x["chunk"]), "\n").alias("text"),
    )
