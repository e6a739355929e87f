"""Readers for raw text files: they produce the line tables the jobs take as input.

A word list or score file is read whole (``wholetext``) and split on '\\n' into numbered lines, so
``line_no`` is the exact position of a line in its file and a line keeps its carriage
return and byte-order mark, as in the line tables. A file is one task's work, which
suits word lists and score files. Message files can be of any size and are read line by line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affectlab.functions.names import file_name_of, has_label, label_of


def file_path(uri: Column) -> Column:
    """A file's URI without its percent-encoding."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def read_line_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(path, line_no, line) for every line of the given files or globs.

    ``path`` is the file's URI with percent-encoding removed. A final newline does not
    start an extra empty line.
    """
    files = spark.read.text(paths, wholetext=True).select(
        file_path(F.col("_metadata.file_path")).alias("path"), F.col("value").alias("content")
    )
    body = F.when(F.col("content").endswith("\n"), F.expr("substring(content, 1, length(content) - 1)")).otherwise(
        F.col("content")
    )
    lines = files.select("path", F.posexplode_outer(F.split(body, "\n", -1)).alias("line_no", "line"))
    return lines.where(F.col("line_no").isNotNull()).select(
        "path", F.col("line_no").cast("bigint").alias("line_no"), "line"
    )


def read_message_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """(path, feeling, text): one row per line of all files in the given folders or globs.

    Lines end with a line feed, a carriage return or both. Files are split between tasks, so one file
    may be larger than any worker's memory; a single line may not. ``feeling`` is the third '_'-separated
    field of the file name, or null. A byte-order mark at the start of a file is dropped. Files whose name
    starts with '_' or '.' are skipped, as Spark does.
    """
    path = file_path(F.col("_metadata.file_path"))
    return spark.read.text(list(folders)).select(path.alias("path"), label_of(file_name_of(path)).alias("feeling"), F.col("value").alias("text"))


def files_without_label(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """(path, bytes) of the non-empty files whose name gives no emotion; their content is not read."""
    files = spark.read.format("binaryFile").load(list(folders)).select("path", F.col("length").alias("bytes"))
    return files.where(~has_label(file_name_of("path")))
