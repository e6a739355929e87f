"""Validation reports over the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affectlab.functions.names import strip_line_marks

_WS_TRIM = r"\A\s+|\s+\z"


def dictionary_checks(text_dictionaries: DataFrame) -> DataFrame:
    """(kind, entry, problem, occurrences) for duplicate, padded and inner-space entries."""
    per_entry = text_dictionaries.groupBy("kind", "entry").agg(F.count("*").alias("n"))
    trimmed = F.regexp_replace("entry", _WS_TRIM, "")
    dup = per_entry.where(F.col("n") > 1).select("kind", "entry", F.lit("duplicate").alias("problem"), F.col("n"))
    padded = per_entry.where(F.col("entry") != trimmed).select(
        "kind", "entry", F.lit("padded").alias("problem"), F.col("n")
    )
    inner = per_entry.where(trimmed.contains(" ")).select(
        "kind", "entry", F.lit("inner_space").alias("problem"), F.col("n")
    )
    return (
        dup.unionByName(padded)
        .unionByName(inner)
        .select("kind", "entry", "problem", F.col("n").cast("bigint").alias("occurrences"))
    )


def word_list_profile(word_list_lines: DataFrame) -> DataFrame:
    """One row per word-list file: line counts, blanks, multi-word lines, repeats, marks."""
    lines = word_list_lines.select(
        "path",
        "line_no",
        F.col("line").endswith("\r").alias("crlf"),
        ((F.col("line_no") == 0) & F.col("line").startswith("\ufeff")).alias("bom"),
        strip_line_marks("line").alias("clean"),
    )
    per_file = lines.groupBy("path").agg(
        F.count("*").alias("lines"),
        F.count(F.when(F.col("crlf"), 1)).alias("crlf_lines"),
        F.max(F.col("bom").cast("int")).alias("bom"),
        F.count(F.when(F.col("clean") == "", 1)).alias("blank_lines"),
        F.count(F.when(F.col("clean").contains("_") | F.col("clean").contains(" "), 1)).alias("multi_word_lines"),
        F.count_distinct("clean").alias("distinct_lines"),
    )
    return per_file.select(
        "path",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("crlf_lines").cast("bigint").alias("crlf_lines"),
        (F.col("bom") == 1).alias("bom"),
        F.col("blank_lines").cast("bigint").alias("blank_lines"),
        F.col("multi_word_lines").cast("bigint").alias("multi_word_lines"),
        F.col("distinct_lines").cast("bigint").alias("distinct_lines"),
        (F.col("lines") - F.col("distinct_lines")).cast("bigint").alias("repeated_lines"),
    )
