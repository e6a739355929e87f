"""Readers for word-list and affect-score lines.

Word lists live under ``lexicon/<Feeling>/<file>``: the folder is the emotion. Score
files hold ``word<TAB>number`` lines. Lines keep their raw form in the input tables;
these readers remove one leading byte-order mark and one trailing carriage return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affectlab.functions.names import file_name_of, folder_of, score_name, strip_line_marks
from affectlab.functions.scores import score_lemma, score_problem, score_value


def lexicon_scan(word_list_lines: DataFrame) -> DataFrame:
    """(feeling, file_name, line_no, line) with the line cleaned of its BOM and CR."""
    return word_list_lines.select(
        folder_of("path").alias("feeling"),
        file_name_of("path").alias("file_name"),
        "line_no",
        strip_line_marks("line").alias("line"),
    )


def _score_lines_cleaned(score_lines: DataFrame) -> DataFrame:
    return score_lines.select(
        "path",
        file_name_of("path").alias("file_name"),
        "line_no",
        F.col("line").alias("raw_line"),
        strip_line_marks("line").alias("line"),
    )


def score_scan(score_lines: DataFrame) -> DataFrame:
    """(file_name, line_no, lemma, lexical_resource, score) for every parsable line."""
    cleaned = _score_lines_cleaned(score_lines)
    parsed = cleaned.select(
        "file_name",
        "line_no",
        score_lemma("line").alias("lemma"),
        score_name("file_name").alias("lexical_resource"),
        score_value("line").alias("score"),
    )
    return parsed.where(F.col("score").isNotNull())


def score_line_rejects(score_lines: DataFrame) -> DataFrame:
    """(path, line_no, line, reason): raw lines that ``score_scan`` leaves out."""
    cleaned = _score_lines_cleaned(score_lines)
    return cleaned.select(
        "path", "line_no", F.col("raw_line").alias("line"), score_problem("line").alias("reason")
    ).where(F.col("reason").isNotNull())
