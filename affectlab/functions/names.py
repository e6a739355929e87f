"""Column functions that derive labels and resource names from file paths and lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name_of(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def folder_of(path: Column | str) -> Column:
    """The path segment just before the file name; null for a path without a folder."""
    return F.try_element_at(F.split(_col(path), "/", -1), F.lit(-2))


def name_fields(file_name: Column | str) -> Column:
    return F.split(_col(file_name), "_", -1)


def has_label(file_name: Column | str) -> Column:
    """True when the file name has at least three '_'-separated fields."""
    return F.size(name_fields(file_name)) >= 3


def label_of(file_name: Column | str) -> Column:
    """Third '_'-separated field of the file name, verbatim; null when there is none."""
    return F.when(has_label(file_name), F.get(name_fields(file_name), 2))


def strip_extension(file_name: Column | str) -> Column:
    """The file name without its last '.' and what follows."""
    return F.regexp_replace(_col(file_name), r"\.[^.]*\z", "")


def _drop_last_suffix(stem: Column) -> Column:
    return F.regexp_replace(stem, r"_[^_]*\z", "")


def resource_name(file_name: Column | str) -> Column:
    """Word-list resource name: the stem, minus its last '_suffix' unless it names POS or NEG."""
    stem = strip_extension(file_name)
    return F.when(stem.contains("POS") | stem.contains("NEG"), stem).otherwise(_drop_last_suffix(stem))


def score_name(file_name: Column | str) -> Column:
    """Score resource name: the stem, minus its last '_suffix' when the stem contains 'tab'."""
    stem = strip_extension(file_name)
    return F.when(stem.contains("tab"), _drop_last_suffix(stem)).otherwise(stem)


def strip_line_marks(line: Column | str) -> Column:
    """Remove one leading byte-order mark and one trailing carriage return."""
    no_bom = F.regexp_replace(_col(line), r"\A\x{FEFF}", "")
    return F.regexp_replace(no_bom, r"\r\z", "")
