"""Access to the raw input tables, stored as ``<root>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_LINES = "message_lines"
WORD_LIST_LINES = "word_list_lines"
SCORE_LINES = "score_lines"
EMOJI_LIST_LINES = "emoji_list_lines"
TEXT_DICTIONARIES = "text_dictionaries"

TABLES = (MESSAGE_LINES, WORD_LIST_LINES, SCORE_LINES, EMOJI_LIST_LINES, TEXT_DICTIONARIES)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class Tables:
    """The input tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def message_lines(self) -> DataFrame:
        return self.read(MESSAGE_LINES)

    def word_list_lines(self) -> DataFrame:
        return self.read(WORD_LIST_LINES)

    def score_lines(self) -> DataFrame:
        return self.read(SCORE_LINES)

    def emoji_list_lines(self) -> DataFrame:
        return self.read(EMOJI_LIST_LINES)

    def text_dictionaries(self) -> DataFrame:
        return self.read(TEXT_DICTIONARIES)


def union_sources(tables: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """One labelled table from separately supplied ones.

    ``tables`` holds pairs of an emotion, as the caller names it, and the table of its lines. Columns are
    matched by name, whatever their order; a column that only some tables have is an error. Every row
    stays as it is, with the emotion in front as ``feeling``. An emotion may come with several tables.
    """
    labelled = [df.select(F.lit(feeling).alias("feeling"), "*") for feeling, df in tables]
    if not labelled:
        raise ValueError("no tables to union")
    return reduce(DataFrame.unionByName, labelled)
