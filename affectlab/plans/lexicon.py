"""Lexicon jobs: each takes ``(spark, root)`` and reads ``<root>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affectlab.functions.names import file_name_of, resource_name, score_name
from affectlab.operators import lexicon as L
from affectlab.operators import quality, shapes
from affectlab.sources import lexicon as S
from affectlab.sources.tables import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def lexicon_scan(spark: SparkSession, root: str) -> DataFrame:
    return S.lexicon_scan(_t(spark, root).word_list_lines())


def score_scan(spark: SparkSession, root: str) -> DataFrame:
    return S.score_scan(_t(spark, root).score_lines())


def score_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    return S.score_line_rejects(_t(spark, root).score_lines())


def resource_names(spark: SparkSession, root: str) -> DataFrame:
    names = _t(spark, root).word_list_lines().select(file_name_of("path").alias("file_name")).distinct()
    return names.select("file_name", resource_name("file_name").alias("lexical_resource"))


def score_names(spark: SparkSession, root: str) -> DataFrame:
    names = _t(spark, root).score_lines().select(file_name_of("path").alias("file_name")).distinct()
    return names.select("file_name", score_name("file_name").alias("lexical_resource"))


def lexicon_tokens(spark: SparkSession, root: str) -> DataFrame:
    return L.lexicon_tokens(lexicon_scan(spark, root))


def lexicon_single_words(spark: SparkSession, root: str) -> DataFrame:
    return L.single_words(lexicon_tokens(spark, root))


def lexicon_counts(spark: SparkSession, root: str) -> DataFrame:
    return L.lexicon_counts(lexicon_single_words(spark, root))


def feeling_totals(spark: SparkSession, root: str) -> DataFrame:
    return L.feeling_totals(lexicon_counts(spark, root))


def lemma_totals(spark: SparkSession, root: str) -> DataFrame:
    return L.lemma_totals(lexicon_counts(spark, root))


def lemma_share(spark: SparkSession, root: str) -> DataFrame:
    return L.lemma_share(lexicon_counts(spark, root))


def lexicon_with_share(spark: SparkSession, root: str) -> DataFrame:
    return L.lexicon_with_share(lexicon_counts(spark, root))


def lexicon_score_join(spark: SparkSession, root: str) -> DataFrame:
    joined = L.score_join(lexicon_with_share(spark, root), score_scan(spark, root))
    return joined.select("feeling", "lemma", "lexical_resource", "score", "percentage")


def build_lexicon(spark: SparkSession, root: str, distinct_scores: bool = False) -> DataFrame:
    """The consolidated lexicon computed from the word-list and score tables."""
    return L.build_lexicon(lexicon_scan(spark, root), score_scan(spark, root), distinct_scores)


def lexicon_distinct_scores(spark: SparkSession, root: str) -> DataFrame:
    return build_lexicon(spark, root, distinct_scores=True)


def score_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return L.score_conflicts(score_scan(spark, root))


def lexicon_overlap(spark: SparkSession, root: str) -> DataFrame:
    return L.lexicon_overlap(lexicon_counts(spark, root))


def word_list_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.word_list_profile(_t(spark, root).word_list_lines())


def nest_resources(spark: SparkSession, root: str) -> DataFrame:
    return shapes.nest_resources(build_lexicon(spark, root))


def nest_lemmas(spark: SparkSession, root: str) -> DataFrame:
    return shapes.nest_lemmas(nest_resources(spark, root))


def lexicon_json(spark: SparkSession, root: str) -> DataFrame:
    return shapes.documents_json(nest_lemmas(spark, root))


def feeling_table(spark: SparkSession, root: str) -> DataFrame:
    return feeling_totals(spark, root)


def lemma_table(spark: SparkSession, root: str) -> DataFrame:
    return shapes.lemma_relation(lemma_share(spark, root))


def resource_table(spark: SparkSession, root: str) -> DataFrame:
    return shapes.resource_relation(build_lexicon(spark, root))


def lexicon_lemmas(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (feeling, lemma) pairs of the word lists."""
    return lexicon_counts(spark, root).select("feeling", "lemma").distinct()


def lexicon_feelings(spark: SparkSession, root: str) -> DataFrame:
    return lexicon_counts(spark, root).select("feeling").distinct().where(F.col("feeling").isNotNull())
