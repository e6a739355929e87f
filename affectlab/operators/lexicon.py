"""Lexicon consolidation: word-list counts, emotion shares and attached affect scores.

The consolidated lexicon is a bag of rows
``(feeling, lemma, lexical_resource, kind, value, percentage, total)``:

* ``kind='count'`` rows - how often a lemma occurs in one word-list file of an emotion;
* ``kind='score'`` rows - an affect score attached to a lemma of the lexicon.

``percentage`` is the lemma's share of its emotion's token total (a fraction in (0, 1]).
Totals are hash aggregates; the per-emotion totals are joined back with an ordinary
equi-join, which adaptive execution turns into a broadcast once it has measured that
side (one row per emotion).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affectlab.functions.names import resource_name
from affectlab.functions.text import tokenize
from affectlab.runtime import materialize

LEXICON_COLUMNS = ("feeling", "lemma", "lexical_resource", "kind", "value", "percentage", "total")


def lexicon_tokens(scanned: DataFrame) -> DataFrame:
    """(feeling, file_name, line_no, position, lemma, lexical_resource) from scanned lines."""
    return scanned.select(
        "feeling",
        "file_name",
        "line_no",
        F.posexplode_outer(tokenize("line")).alias("position", "lemma"),
        resource_name("file_name").alias("lexical_resource"),
    ).where(F.col("position").isNotNull()).select(
        "feeling",
        "file_name",
        "line_no",
        F.col("position").cast("int").alias("position"),
        "lemma",
        "lexical_resource",
    )


def single_words(tokens: DataFrame) -> DataFrame:
    """Drops multi-word entries (lemmas containing '_'); empty lemmas stay."""
    return tokens.where(~F.col("lemma").contains("_"))


def lexicon_counts(words: DataFrame) -> DataFrame:
    """(feeling, lemma, lexical_resource, file_name, count) per word-list file."""
    # the file name gives the resource; as a key it lets Spark count in a hash table instead of sorting all words
    counts = words.groupBy("feeling", "file_name", "lemma", "lexical_resource").agg(F.count("*").alias("count"))
    return counts.select("feeling", "lemma", "lexical_resource", "file_name", "count")


def feeling_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("feeling").agg(F.sum("count").cast("bigint").alias("total"))


def lemma_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("feeling", "lemma").agg(F.sum("count").cast("bigint").alias("total_lemma"))


def lemma_share(counts: DataFrame) -> DataFrame:
    """(feeling, lemma, total_lemma, total, percentage)."""
    return (
        lemma_totals(counts)
        .join(feeling_totals(counts), "feeling")
        .select(
            "feeling",
            "lemma",
            "total_lemma",
            "total",
            (F.col("total_lemma") / F.col("total")).alias("percentage"),
        )
    )


def lexicon_with_share(counts: DataFrame) -> DataFrame:
    """Every per-file count row with its lemma's ``percentage`` and its emotion ``total``.

    The lemma total is a window sum over (feeling, lemma) of already aggregated count
    rows, so the count rows are shuffled once and never joined to themselves.
    """
    lemma_total = F.sum("count").over(Window.partitionBy("feeling", "lemma"))
    with_lemma = counts.withColumn("_total_lemma", lemma_total)
    totals = feeling_totals(counts)
    return with_lemma.join(totals, "feeling").select(
        "feeling",
        "lemma",
        "lexical_resource",
        "file_name",
        "count",
        (F.col("_total_lemma") / F.col("total")).alias("percentage"),
        "total",
    )


def score_join(with_share: DataFrame, scores: DataFrame) -> DataFrame:
    """(feeling, lemma, lexical_resource, score, percentage): one row per matching pair.

    The lexicon side keeps its emotion and share; the score side gives the resource
    and value. A lemma found in k files of an emotion gets each score k times.
    """
    lex = with_share.select("feeling", "lemma", "percentage", "total")
    sc = scores.select("lemma", F.col("lexical_resource").alias("score_resource"), "score")
    return lex.join(sc, "lemma").select(
        "feeling",
        "lemma",
        F.col("score_resource").alias("lexical_resource"),
        "score",
        "percentage",
        "total",
    )


def _count_rows(with_share: DataFrame) -> DataFrame:
    return with_share.select(
        "feeling",
        "lemma",
        "lexical_resource",
        F.lit("count").alias("kind"),
        F.col("count").cast("double").alias("value"),
        "percentage",
        "total",
    )


def _score_rows(joined: DataFrame) -> DataFrame:
    return joined.select(
        "feeling",
        "lemma",
        "lexical_resource",
        F.lit("score").alias("kind"),
        F.col("score").alias("value"),
        "percentage",
        "total",
    )


def consolidate(with_share: DataFrame, scores: DataFrame, distinct_scores: bool = False) -> DataFrame:
    """The consolidated lexicon: count rows plus score rows (a bag, duplicates kept).

    With ``distinct_scores`` each score is attached once per (feeling, lemma) instead of
    once per word-list file of that lemma.
    """
    lex = with_share
    if distinct_scores:
        lex = with_share.select("feeling", "lemma", "percentage", "total").distinct()
    return _count_rows(with_share).unionByName(_score_rows(score_join(lex, scores)))


def build_lexicon(scanned_lines: DataFrame, scores: DataFrame, distinct_scores: bool = False) -> DataFrame:
    """Scanned word-list lines and parsed scores to the consolidated lexicon."""
    # read by the totals and by both kinds of rows: the word lists are scanned once
    counts = materialize(lexicon_counts(single_words(lexicon_tokens(scanned_lines))))
    return consolidate(lexicon_with_share(counts), scores, distinct_scores)


def score_conflicts(scores: DataFrame) -> DataFrame:
    """Words scored more than once by one resource, with the spread of their scores."""
    return (
        scores.groupBy("lexical_resource", "lemma")
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("score").alias("distinct_scores"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        )
        .where(F.col("lines") >= 2)
    )


def lexicon_overlap(counts: DataFrame) -> DataFrame:
    """(feeling_a, feeling_b, shared, union_size, jaccard) for every pair of emotions.

    Shared lemmas are counted from each lemma's set of emotions, so the work is one
    row per (lemma, emotion pair that shares it); emotion pairs come from the list of
    emotions (one row each), never from pairing lemmas.
    """
    fl = counts.select("feeling", "lemma").distinct()
    sizes = fl.groupBy("feeling").agg(F.count("*").alias("size"))
    per_lemma = fl.groupBy("lemma").agg(F.array_sort(F.collect_set("feeling")).alias("fs"))
    shared_pairs = (
        per_lemma.select(F.posexplode("fs").alias("i", "feeling_a"), "fs")
        .select("feeling_a", F.explode(F.slice("fs", F.col("i") + 2, F.size("fs"))).alias("feeling_b"))
        .groupBy("feeling_a", "feeling_b")
        .agg(F.count("*").alias("shared"))
    )
    # Emotion pairs (zero overlaps included): the names of the emotions are one array, a
    # scalar subquery, and each emotion is paired with those after it.
    names = counts.select(F.collect_set("feeling")).scalar()
    a = sizes.select(F.col("feeling").alias("feeling_a"), F.col("size").alias("size_a")).withColumn("names", names)
    b = sizes.select(F.col("feeling").alias("feeling_b"), F.col("size").alias("size_b"))
    pairs = (
        a.select("feeling_a", "size_a", F.explode(F.filter("names", lambda x: x > F.col("feeling_a"))).alias("feeling_b"))
        .join(b, "feeling_b")
        .select("feeling_a", "size_a", "feeling_b", "size_b")
    )
    out = pairs.join(shared_pairs, ["feeling_a", "feeling_b"], "left").select(
        "feeling_a",
        "feeling_b",
        F.coalesce("shared", F.lit(0)).cast("bigint").alias("shared"),
        (F.col("size_a") + F.col("size_b") - F.coalesce("shared", F.lit(0))).cast("bigint").alias("union_size"),
    )
    return out.withColumn("jaccard", F.col("shared") / F.col("union_size"))
