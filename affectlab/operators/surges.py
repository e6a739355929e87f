"""Hours in which an emotion is much more, or less, common than in the week before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affectlab.runtime import materialize

MICROS_PER_HOUR = 3_600_000_000


def emotion_surges(corpus: DataFrame, hours: int = 168) -> DataFrame:
    """(hour, feeling, messages, expected, surge) for every UTC hour in which a feeling has messages.

    ``expected`` is the mean of the feeling's counts in the ``hours`` hours before, those without messages
    counting as 0; ``surge`` is the difference from it in population standard deviations, null if these
    are 0. The first ``hours`` hours of the corpus have no full past and are left out, as are messages
    without a posting time.

    Time is cut into blocks as long as the past. An hour's past lies in its own block and the one before,
    so every count goes to two blocks, and a task sees two blocks of one feeling.
    """
    hour = F.floor(F.unix_micros("posted_at") / F.lit(MICROS_PER_HOUR)).cast("long")
    dated = corpus.where(F.col("posted_at").isNotNull()).select(hour.alias("h"), "feeling")
    counts = materialize(dated.groupBy("h", "feeling").agg(F.count("*").alias("messages")))
    block = F.floor(F.col("h") / F.lit(hours))
    dealt = counts.withColumn("own", block).withColumn("block", F.explode(F.array(block, block + 1)))
    past = Window.partitionBy("feeling", "block").orderBy("h").rangeBetween(-hours, -1)
    summed = dealt.select(
        "*",
        F.coalesce(F.sum("messages").over(past), F.lit(0)).alias("total"),
        F.coalesce(F.sum(F.col("messages") * F.col("messages")).over(past), F.lit(0)).alias("squares"),
    ).where(F.col("own") == F.col("block"))
    first = counts.select(F.min("h")).scalar()
    expected = F.col("total") / F.lit(hours)
    variation = F.lit(hours) * F.col("squares") - F.col("total") * F.col("total")  # exact, in whole numbers
    return summed.where(F.col("h") >= first + hours).select(
        F.timestamp_micros(F.col("h") * MICROS_PER_HOUR).alias("hour"),
        "feeling",
        "messages",
        expected.alias("expected"),
        F.when(variation > 0, (F.col("messages") - expected) / (F.sqrt(variation.cast("double")) / F.lit(hours))).alias("surge"),
    )
