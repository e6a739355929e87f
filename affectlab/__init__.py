"""Spark-native analytics for emotion-labelled short messages and emotion lexicons.

The package is organised by role:

* ``functions`` - pure ``Column -> Column`` building blocks (tokenising, cleaning,
  file-name labels, symbol matching, score parsing).
* ``sources`` - readers that turn raw line tables into labelled DataFrames.
* ``operators`` - ``DataFrame -> DataFrame`` transformations (hashtags, symbol
  profiles, lexicon consolidation, nesting, graphs, similarity, models).
* ``sinks`` - writers (versioned tables, CSV, JSON documents, JDBC).
* ``plans`` - end-to-end jobs taking ``(spark, root)`` where ``root`` is a folder
  holding the input tables as ``<name>.parquet``.
* ``streaming`` - Structured Streaming versions of the message jobs.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
