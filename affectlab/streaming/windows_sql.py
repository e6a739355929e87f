"""Reference SQL (DuckDB dialect) for the posting-time window jobs: what the streams
must hold once every row has arrived."""

from __future__ import annotations

from affectlab.plans.messages_sql import CLEAN_CTE, CORPUS_CTE, DICT_CTE, TAGS_CTE

_ON_TIME = "posted_at IS NOT NULL AND epoch_us(ingested_at) - epoch_us(posted_at) <= 86400000000"

ON_TIME_CTE = f"""
on_time AS (SELECT * FROM corpus WHERE {_ON_TIME})"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_TAGGED = _with(
    CORPUS_CTE,
    ON_TIME_CTE,
    DICT_CTE,
    CLEAN_CTE.replace("FROM corpus c, d", "FROM on_time c, d"),
    TAGS_CTE,
)

HOURLY_HASHTAGS = _TAGGED + """
SELECT time_bucket(INTERVAL 1 HOUR, posted_at) AS window_start, feeling, hashtag, count(*)::BIGINT AS count
FROM tags GROUP BY ALL
"""

TRENDING_HASHTAGS = _TAGGED + """
, totals AS (
  SELECT time_bucket(INTERVAL 1 HOUR, posted_at) AS window_start, hashtag, count(*)::BIGINT AS count
  FROM tags GROUP BY ALL
)
SELECT window_start, rank, hashtag, count FROM (
  SELECT *, (row_number() OVER (PARTITION BY window_start ORDER BY count DESC, hashtag))::INTEGER AS rank FROM totals
) WHERE rank <= 3
"""

SLIDING_VOLUME = _with(CORPUS_CTE, ON_TIME_CTE) + """
, starts AS (
  SELECT feeling, time_bucket(INTERVAL 15 MINUTE, posted_at) - INTERVAL (15 * k) MINUTE AS window_start
  FROM on_time, range(0, 4) r(k)
)
SELECT window_start, feeling, count(*)::BIGINT AS messages FROM starts GROUP BY ALL
"""
