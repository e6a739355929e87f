"""Reference SQL (DuckDB dialect) for the message jobs, used by the tests as an oracle.

Each constant is a complete query over views named after the input tables
(``message_lines``, ``text_dictionaries``, ``emoji_list_lines``, ...). The queries
restate the job semantics independently of the Spark code: a window for first
deliveries, list lambdas for token filters, ``unnest`` for hashtags.
"""

from __future__ import annotations


def tok(expr: str) -> str:
    """SQL for splitting on single spaces like the JVM's ``String.split(" ")``."""
    return (
        f"(CASE WHEN ({expr}) IS NULL THEN NULL "
        f"WHEN ({expr}) <> '' AND rtrim(({expr}), ' ') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim(({expr}), ' '), ' ') END)"
    )


SQUEEZE = r"regexp_replace(regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' {{2,}}', ' ', 'g')"

CORPUS_CTE = r"""
named AS (
  SELECT *, string_split(path, '/')[-1] AS file_name FROM message_lines
),
corpus AS (
  SELECT msg_id, path, line_no, string_split(file_name, '_')[3] AS feeling, text, posted_at, ingested_at
  FROM named
  WHERE len(string_split(file_name, '_')) >= 3
  QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY ingested_at) = 1
)"""

DICT_CTE = r"""
dict AS (
  SELECT kind, entry, min(entry_id) AS entry_id, max_by(replacement, entry_id) AS replacement
  FROM text_dictionaries GROUP BY kind, entry
),
d AS (
  SELECT
    (SELECT coalesce(string_agg(entry, '' ORDER BY entry_id), '') FROM dict WHERE kind = 'punctuation') AS punct,
    (SELECT coalesce(list(entry), []::VARCHAR[]) FROM dict WHERE kind = 'stop_word') AS stops,
    (SELECT map_from_entries(list((entry, replacement))) FROM dict WHERE kind = 'slang') AS slang,
    (SELECT coalesce(list(entry), []::VARCHAR[]) FROM dict WHERE kind = 'emoticon_pos') AS emo_pos,
    (SELECT coalesce(list(entry), []::VARCHAR[]) FROM dict WHERE kind = 'emoticon_neg') AS emo_neg
)"""

_CLEAN_EXPR = SQUEEZE.format(
    x="array_to_string(list_transform(list_filter("
    + tok("translate(c.text, d.punct, '')")
    + ", lambda x: NOT contains(x, 'USERNAME') AND NOT contains(x, 'URL') AND NOT list_contains(d.stops, x)),"
    " lambda x: coalesce(d.slang[x], x)), ' ')"
)

CLEAN_CTE = f"""
cleaned AS (
  SELECT c.msg_id, c.feeling, c.text, c.posted_at,
         CASE WHEN c.text IS NULL THEN NULL ELSE {_CLEAN_EXPR} END AS clean
  FROM corpus c, d
)"""

TAGS_CTE = f"""
tagged AS (
  SELECT msg_id, feeling, posted_at, unnest({tok('clean')}) AS tok,
         generate_subscripts({tok('clean')}, 1) AS i
  FROM cleaned
),
tags AS (
  SELECT msg_id, feeling, posted_at, (i - 1)::INTEGER AS position, tok AS hashtag
  FROM tagged WHERE contains(tok, '#')
)"""

WORDS_CTE = f"""
wl AS (
  SELECT msg_id, feeling, list_filter({tok('clean')}, lambda x: x <> '') AS words FROM cleaned
),
word_rows AS (
  SELECT msg_id, feeling, unnest(words) AS word FROM wl
)"""

EMOJI_CTE = r"""
emoji_named AS (
  SELECT regexp_extract(line, '^\s*([A-Za-z_][A-Za-z0-9_]*)\s*=\s*\[', 1) AS category, line_no, line
  FROM emoji_list_lines
),
emoji_latest AS (
  SELECT category, arg_max(line, line_no) AS line FROM emoji_named
  WHERE category IN ('EmojiPos', 'EmojiNeg', 'OthersEmoji', 'AdditionalEmoji') GROUP BY category
),
emoji_items AS (
  SELECT category, unnest(regexp_extract_all(line, 'u''\\U\+?([0-9A-Fa-f]+)''', 1)) AS h,
         generate_subscripts(regexp_extract_all(line, 'u''\\U\+?([0-9A-Fa-f]+)''', 1), 1) AS i
  FROM emoji_latest
),
emoji AS (
  SELECT category, (i - 1)::INTEGER AS position, ('0x' || h)::INTEGER AS code_point,
         chr(('0x' || h)::INTEGER) AS symbol
  FROM emoji_items
),
sym AS (
  SELECT
    (SELECT coalesce(list(symbol), []::VARCHAR[]) FROM emoji WHERE category = 'EmojiPos') AS pos,
    (SELECT coalesce(list(symbol), []::VARCHAR[]) FROM emoji WHERE category = 'EmojiNeg') AS neg,
    (SELECT coalesce(list(symbol), []::VARCHAR[]) FROM emoji WHERE category = 'OthersEmoji') AS others,
    (SELECT coalesce(list(symbol), []::VARCHAR[]) FROM emoji WHERE category = 'AdditionalEmoji') AS additional
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


def _substring_count(tokens: str, lst: str) -> str:
    return f"len(list_filter({tokens}, lambda t: len(list_filter({lst}, lambda e: contains(e, t))) > 0))::BIGINT"


def _exact_count(tokens: str, lst: str) -> str:
    return f"len(list_filter({tokens}, lambda t: t <> '' AND list_contains({lst}, t)))::BIGINT"


def _profile(rule) -> str:
    toks = tok("c.text")
    cols = [
        ("pos", "s.pos"),
        ("neg", "s.neg"),
        ("others", "s.others"),
        ("additional", "s.additional"),
        ("emoticon_pos", "d.emo_pos"),
        ("emoticon_neg", "d.emo_neg"),
    ]
    exprs = ",\n  ".join(f"CASE WHEN c.text IS NULL THEN NULL ELSE {rule(toks, lst)} END AS {name}" for name, lst in cols)
    return _with(CORPUS_CTE, DICT_CTE, EMOJI_CTE) + f"SELECT c.msg_id, c.feeling,\n  {exprs}\nFROM corpus c, d, sym s"


CORPUS_SCAN_LINES = _with(CORPUS_CTE) + "SELECT * FROM corpus"

MESSAGE_REJECTS = r"""
SELECT msg_id, path, line_no, ingested_at, 'no_label' AS reason
FROM message_lines
WHERE len(string_split(string_split(path, '/')[-1], '_')) < 3
"""

TOKENIZE = _with(CORPUS_CTE) + f"SELECT msg_id, {tok('text')} AS tokens FROM corpus"

STRIP_PUNCTUATION = _with(CORPUS_CTE, DICT_CTE) + "SELECT c.msg_id, translate(c.text, d.punct, '') AS text FROM corpus c, d"

DROP_PLACEHOLDERS = _with(CORPUS_CTE) + (
    f"SELECT msg_id, list_filter({tok('text')}, lambda x: NOT contains(x, 'USERNAME') AND NOT contains(x, 'URL')) AS tokens "
    "FROM corpus"
)

DROP_STOP_WORDS = _with(CORPUS_CTE, DICT_CTE) + (
    f"SELECT c.msg_id, list_filter({tok('c.text')}, lambda x: NOT list_contains(d.stops, x)) AS tokens FROM corpus c, d"
)

EXPAND_SLANG = _with(CORPUS_CTE, DICT_CTE) + (
    f"SELECT c.msg_id, list_transform({tok('c.text')}, lambda x: coalesce(d.slang[x], x)) AS tokens FROM corpus c, d"
)

SQUEEZE_SPACES = _with(CORPUS_CTE) + f"SELECT msg_id, {SQUEEZE.format(x='text')} AS text FROM corpus"

CLEAN_TEXT = _with(CORPUS_CTE, DICT_CTE, CLEAN_CTE) + "SELECT msg_id, feeling, clean FROM cleaned"

EXTRACT_HASHTAGS = _with(CORPUS_CTE, DICT_CTE, CLEAN_CTE, TAGS_CTE) + "SELECT msg_id, feeling, position, hashtag FROM tags"

HASHTAG_COUNTS = _with(CORPUS_CTE, DICT_CTE, CLEAN_CTE, TAGS_CTE) + (
    "SELECT feeling, hashtag, count(*)::BIGINT AS count FROM tags GROUP BY feeling, hashtag"
)

_COUNTS_CTE = "counts AS (SELECT feeling, hashtag, count(*)::BIGINT AS count FROM tags GROUP BY feeling, hashtag)"

HASHTAG_TOP_K = _with(CORPUS_CTE, DICT_CTE, CLEAN_CTE, TAGS_CTE, _COUNTS_CTE) + """
SELECT feeling, rank, hashtag, count FROM (
  SELECT feeling, hashtag, count,
         (row_number() OVER (PARTITION BY feeling ORDER BY count DESC, hashtag ASC))::INTEGER AS rank
  FROM counts
) WHERE rank <= 10
"""

HASHTAG_FEELING_SHARE = _with(CORPUS_CTE, DICT_CTE, CLEAN_CTE, TAGS_CTE, _COUNTS_CTE) + """
SELECT hashtag, feeling, count, (sum(count) OVER (PARTITION BY hashtag))::BIGINT AS hashtag_total,
       count / sum(count) OVER (PARTITION BY hashtag) AS share
FROM counts
"""

_DAY = "CAST(date_trunc('day', timezone('UTC', posted_at)) AS DATE)"

DAILY_HASHTAG_COUNTS = _with(CORPUS_CTE, DICT_CTE, CLEAN_CTE, TAGS_CTE) + f"""
SELECT {_DAY} AS day, feeling, hashtag, count(*)::BIGINT AS count
FROM tags WHERE posted_at IS NOT NULL GROUP BY ALL
"""

FEELING_DAILY_VOLUME = _with(CORPUS_CTE, DICT_CTE, CLEAN_CTE) + f"""
SELECT {_DAY} AS day, feeling, count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE coalesce(len(list_filter({tok('clean')}, lambda x: contains(x, '#'))), 0) > 0)::BIGINT
         AS with_hashtag
FROM cleaned WHERE posted_at IS NOT NULL GROUP BY ALL
"""

HASHTAG_COOCCURRENCE = _with(CORPUS_CTE, DICT_CTE, CLEAN_CTE, TAGS_CTE) + """
, per_msg AS (SELECT DISTINCT msg_id, feeling, hashtag FROM tags)
SELECT a.feeling, a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*)::BIGINT AS messages
FROM per_msg a JOIN per_msg b ON a.msg_id = b.msg_id AND a.hashtag < b.hashtag
GROUP BY ALL HAVING count(*) >= 2
"""

MESSAGE_WORD_FREQUENCIES = _with(CORPUS_CTE, DICT_CTE, CLEAN_CTE, WORDS_CTE) + (
    "SELECT feeling, word, count(*)::BIGINT AS count FROM word_rows GROUP BY ALL"
)

MESSAGE_LENGTH_STATS = _with(CORPUS_CTE, DICT_CTE, CLEAN_CTE, WORDS_CTE) + """
SELECT c.feeling, count(*)::BIGINT AS messages,
       sum(length(c.text))::BIGINT AS raw_chars,
       avg(len(w.words)) AS mean_tokens, max(len(w.words))::BIGINT AS max_tokens
FROM cleaned c JOIN wl w USING (msg_id) GROUP BY c.feeling
"""

MESSAGE_DUPLICATES = """
SELECT msg_id, count(*)::BIGINT AS copies, count(DISTINCT ingested_at)::BIGINT AS distinct_arrivals,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM message_lines GROUP BY msg_id HAVING count(*) > 1
"""

TEXT_DUPLICATES = _with(CORPUS_CTE, DICT_CTE, CLEAN_CTE) + """
SELECT clean, count(DISTINCT msg_id)::BIGINT AS messages, count(DISTINCT feeling)::BIGINT AS feelings
FROM cleaned WHERE clean IS NOT NULL AND clean <> '' GROUP BY clean HAVING count(DISTINCT msg_id) >= 2
"""

EMOJI_DICTIONARY = _with(EMOJI_CTE.split(",\nsym AS")[0]) + "SELECT category, position, code_point, symbol FROM emoji"

SYMBOL_PROFILE = _profile(_substring_count)

SYMBOL_PROFILE_EXACT = _profile(_exact_count)

EMOJI_COUNTS = f"SELECT msg_id, pos, neg, others, additional FROM ({SYMBOL_PROFILE})"

EMOTICON_COUNTS = f"SELECT msg_id, emoticon_pos, emoticon_neg FROM ({SYMBOL_PROFILE})"

FEELING_SYMBOL_TOTALS = f"""
SELECT feeling, count(*)::BIGINT AS messages,
  sum(pos)::BIGINT AS pos, sum(neg)::BIGINT AS neg,
  sum(others)::BIGINT AS others, sum(additional)::BIGINT AS additional,
  sum(emoticon_pos)::BIGINT AS emoticon_pos, sum(emoticon_neg)::BIGINT AS emoticon_neg
FROM ({SYMBOL_PROFILE_EXACT}) GROUP BY feeling
"""

DICTIONARY_CHECKS = r"""
WITH per_entry AS (SELECT kind, entry, count(*)::BIGINT AS n FROM text_dictionaries GROUP BY kind, entry)
SELECT kind, entry, 'duplicate' AS problem, n AS occurrences FROM per_entry WHERE n > 1
UNION ALL
SELECT kind, entry, 'padded', n FROM per_entry WHERE entry <> regexp_replace(entry, '^\s+|\s+$', '', 'g')
UNION ALL
SELECT kind, entry, 'inner_space', n FROM per_entry WHERE contains(regexp_replace(entry, '^\s+|\s+$', '', 'g'), ' ')
"""

CORPUS_SCAN_FILES = r"""
WITH named AS (SELECT *, string_split(path, '/')[-1] AS file_name FROM message_lines
               WHERE len(string_split(string_split(path, '/')[-1], '_')) >= 3),
per_line AS (SELECT path, any_value(file_name) AS file_name, line_no,
                    arg_min(coalesce(text, ''), ingested_at) AS text
             FROM named GROUP BY path, line_no)
SELECT path, string_split(any_value(file_name), '_')[3] AS feeling, count(*)::BIGINT AS lines,
       string_agg(text, chr(10) ORDER BY line_no) AS text
FROM per_line GROUP BY path
"""

LENGTH_FOR_QUANTILES = _with(CORPUS_CTE, DICT_CTE, CLEAN_CTE, WORDS_CTE) + """
SELECT c.feeling, len(w.words)::BIGINT AS n FROM cleaned c JOIN wl w USING (msg_id) WHERE c.text IS NOT NULL
"""

HASHTAG_WEEKLY_SHARE = _with(CORPUS_CTE, DICT_CTE, CLEAN_CTE, TAGS_CTE) + f"""
, c AS (
  SELECT CAST(date_trunc('week', {_DAY}) AS DATE) AS week, hashtag, feeling, count(*)::BIGINT AS count
  FROM tags WHERE posted_at IS NOT NULL GROUP BY ALL
)
SELECT week, hashtag, feeling, count, (sum(count) OVER (PARTITION BY week, hashtag))::BIGINT AS week_total,
       count / sum(count) OVER (PARTITION BY week, hashtag) AS share
FROM c
"""


EMOJI_FREQUENCIES = _with(CORPUS_CTE, EMOJI_CTE) + """
, uses AS (
  SELECT msg_id, feeling, symbol, length(text) - length(replace(text, symbol, '')) AS n
  FROM corpus, (SELECT DISTINCT symbol FROM emoji)
)
SELECT feeling, symbol, sum(n)::BIGINT AS count, count(*)::BIGINT AS messages FROM uses WHERE n > 0 GROUP BY feeling, symbol
"""

EMOTION_SURGES = _with(CORPUS_CTE) + """
, hourly AS (
  SELECT date_trunc('hour', posted_at) AS hour, feeling, count(*)::BIGINT AS messages
  FROM corpus WHERE posted_at IS NOT NULL GROUP BY ALL
),
past AS (
  SELECT a.hour, a.feeling, a.messages, coalesce(sum(b.messages), 0) / 168 AS expected,
         coalesce(sum(b.messages * b.messages), 0) / 168 AS squares
  FROM hourly a LEFT JOIN hourly b
    ON a.feeling = b.feeling AND b.hour < a.hour AND b.hour >= a.hour - INTERVAL 168 HOUR
  WHERE a.hour >= (SELECT min(hour) FROM hourly) + INTERVAL 168 HOUR
  GROUP BY a.hour, a.feeling, a.messages
)
SELECT hour, feeling, messages, expected,
       CASE WHEN squares - expected * expected > 1e-12 THEN (messages - expected) / sqrt(squares - expected * expected) END AS surge
FROM past
"""

EMOTION_KEYWORDS = _with(CORPUS_CTE, DICT_CTE, CLEAN_CTE, WORDS_CTE) + """
, f AS (SELECT feeling, word, count(*)::BIGINT AS a FROM word_rows GROUP BY feeling, word),
g AS (
  SELECT feeling, word, a, sum(a) OVER (PARTITION BY word) - a AS b, sum(a) OVER (PARTITION BY feeling) AS c,
         sum(a) OVER () AS n
  FROM f
),
k AS (SELECT *, c * (a + b) / n AS e1, (n - c) * (a + b) / n AS e2 FROM g),
r AS (
  SELECT feeling, word, a AS count, b::BIGINT AS other_count,
         2 * (a * ln(a / e1) + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / e2) END) AS keyness
  FROM k WHERE a > e1
)
SELECT * FROM r WHERE keyness >= 10.83
"""
