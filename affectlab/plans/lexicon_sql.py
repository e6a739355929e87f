"""Reference SQL (DuckDB dialect) for the lexicon jobs, used by the tests as an oracle."""

from __future__ import annotations

from affectlab.plans.messages_sql import (
    CLEAN_CTE,
    CORPUS_CTE,
    DICT_CTE,
    EMOJI_CTE,
    WORDS_CTE,
    tok,
)

_MARKS = r"regexp_replace(regexp_replace({x}, '^\x{{FEFF}}', ''), '\r$', '')"
_STEM = r"regexp_replace({x}, '\.[^.]*$', '')"


def _resource(x: str) -> str:
    stem = _STEM.format(x=x)
    return (
        f"(CASE WHEN contains({stem}, 'POS') OR contains({stem}, 'NEG') THEN {stem} "
        f"ELSE regexp_replace({stem}, '_[^_]*$', '') END)"
    )


def _score_resource(x: str) -> str:
    stem = _STEM.format(x=x)
    return f"(CASE WHEN contains({stem}, 'tab') THEN regexp_replace({stem}, '_[^_]*$', '') ELSE {stem} END)"


SCAN_CTE = f"""
scan AS (
  SELECT string_split(path, '/')[-2] AS feeling, string_split(path, '/')[-1] AS file_name, line_no,
         {_MARKS.format(x='line')} AS line
  FROM word_list_lines
)"""

TOKENS_CTE = f"""
tok_rows AS (
  SELECT feeling, file_name, line_no, unnest({tok('line')}) AS lemma, generate_subscripts({tok('line')}, 1) AS i
  FROM scan
),
tokens AS (
  SELECT feeling, file_name, line_no, (i - 1)::INTEGER AS position, lemma,
         {_resource('file_name')} AS lexical_resource
  FROM tok_rows
),
single AS (SELECT * FROM tokens WHERE NOT contains(lemma, '_')),
counts AS (
  SELECT feeling, lemma, any_value(lexical_resource) AS lexical_resource, file_name, count(*)::BIGINT AS count
  FROM single GROUP BY feeling, file_name, lemma
),
ftot AS (SELECT feeling, sum(count)::BIGINT AS total FROM counts GROUP BY feeling),
ltot AS (SELECT feeling, lemma, sum(count)::BIGINT AS total_lemma FROM counts GROUP BY feeling, lemma),
share AS (
  SELECT l.feeling, l.lemma, l.total_lemma, f.total, l.total_lemma / f.total AS percentage
  FROM ltot l JOIN ftot f USING (feeling)
),
with_share AS (
  SELECT c.feeling, c.lemma, c.lexical_resource, c.file_name, c.count, s.percentage, s.total
  FROM counts c JOIN share s USING (feeling, lemma)
)"""

SCORES_CTE = rf"""
sl AS (
  SELECT path, string_split(path, '/')[-1] AS file_name, line_no, line AS raw_line,
         {_MARKS.format(x='line')} AS line
  FROM score_lines
),
sp AS (
  SELECT *, string_split(line, chr(9)) AS f FROM sl
),
sp2 AS (
  SELECT *, f[1] AS lemma,
         CASE WHEN len(f) >= 2 THEN regexp_replace(f[2], '^\s+|\s+$', '', 'g') END AS stxt
  FROM sp
),
scores AS (
  SELECT file_name, line_no, lemma, {_score_resource('file_name')} AS lexical_resource, stxt::DOUBLE AS score
  FROM sp2
  WHERE contains(line, chr(9)) AND regexp_full_match(stxt, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
)"""

LEXICON_CTE = """
lexicon AS (
  SELECT feeling, lemma, lexical_resource, 'count' AS kind, count::DOUBLE AS value, percentage, total
  FROM with_share
  UNION ALL
  SELECT w.feeling, w.lemma, s.lexical_resource, 'score', s.score, w.percentage, w.total
  FROM with_share w JOIN scores s ON w.lemma = s.lemma
)"""

LEXICON_DISTINCT_CTE = """
lexicon AS (
  SELECT feeling, lemma, lexical_resource, 'count' AS kind, count::DOUBLE AS value, percentage, total
  FROM with_share
  UNION ALL
  SELECT w.feeling, w.lemma, s.lexical_resource, 'score', s.score, w.percentage, w.total
  FROM (SELECT DISTINCT feeling, lemma, percentage, total FROM with_share) w JOIN scores s ON w.lemma = s.lemma
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


LEXICON_SCAN = _with(SCAN_CTE) + "SELECT feeling, file_name, line_no, line FROM scan"

SCORE_SCAN = _with(SCORES_CTE) + "SELECT file_name, line_no, lemma, lexical_resource, score FROM scores"

SCORE_LINE_REJECTS = _with(SCORES_CTE) + r"""
SELECT path, line_no, raw_line AS line,
       CASE WHEN NOT contains(line, chr(9)) THEN 'no_tab' ELSE 'bad_score' END AS reason
FROM sp2
WHERE NOT contains(line, chr(9))
   OR NOT regexp_full_match(stxt, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
"""

RESOURCE_NAMES = f"""
SELECT file_name, {_resource('file_name')} AS lexical_resource
FROM (SELECT DISTINCT string_split(path, '/')[-1] AS file_name FROM word_list_lines)
"""

SCORE_NAMES = f"""
SELECT file_name, {_score_resource('file_name')} AS lexical_resource
FROM (SELECT DISTINCT string_split(path, '/')[-1] AS file_name FROM score_lines)
"""

_LEX = _with(SCAN_CTE, TOKENS_CTE)

LEXICON_TOKENS = _LEX + "SELECT feeling, file_name, line_no, position, lemma, lexical_resource FROM tokens"

LEXICON_SINGLE_WORDS = _LEX + "SELECT feeling, file_name, line_no, position, lemma, lexical_resource FROM single"

LEXICON_COUNTS = _LEX + "SELECT * FROM counts"

FEELING_TOTALS = _LEX + "SELECT * FROM ftot"

LEMMA_TOTALS = _LEX + "SELECT * FROM ltot"

LEMMA_SHARE = _LEX + "SELECT * FROM share"

LEXICON_WITH_SHARE = _LEX + "SELECT * FROM with_share"

_FULL = _with(SCAN_CTE, TOKENS_CTE, SCORES_CTE, LEXICON_CTE)

LEXICON_SCORE_JOIN = _with(SCAN_CTE, TOKENS_CTE, SCORES_CTE) + """
SELECT w.feeling, w.lemma, s.lexical_resource, s.score, w.percentage
FROM with_share w JOIN scores s ON w.lemma = s.lemma
"""

LEXICON_CONSOLIDATION = _FULL + "SELECT * FROM lexicon"

LEXICON_DISTINCT_SCORES = _with(SCAN_CTE, TOKENS_CTE, SCORES_CTE, LEXICON_DISTINCT_CTE) + "SELECT * FROM lexicon"

SCORE_CONFLICTS = _with(SCORES_CTE) + """
SELECT lexical_resource, lemma, count(*)::BIGINT AS lines, count(DISTINCT score)::BIGINT AS distinct_scores,
       min(score) AS min_score, max(score) AS max_score
FROM scores GROUP BY lexical_resource, lemma HAVING count(*) >= 2
"""

LEXICON_OVERLAP = _LEX + """
, fl AS (SELECT DISTINCT feeling, lemma FROM counts),
sizes AS (SELECT feeling, count(*) AS size FROM fl GROUP BY feeling),
shared AS (
  SELECT a.feeling AS feeling_a, b.feeling AS feeling_b, count(*) AS shared
  FROM fl a JOIN fl b ON a.lemma = b.lemma AND a.feeling < b.feeling GROUP BY ALL
)
SELECT a.feeling AS feeling_a, b.feeling AS feeling_b, coalesce(s.shared, 0)::BIGINT AS shared,
       (a.size + b.size - coalesce(s.shared, 0))::BIGINT AS union_size,
       coalesce(s.shared, 0) / (a.size + b.size - coalesce(s.shared, 0)) AS jaccard
FROM sizes a JOIN sizes b ON a.feeling < b.feeling
LEFT JOIN shared s ON s.feeling_a = a.feeling AND s.feeling_b = b.feeling
"""

WORD_LIST_PROFILE = rf"""
WITH l AS (
  SELECT path, line_no, line, {_MARKS.format(x='line')} AS clean FROM word_list_lines
)
SELECT path, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE suffix(line, chr(13)))::BIGINT AS crlf_lines,
       bool_or(line_no = 0 AND prefix(line, chr(65279))) AS bom,
       count(*) FILTER (WHERE clean = '')::BIGINT AS blank_lines,
       count(*) FILTER (WHERE contains(clean, '_') OR contains(clean, ' '))::BIGINT AS multi_word_lines,
       count(DISTINCT clean)::BIGINT AS distinct_lines,
       (count(*) - count(DISTINCT clean))::BIGINT AS repeated_lines
FROM l GROUP BY path
"""

FEELING_TABLE = _FULL + "SELECT DISTINCT feeling, total FROM lexicon"

LEMMA_TABLE = _FULL + "SELECT DISTINCT lemma, percentage, feeling FROM lexicon"

RESOURCE_TABLE = _FULL + "SELECT DISTINCT lexical_resource, value, feeling, lemma FROM lexicon"

_MSG_LEX = _with(CORPUS_CTE, DICT_CTE, CLEAN_CTE, WORDS_CTE, SCAN_CTE, TOKENS_CTE)

LEXICON_MATCH_COUNTS = _MSG_LEX + """
, lemmas AS (SELECT DISTINCT feeling, lemma FROM counts),
totals AS (SELECT feeling, count(*) AS total_tokens FROM word_rows GROUP BY feeling),
matched AS (
  SELECT w.feeling, l.feeling AS lexicon_feeling, count(*) AS matched_tokens
  FROM word_rows w JOIN lemmas l ON w.word = l.lemma GROUP BY ALL
),
lf AS (SELECT DISTINCT feeling AS lexicon_feeling FROM counts),
mf AS (SELECT DISTINCT feeling FROM corpus)
SELECT mf.feeling AS message_feeling, lf.lexicon_feeling,
       coalesce(m.matched_tokens, 0)::BIGINT AS matched_tokens,
       coalesce(t.total_tokens, 0)::BIGINT AS total_tokens,
       CASE WHEN coalesce(t.total_tokens, 0) > 0 THEN coalesce(m.matched_tokens, 0) / t.total_tokens END AS share
FROM mf CROSS JOIN lf
LEFT JOIN totals t ON t.feeling = mf.feeling
LEFT JOIN matched m ON m.feeling = mf.feeling AND m.lexicon_feeling = lf.lexicon_feeling
"""

_MSG_SCORE = _with(CORPUS_CTE, DICT_CTE, CLEAN_CTE, WORDS_CTE, SCORES_CTE)

MESSAGE_AFFECT_SCORES = _MSG_SCORE + """
, ws AS (SELECT lexical_resource, lemma AS word, avg(score) AS word_score FROM scores GROUP BY ALL)
SELECT w.msg_id, w.feeling, s.lexical_resource, count(*)::BIGINT AS matched, avg(s.word_score) AS mean_score
FROM word_rows w JOIN ws s ON w.word = s.word GROUP BY ALL
"""

FEELING_AFFECT_PROFILE = _MSG_SCORE + """
, ws AS (SELECT lexical_resource, lemma AS word, avg(score) AS word_score FROM scores GROUP BY ALL)
SELECT w.feeling, s.lexical_resource, count(DISTINCT w.msg_id)::BIGINT AS messages,
       count(*)::BIGINT AS matched, avg(s.word_score) AS mean_score
FROM word_rows w JOIN ws s ON w.word = s.word GROUP BY ALL
"""

LEXICON_GAPS = _MSG_LEX + """
, freq AS (SELECT feeling, word, count(*)::BIGINT AS count FROM word_rows GROUP BY ALL)
SELECT feeling, word, count FROM freq
WHERE count >= 20 AND NOT contains(word, '#') AND word NOT IN (SELECT lemma FROM counts)
"""

NEST_RESOURCES = _FULL + """
SELECT feeling AS FEELING, lemma AS LEMMA, percentage AS PERCENTAGE,
       list_sort(list({'LEXICAL_RESOURCE': lexical_resource, 'count': value})) AS lexicalRes
FROM lexicon GROUP BY feeling, lemma, percentage
"""

NEST_LEMMAS = f"""
SELECT FEELING, list_sort(list({{'LEMMA': LEMMA, 'PERCENTAGE': PERCENTAGE, 'lexicalRes': lexicalRes}})) AS lemmas
FROM ({NEST_RESOURCES}) GROUP BY FEELING
"""

MESSAGE_AFFECT_TREND = _MSG_SCORE.replace(
    "SELECT c.msg_id, c.feeling, c.text, c.posted_at,", "SELECT c.msg_id, c.feeling, c.text, c.posted_at,"
) + """
, ws AS (SELECT lexical_resource, lemma AS word, avg(score) AS word_score FROM scores GROUP BY ALL),
dated AS (SELECT w.msg_id, w.feeling, c.posted_at, w.word FROM word_rows w JOIN cleaned c USING (msg_id)
          WHERE c.posted_at IS NOT NULL)
SELECT CAST(date_trunc('day', timezone('UTC', d.posted_at)) AS DATE) AS day, d.feeling, s.lexical_resource,
       count(DISTINCT d.msg_id)::BIGINT AS messages, count(*)::BIGINT AS matched, avg(s.word_score) AS mean_score
FROM dated d JOIN ws s ON d.word = s.word GROUP BY ALL
"""


LEXICON_DOCUMENT_VALUES = _FULL + """
SELECT feeling AS FEELING, lemma AS LEMMA, percentage AS PERCENTAGE, lexical_resource AS LEXICAL_RESOURCE, value AS count FROM lexicon
"""

MESSAGE_POLARITY = _with(CORPUS_CTE, DICT_CTE, EMOJI_CTE, SCAN_CTE, TOKENS_CTE) + """
, split AS (SELECT msg_id, list_filter(string_split(text, ' '), lambda x: x <> '') AS t FROM corpus WHERE text IS NOT NULL),
tok_seq AS (SELECT msg_id, unnest(t) AS tok, generate_subscripts(t, 1) AS i FROM split),
seen AS (
  SELECT msg_id, tok, translate(tok, d.punct, '') AS word,
         translate(lag(tok) OVER (PARTITION BY msg_id ORDER BY i), d.punct, '') AS before
  FROM tok_seq, d
),
good AS (SELECT symbol FROM emoji WHERE category = 'EmojiPos' UNION SELECT entry FROM dict WHERE kind = 'emoticon_pos'),
bad AS (SELECT symbol FROM emoji WHERE category = 'EmojiNeg' UNION SELECT entry FROM dict WHERE kind = 'emoticon_neg'),
sides AS (
  SELECT msg_id, tok IN (FROM good) AS gs, tok IN (FROM bad) AS bs,
         word <> '' AND word IN (SELECT lemma FROM counts WHERE feeling = 'Positive') AS gw,
         word <> '' AND word IN (SELECT lemma FROM counts WHERE feeling = 'Negative') AS bw,
         coalesce(before IN (SELECT entry FROM dict WHERE kind = 'negation'), false) AS negated
  FROM seen
),
sums AS (
  SELECT msg_id,
         count(*) FILTER (gs OR (NOT gs AND NOT bs AND CASE WHEN negated THEN bw ELSE gw END)) AS positive,
         count(*) FILTER (bs OR (NOT gs AND NOT bs AND CASE WHEN negated THEN gw ELSE bw END)) AS negative
  FROM sides GROUP BY msg_id
),
every AS (
  SELECT c.msg_id, c.feeling, coalesce(positive, 0)::BIGINT AS positive, coalesce(negative, 0)::BIGINT AS negative
  FROM corpus c LEFT JOIN sums USING (msg_id) WHERE c.text IS NOT NULL
)
SELECT *, CASE WHEN positive > negative THEN 'positive' WHEN positive < negative THEN 'negative' ELSE 'neutral' END AS polarity
FROM every
"""

_ALL_MESSAGES_CTE = """
corpus AS (
  SELECT msg_id, string_split(string_split(path, '/')[-1], '_')[3] AS feeling, text, posted_at
  FROM message_lines QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY ingested_at) = 1
)"""

MESSAGE_LEXICON_EMOTION = _with(_ALL_MESSAGES_CTE, DICT_CTE, CLEAN_CTE, WORDS_CTE, SCAN_CTE, TOKENS_CTE) + """
, votes AS (
  SELECT w.msg_id, s.feeling AS emotion, sum(s.percentage) AS score, count(*)::BIGINT AS matched
  FROM word_rows w JOIN share s ON w.word = s.lemma GROUP BY w.msg_id, s.feeling
),
tops AS (SELECT msg_id, max(score) AS top FROM votes GROUP BY msg_id),
best AS (
  SELECT * FROM votes JOIN tops USING (msg_id) WHERE top - score < 1e-9 * top
  QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY emotion) = 1
)
SELECT c.msg_id, c.feeling, b.emotion AS lexicon_feeling, coalesce(b.matched, 0)::BIGINT AS matched, b.score
FROM corpus c LEFT JOIN best b USING (msg_id)
"""
