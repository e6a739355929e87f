"""Column functions for message text: tokenising and the cleaning steps.

All of them are built from Spark expressions (string functions and higher-order
array functions), so they run inside the JVM and never call back into Python.
Dictionary values are embedded as literals (see ``affectlab.sources.dictionaries``).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that upstream collection put in place of mentions and links.
PLACEHOLDERS = ("USERNAME", "URL")


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text: Column | str) -> Column:
    """Split on the single space character, the way the JVM's ``String.split(" ")`` does.

    Leading and inner empty tokens stay, trailing empty tokens go, a string made only of
    spaces gives no token and ``''`` gives one empty token. Tabs and newlines do not
    split. Null stays null.
    """
    t = _col(text)
    stripped = F.rtrim(t)
    return (
        F.when(t.isNull(), F.lit(None).cast("array<string>"))
        .when((t != F.lit("")) & (stripped == F.lit("")), _empty_strings())
        .otherwise(F.split(stripped, " ", -1))
    )


def strip_chars(text: Column | str, chars: Iterable[str]) -> Column:
    """Delete every listed character or string, putting nothing in its place."""
    t = _col(text)
    entries = [c for c in dict.fromkeys(chars) if c]
    if not entries:
        return t
    singles = [c for c in entries if len(c) == 1]
    multi = [c for c in entries if len(c) > 1]
    if multi:
        # Longer entries first so that an entry is never cut by one of its parts.
        import re

        pattern = "|".join(re.escape(c) for c in sorted(multi, key=len, reverse=True))
        t = F.regexp_replace(t, pattern, "")
    if singles:
        t = F.translate(t, "".join(singles), "")
    return t


def drop_placeholders(tokens: Column | str, placeholders: Iterable[str] = PLACEHOLDERS) -> Column:
    """Remove tokens that contain a placeholder anywhere (case-sensitive)."""
    marks = tuple(placeholders)

    def keep(tok: Column) -> Column:
        cond = F.lit(True)
        for m in marks:
            cond = cond & ~tok.contains(m)
        return cond

    return F.filter(_col(tokens), keep)


def drop_words(tokens: Column | str, words: Iterable[str]) -> Column:
    """Remove tokens exactly equal to one of ``words`` (verbatim, case-sensitive)."""
    vocab = list(dict.fromkeys(words))
    if not vocab:
        return _col(tokens)
    return F.filter(_col(tokens), lambda tok: ~tok.isin(vocab))


def slang_map(slang: Mapping[str, str]) -> Column:
    """A literal ``map<string,string>`` column of slang keys to expansions."""
    if not slang:
        return F.create_map().cast("map<string,string>")
    keys = list(slang.keys())
    return F.map_from_arrays(
        F.array(*[F.lit(k) for k in keys]), F.array(*[F.lit(slang[k]) for k in keys])
    )


def expand_slang(tokens: Column | str, slang: Mapping[str, str]) -> Column:
    """Replace whole tokens that are slang keys by their expansion, in a single pass."""
    if not slang:
        return _col(tokens)
    lookup = slang_map(slang)
    return F.transform(_col(tokens), lambda tok: F.coalesce(F.try_element_at(lookup, tok), tok))


def squeeze_spaces(text: Column | str) -> Column:
    """Trim characters U+0000..U+0020 from both ends, then collapse runs of spaces to one."""
    t = F.regexp_replace(_col(text), r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")
    return F.regexp_replace(t, " {2,}", " ")


def join_tokens(tokens: Column | str) -> Column:
    return F.array_join(_col(tokens), " ")


def clean_text(
    text: Column | str,
    punctuation: Iterable[str],
    stop_words: Iterable[str],
    slang: Mapping[str, str],
    placeholders: Iterable[str] = PLACEHOLDERS,
) -> Column:
    """The cleaning chain, strictly in this order.

    delete punctuation -> split on spaces -> drop placeholder tokens -> drop stop words
    -> expand slang -> join with spaces -> trim and squeeze. The order matters: a slang
    key that is also a stop word is dropped before expansion, a key ending in
    punctuation can no longer match, and expansions may bring back stop words and
    punctuation.
    """
    tokens = tokenize(strip_chars(text, punctuation))
    tokens = drop_placeholders(tokens, placeholders)
    tokens = drop_words(tokens, stop_words)
    tokens = expand_slang(tokens, slang)
    return squeeze_spaces(join_tokens(tokens))


def words_of(clean: Column | str) -> Column:
    """Non-empty tokens of a cleaned text (split on single spaces)."""
    return F.filter(tokenize(clean), lambda tok: tok != F.lit(""))
