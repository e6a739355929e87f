"""Counting tokens that match symbol lists (emoji and emoticons).

Two match rules are offered:

* ``substring`` - a token counts in a list when some entry of the list *contains* the
  token. This is the historical rule of the analysis; it makes single letters such as ``D``
  or ``o`` count as emoticons and the empty token count in every non-empty list.
* ``exact`` - a token counts only when it equals an entry. This is the rule to use
  for analysis.

"Some entry contains t" is the same as "t is one of the substrings of some entry",
so both rules reduce to a hash-set membership test (``InSet``) once the list has been
expanded; see ``affectlab.sources.dictionaries.match_sets``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCH_RULES = ("substring", "exact")


def all_substrings(entries: Iterable[str]) -> set[str]:
    """Every substring (by code point) of every entry, the empty string included."""
    out: set[str] = set()
    for e in entries:
        out.add("")
        n = len(e)
        for i in range(n):
            for j in range(i + 1, n + 1):
                out.add(e[i:j])
    return out


def count_in_set(tokens: Column, members: Iterable[str]) -> Column:
    """Number of tokens that belong to ``members``; null tokens give null."""
    vocab = sorted(set(members))
    if not vocab:
        return F.when(tokens.isNull(), F.lit(None).cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    return F.when(tokens.isNull(), F.lit(None).cast("bigint")).otherwise(
        F.size(F.filter(tokens, lambda tok: tok.isin(vocab))).cast("bigint")
    )
