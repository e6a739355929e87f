"""Cleaning dictionaries and symbol lists, loaded once per job.

The dictionaries are hand-kept reference lists of fixed size (punctuation, stop words, slang,
emoticons, emoji); they do not grow with the messages. They are resolved in Spark (repeated slang
keys keep the entry with the highest ``entry_id``; a repeated emoji list keeps its last line) and
embedded in expressions as literal sets, so that each lookup is a hash-set test inside the executors.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affectlab.functions.symbols import all_substrings
from affectlab.sources.emoji import EMOJI_CATEGORIES, emoji_dictionary

# Output columns of a symbol profile, in order.
SYMBOL_COLUMNS = ("pos", "neg", "others", "additional", "emoticon_pos", "emoticon_neg")


@dataclass(frozen=True)
class TextDictionaries:
    """Cleaning lists, verbatim (a trailing tab is part of an entry)."""

    punctuation: tuple[str, ...] = ()
    stop_words: tuple[str, ...] = ()
    slang: Mapping[str, str] = field(default_factory=lambda: MappingProxyType({}))
    emoticon_pos: tuple[str, ...] = ()
    emoticon_neg: tuple[str, ...] = ()
    negation: tuple[str, ...] = ()


def resolve_text_dictionaries(text_dictionaries: DataFrame) -> DataFrame:
    """(kind, entry, replacement, entry_id) with one row per distinct entry of a kind.

    ``entry_id`` is the first position of the entry; for slang the replacement is the
    one with the highest ``entry_id``.
    """
    return text_dictionaries.groupBy("kind", "entry").agg(
        F.min("entry_id").alias("entry_id"),
        F.max_by("replacement", "entry_id").alias("replacement"),
    )


def load_text_dictionaries(text_dictionaries: DataFrame) -> TextDictionaries:
    """Resolve the dictionaries and bring them to the session, ready to be embedded."""
    rows = resolve_text_dictionaries(text_dictionaries).collect()
    by_kind: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: r["entry_id"]):
        by_kind.setdefault(r["kind"], []).append(r)
    slang = {r["entry"]: r["replacement"] for r in by_kind.get("slang", []) if r["replacement"] is not None}

    def entries(kind: str) -> tuple[str, ...]:
        return tuple(r["entry"] for r in by_kind.get(kind, []))

    return TextDictionaries(
        punctuation=entries("punctuation"),
        stop_words=entries("stop_word"),
        slang=MappingProxyType(slang),
        emoticon_pos=entries("emoticon_pos"),
        emoticon_neg=entries("emoticon_neg"),
        negation=entries("negation"),
    )


@dataclass(frozen=True)
class SymbolLists:
    """The six symbol lists of a symbol profile, keyed by output column."""

    lists: Mapping[str, tuple[str, ...]]

    def match_sets(self, match: str = "substring") -> dict[str, frozenset[str]]:
        """Tokens that count for each list under the given match rule."""
        if match not in ("substring", "exact"):
            raise ValueError(f"unknown match rule {match!r}")
        out = {}
        for col in SYMBOL_COLUMNS:
            entries = self.lists.get(col, ())
            if match == "substring":
                out[col] = frozenset(all_substrings(entries)) if entries else frozenset()
            else:
                out[col] = frozenset(e for e in entries if e)
        return out


def load_symbol_lists(emoji_list_lines: DataFrame, dictionaries: TextDictionaries) -> SymbolLists:
    """The emoji lists by category, and the emoticons of the cleaning dictionaries."""
    lists: dict[str, list[str]] = {c: [] for c in SYMBOL_COLUMNS}
    for r in emoji_dictionary(emoji_list_lines).select("category", "symbol").collect():
        column = EMOJI_CATEGORIES.get(r["category"])
        if column in lists:
            lists[column].append(r["symbol"])
    lists["emoticon_pos"] += dictionaries.emoticon_pos
    lists["emoticon_neg"] += dictionaries.emoticon_neg
    return SymbolLists(MappingProxyType({k: tuple(v) for k, v in lists.items()}))
