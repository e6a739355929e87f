"""Readers that turn raw line tables into labelled DataFrames."""

from affectlab.sources.dictionaries import (
    SymbolLists,
    TextDictionaries,
    load_symbol_lists,
    load_text_dictionaries,
)
from affectlab.sources.emoji import emoji_dictionary
from affectlab.sources.lexicon import lexicon_scan, score_line_rejects, score_scan
from affectlab.sources.messages import corpus_files, corpus_lines, message_rejects
from affectlab.sources.tables import Tables, read_table

__all__ = [
    "SymbolLists",
    "Tables",
    "TextDictionaries",
    "corpus_files",
    "corpus_lines",
    "emoji_dictionary",
    "lexicon_scan",
    "load_symbol_lists",
    "load_text_dictionaries",
    "message_rejects",
    "read_table",
    "score_line_rejects",
    "score_scan",
]
