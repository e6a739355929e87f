"""Column-level building blocks."""

from affectlab.functions.names import (
    file_name_of,
    folder_of,
    has_label,
    label_of,
    resource_name,
    score_name,
    strip_extension,
    strip_line_marks,
)
from affectlab.functions.scores import score_lemma, score_problem, score_value
from affectlab.functions.symbols import all_substrings, count_in_set
from affectlab.functions.text import (
    clean_text,
    drop_placeholders,
    drop_words,
    expand_slang,
    squeeze_spaces,
    strip_chars,
    tokenize,
    words_of,
)

__all__ = [
    "all_substrings",
    "clean_text",
    "count_in_set",
    "drop_placeholders",
    "drop_words",
    "expand_slang",
    "file_name_of",
    "folder_of",
    "has_label",
    "label_of",
    "resource_name",
    "score_lemma",
    "score_name",
    "score_problem",
    "score_value",
    "squeeze_spaces",
    "strip_chars",
    "strip_extension",
    "strip_line_marks",
    "tokenize",
    "words_of",
]
