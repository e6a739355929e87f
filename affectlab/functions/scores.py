"""Column functions that parse ``word<TAB>number`` score lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def score_fields(line: Column | str) -> Column:
    return F.split(_col(line), "\t", -1)


def score_lemma(line: Column | str) -> Column:
    """Text before the first tab, verbatim."""
    return F.get(score_fields(line), 0)


def score_text(line: Column | str) -> Column:
    """Second tab-separated field without surrounding white space (null when absent)."""
    return F.regexp_replace(F.get(score_fields(line), 1), r"\A\s+|\s+\z", "")


def score_value(line: Column | str) -> Column:
    """The score as a double, or null when the line has no tab or no valid number."""
    txt = score_text(line)
    return F.when(txt.rlike(NUMBER_PATTERN), txt.try_cast("double"))


def score_problem(line: Column | str) -> Column:
    """'no_tab', 'bad_score' or null for a parsable line."""
    c = _col(line)
    return (
        F.when(~c.contains("\t"), F.lit("no_tab"))
        .when(~score_text(c).rlike(NUMBER_PATTERN) | score_value(c).isNull(), F.lit("bad_score"))
    )
