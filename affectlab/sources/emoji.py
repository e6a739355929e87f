"""Parse the emoji list file into a symbol table.

Lines look like ``EmojiPos = [u'\\U0001F601',u'\\U0001F602',...]`` or, for the
additional list, ``AdditionalEmoji = [u'\\U+2600',...]``. The parse is a Spark job:
a regular-expression extraction, ``posexplode`` and a UTF-32 decode of the code point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The four list names the symbol profile understands, with the output column of each.
EMOJI_CATEGORIES = {
    "EmojiPos": "pos",
    "EmojiNeg": "neg",
    "OthersEmoji": "others",
    "AdditionalEmoji": "additional",
}

_NAME = r"^\s*([A-Za-z_][A-Za-z0-9_]*)\s*=\s*\["
_ITEM = r"u'\\U\+?([0-9A-Fa-f]+)'"


def code_point_symbol(hex_digits) -> "F.Column":
    """One-character string for a hexadecimal code point (UTF-32 big-endian decode)."""
    return F.decode(F.unhex(F.lpad(hex_digits, 8, "0")), "UTF-32")


def emoji_dictionary(emoji_list_lines: DataFrame) -> DataFrame:
    """(category, position, code_point, symbol): one row per listed item of each known list.

    When a list name occurs on several lines only the line with the highest
    ``line_no`` counts. Unknown names, comments and blank lines are ignored.
    """
    named = emoji_list_lines.select(
        F.regexp_extract("line", _NAME, 1).alias("category"), "line_no", "line"
    ).where(F.col("category").isin(list(EMOJI_CATEGORIES)))
    latest = named.groupBy("category").agg(
        F.max_by("line", "line_no").alias("line")
    )
    items = latest.select(
        "category",
        F.posexplode_outer(F.regexp_extract_all("line", F.lit(_ITEM), 1)).alias("position", "hex"),
    ).where(F.col("position").isNotNull())
    return items.select(
        "category",
        F.col("position").cast("int").alias("position"),
        F.conv("hex", 16, 10).cast("int").alias("code_point"),
        code_point_symbol(F.col("hex")).alias("symbol"),
    )
