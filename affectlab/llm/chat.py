"""Formatting conversations for training, with the parts that a model should learn marked.

A template declares the markers around a turn, the roles to learn from, and a finite-state machine
over roles that says who may speak after whom. Every conversation is formatted, also one that the
machine refuses; its result says how many turns were in order. Texts that contain markers are
escaped, so that the formatted text can be read back exactly.

Everything here is column expressions. A conversation is one training record and must fit a row.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (state, role): next state. "asked" expects an answer, "answered" may end or go on.
TURN_ORDER = {
    ("start", "system"): "briefed",
    ("start", "user"): "asked",
    ("briefed", "user"): "asked",
    ("asked", "assistant"): "answered",
    ("answered", "user"): "asked",
}


@dataclass(frozen=True)
class Template:
    """How turns are written. All markers start with ``opening``, which escaped text never contains."""

    opening: str = "<|"
    begin: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    order: Mapping[tuple[str, str], str] = field(default_factory=lambda: TURN_ORDER)
    start: str = "start"
    final: tuple[str, ...] = ("answered",)

    def __post_init__(self):
        if len(set(self.opening)) != len(self.opening) or len(self.opening) < 2 or "\\" in self.opening:
            raise ValueError("the opening needs at least two characters, all different, and no backslash")
        if not (self.begin.startswith(self.opening) and self.end.startswith(self.opening)):
            raise ValueError("markers must start with the opening")

    def escape(self, text: Column) -> Column:
        """Put a backslash into every opening, and one more into those that have some already."""
        head, tail = self.opening[:-1], self.opening[-1]
        return F.regexp_replace(text, rf"{_quoted(head)}(\\*){_quoted(tail)}", rf"{_plain(head)}\\$1{_plain(tail)}")

    def unescape(self, text: Column) -> Column:
        head, tail = self.opening[:-1], self.opening[-1]
        return F.regexp_replace(text, rf"{_quoted(head)}\\(\\*){_quoted(tail)}", rf"{_plain(head)}$1{_plain(tail)}")


def _quoted(text: str) -> str:
    return re.escape(text)


def _plain(text: str) -> str:
    """``text`` as a replacement that stands for itself."""
    return text.replace("$", r"\$")


def _check_order(roles: Column, template: Template) -> Column:
    """Run the machine over ``roles``: (state, turns), the state being empty once a turn was refused."""
    moves = F.create_map(*[F.lit(x) for (state, role), after in template.order.items() for x in (f"{state}\n{role}", after)])

    def step(at: Column, role: Column) -> Column:
        after = F.coalesce(F.try_element_at(moves, F.concat(at["state"], F.lit("\n"), role)), F.lit(""))
        return F.struct(after.alias("state"), (at["turns"] + (after != "").cast("int")).alias("turns"))

    return F.aggregate(roles, F.struct(F.lit(template.start).alias("state"), F.lit(0).alias("turns")), step)


def format_conversations(rows: DataFrame, template: Template = Template(), key: str = "conv_id") -> DataFrame:
    """(key, n_turns, n_in_order, complete, segments): one row per conversation.

    ``rows`` has one row per turn with ``key``, turn, role and text. Turns are sorted by number, equal
    numbers by role and text; turns without a number come first. A null text is empty, a null role is
    written as an empty one. Repeated rows are turns of their own, other columns are ignored, and an
    empty table gives no rows. ``segments`` are pieces of text, each with a flag ``loss`` that tells
    whether to learn it; put together they are the formatted conversation. ``n_in_order`` counts the
    turns before the first that the machine refuses, ``complete`` says that it took all and may stop.
    """
    turn = F.struct(F.col("turn"), F.col("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = rows.groupBy(F.col(key)).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    checked = gathered.withColumn("walk", _check_order(F.col("turns.role"), template))

    def segments(t: Column) -> Column:
        name = F.replace(F.replace(F.coalesce(t["role"], F.lit("")), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
        head = F.concat(F.lit(template.begin), template.escape(name), F.lit("\n"))
        learn = F.coalesce(t["role"].isin(list(template.learned)), F.lit(False))
        return F.array(_segment(head, F.lit(False)), _segment(template.escape(t["text"]), learn), _segment(F.lit(template.end), F.lit(False)))

    return checked.select(
        key,
        F.size("turns").cast("long").alias("n_turns"),
        F.col("walk.turns").cast("long").alias("n_in_order"),
        F.col("walk.state").isin(list(template.final)).alias("complete"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
    )


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def formatted_text(segments: str = "segments") -> Column:
    return F.array_join(F.col(f"{segments}.text"), "")


def learned_text(template: Template = Template(), segments: str = "segments") -> Column:
    """The texts to learn, as they were before escaping, with nothing between them."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: template.unescape(s["text"])), "")


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted text: an array of (role, text)."""
    pieces = F.split(formatted, _quoted(template.end), -1)
    turns = F.slice(pieces, 1, F.size(pieces) - 1)

    def read(piece: Column) -> Column:
        line = F.substring_index(piece, "\n", 1)
        name = template.unescape(F.substring(line, F.lit(len(template.begin) + 1), F.char_length(line)))
        role = F.replace(F.replace(name, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        text = template.unescape(F.substring(piece, F.char_length(line) + 2, F.char_length(piece)))
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(turns, read)


def describe_formatted(rows: DataFrame, template: Template = Template(), key: str = "conv_id") -> DataFrame:
    """Format conversations and describe what the result holds, as read back from it.

    Gives ``key``, n_turns, turns_sha256 (digest of role, line feed, text, line feed of every turn),
    loss_chars and loss_sha256 (of all text to learn), formatted_chars, n_in_order and complete.
    """
    done = format_conversations(rows, template, key)
    texts = done.select(key, "n_in_order", "complete", formatted_text().alias("formatted"), learned_text(template).alias("learned"))
    read = texts.withColumn("turns", read_turns(F.col("formatted"), template))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        key,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "n_in_order",
        "complete",
    )
