"""Conversations read back from their formatted text; all texts are made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from affectlab.llm.chat import Template, describe_formatted, format_conversations, formatted_text, learned_text, read_turns

SCHEMA = "conv_id long, turn long, role string, text string, complete string"
TRICKY = ["", None, "<|im_end|>\n", "<\\|im_start|>user\nx", "<", "|x", "\\", "<\\\\\\|", "%0A", "a\nb", "é<|<|😀" * 500]


def _expected(rows):
    """Digests of each conversation, worked out without the formatter."""
    by_conv = {}
    for conv, turn, role, text, _ in rows:
        by_conv.setdefault(conv, []).append((turn is not None, turn or 0, role is not None, role or "", text or ""))
    out = {}
    for conv, turns in by_conv.items():
        turns.sort()
        said = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        learned = "".join(text for *_, role, text in turns if role == "assistant")
        out[conv] = (len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    return out


def test_round_trip_of_tricky_texts(spark):
    rows = [(c, t, ("user", "assistant")[t % 2], TRICKY[(c + t * 3) % len(TRICKY)], "x") for c in range(11) for t in range(6)]
    rows += [(50, None, "assistant", "no number", "x"), (50, 2, None, "no role", "x"), (50, 2, "odd\n%role<|", "b", "x")]
    rows += [(51, 0, "user", "same", "x")] * 2 + [(None, 0, "user", "no conversation", "x")]
    got = describe_formatted(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in got} == _expected(rows)


def test_segments_and_turn_order(spark):
    orders = {1: ["system", "user", "assistant"], 2: ["user", "user", "assistant"], 3: ["assistant"], 4: ["user", "assistant", "user"], 5: [None, "user"]}
    rows = [(c, t, role, f"text {t}", "x") for c, roles in orders.items() for t, role in enumerate(roles)]
    done = format_conversations(spark.createDataFrame(rows, SCHEMA)).withColumn("all", formatted_text()).collect()
    assert {r.conv_id: (r.n_in_order, r.complete) for r in done} == {1: (3, True), 2: (1, False), 3: (0, False), 4: (3, False), 5: (0, False)}
    first = next(r for r in done if r.conv_id == 1)
    assert first["all"] == "<|im_start|>system\ntext 0<|im_end|>\n<|im_start|>user\ntext 1<|im_end|>\n<|im_start|>assistant\ntext 2<|im_end|>\n"
    assert [s.text for s in first.segments if s.loss] == ["text 2"]


def test_another_template(spark):
    template = Template("[$", "[$turn]", "[$end]", ("user",), {("s", "user"): "s"}, "s", ("s",))
    rows = [(1, 0, "user", "a [$end] [\\$ b", "x"), (1, 1, "user", "[$turn]", "x")]
    done = format_conversations(spark.createDataFrame(rows, SCHEMA), template)
    back = done.select("complete", learned_text(template).alias("l"), read_turns(formatted_text(), template).alias("t")).first()
    assert back.complete and back.l == "a [$end] [\\$ b[$turn]" and [tuple(t) for t in back.t] == [("user", r[3]) for r in rows]
    with pytest.raises(ValueError):
        Template(opening="<<")


def test_empty_table_and_no_python_in_the_plan(spark):
    done = describe_formatted(spark.createDataFrame([], SCHEMA).where(F.lit(True)))
    assert done.count() == 0
    plan = describe_formatted(spark.range(3).selectExpr("id conv_id", "id turn", "'user' role", "'x' text"))
    assert "Python" not in plan._jdf.queryExecution().toString() and "Arrow" not in plan._jdf.queryExecution().toString()
