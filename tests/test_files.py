"""Raw files read into line tables: byte-order marks, CRLF endings, spaces in paths."""

import os
import tempfile

from affectlab.operators.hashtags import count_hashtags, extract_hashtags
from affectlab.operators.lexicon import build_lexicon
from affectlab.plans.exports import load_message_files
from affectlab.sources.dictionaries import TextDictionaries
from affectlab.sources.files import read_line_files, read_message_files
from affectlab.sources.lexicon import lexicon_scan, score_scan
from affectlab.sources.tables import union_sources


def _write(root, rel, data: bytes):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_word_lists_and_scores_from_files(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up word lists: CRLF endings, a byte-order mark, no final newline, a folder with a space
    _write(root, "lexicon/Joy/alpha_joy.txt", b"glad\r\nbright\r\nglad\r\nover_the_moon\r\n")
    _write(root, "lexicon/Joy/beta_joy.txt", b"glad warm\n")
    _write(root, "lexicon/Joy/beta_love.txt", b"warm")
    _write(root, "lexicon/Pos/gamma_POS.txt", "\ufeffglad\nFine(a)\n".encode("utf-8"))
    _write(root, "lexicon/Big Sad/x_sad.txt", b"down\n")
    _write(root, "scores/val.txt", b"glad\t3\ngloom\t-2\n")
    _write(root, "scores/mood_tab.tsv", b"bright\t7.50\nbright\t6.25\n")
    words = read_line_files(spark, f"{root}/lexicon/*/*")
    lines = {(r["path"].split("/lexicon/")[1], r["line_no"]): r["line"] for r in words.collect()}
    assert lines[("Joy/alpha_joy.txt", 0)] == "glad\r"
    assert lines[("Pos/gamma_POS.txt", 0)] == "\ufeffglad"
    assert ("Joy/beta_love.txt", 0) in lines and ("Joy/beta_love.txt", 1) not in lines
    assert lines[("Big Sad/x_sad.txt", 0)] == "down"
    scanned = {(r["feeling"], r["file_name"], r["line_no"]): r["line"] for r in lexicon_scan(words).collect()}
    assert scanned[("Big Sad", "x_sad.txt", 0)] == "down"
    assert scanned[("Pos", "gamma_POS.txt", 0)] == "glad"
    lex = build_lexicon(lexicon_scan(words.where(~words.path.contains("Big Sad"))), score_scan(read_line_files(spark, f"{root}/scores/*")))
    assert lex.count() == 12


def test_message_files_of_any_line_ending(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up messages: three line endings, a byte-order mark, special characters in names, no label
    _write(root, "a/feed_en_joy_1.txt", "\ufeff#a hi #b\n\n  #a\t \n".encode())
    _write(root, "a/feed_en_Big Joy+100%_1.txt", b"one\r\ntwo\rthree")
    _write(root, "a/nolabel.txt", b"#z\n")
    _write(root, "b/feed_en_sadness_1.txt", b"#a\n")
    _write(root, "b/only_two", b"x")
    _write(root, "c/feed_en_fear_1.txt", b"left out\n")
    corpus, left_out = load_message_files(spark, [f"{root}/a", f"{root}/b"])
    got = sorted((r.feeling, r.text) for r in corpus.collect())
    assert got == sorted([("joy", "#a hi #b"), ("joy", ""), ("joy", "  #a\t "), *(("Big Joy+100%", t) for t in ("one", "two", "three")), ("sadness", "#a")])
    assert sorted((r.path.split("/")[-1], r.bytes) for r in left_out.collect()) == [("nolabel.txt", 3), ("only_two", 1)]
    counts = {(r["feeling"], r["hashtag"]): r["count"] for r in count_hashtags(extract_hashtags(corpus, TextDictionaries())).collect()}
    assert counts == {("joy", "#a"): 2, ("joy", "#b"): 1, ("sadness", "#a"): 1}


def test_one_file_is_read_by_many_tasks(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = [f"message {i}" + " é" * (i % 50) for i in range(20000)]
    _write(root, "a/feed_en_joy_1.txt", "\r\n".join(lines).encode())
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
        rows = read_message_files(spark, [f"{root}/a"])
        assert rows.rdd.getNumPartitions() > 10
        assert sorted(r.text for r in rows.collect()) == sorted(lines)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_union_of_separately_supplied_tables(spark):
    # made-up word-list lines of two emotions, with columns in differing order
    a = spark.createDataFrame([("a_x.txt", 0, "\ufeffglad\r"), ("a_x.txt", 1, "")], "file_name string, line_no long, line string")
    b = spark.createDataFrame([(1, "warm", "a_x.txt"), (1, "warm", "a_x.txt")], "line_no long, line string, file_name string")
    both = [("Joy", a), ("Love", b), ("Joy", a.limit(1))]
    rows = lambda tables: sorted(map(tuple, union_sources(tables).select("feeling", "file_name", "line_no", "line").collect()))
    expected = [("Joy", "a_x.txt", 0, "\ufeffglad\r")] * 2 + [("Joy", "a_x.txt", 1, "")] + [("Love", "a_x.txt", 1, "warm")] * 2
    assert rows(both) == rows(both[::-1]) == expected
