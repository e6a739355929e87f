"""Hand-worked cases: tokenizer edges, cleaning order effects, symbol matching rules,
resource names, and a small lexicon worked out by hand. All inputs are made up here."""

from types import MappingProxyType

import pytest
from pyspark.sql import functions as F

from affectlab.functions import names, text
from affectlab.operators import cleaning, hashtags, symbols
from affectlab.operators.lexicon import build_lexicon
from affectlab.sources.dictionaries import SymbolLists, TextDictionaries
from affectlab.sources.lexicon import lexicon_scan, score_line_rejects, score_scan

PUNCT = tuple("><=+_&)(/\\:;.!?,")
DICTS = TextDictionaries(
    punctuation=PUNCT,
    stop_words=("the", "so", "is", "i", "u", "not", "be", "keep\t"),
    slang=MappingProxyType(
        {"lol": "laughing out loud", "brb": "be right back", "gr8": "great!", "u": "you", "qpsa?": "que pasa?"}
    ),
)


def _one_col(spark, values, schema="s string"):
    return spark.createDataFrame([(v,) for v in values], schema)


@pytest.mark.parametrize(
    "value, expected",
    [(" a  b  ", ["", "a", "", "b"]), ("", [""]), ("  ", []), ("a\nb", ["a\nb"]), ("a\tb c", ["a\tb", "c"]), (None, None)],
)
def test_tokenize_edges(spark, value, expected):
    got = _one_col(spark, [value]).select(text.tokenize("s").alias("t")).first()["t"]
    assert got == expected


CLEAN_CASES = [
    ("USERNAME the day is gr8!! #good_day", "day great! #goodday", ["#goodday"]),
    ("The  cat, lol :D", "The cat laughing out loud D", []),
    ("u brb qpsa?", "be right back qpsa", []),
    ("i keep CURLY url", "keep url", []),
    ("not happy a#b #Joy #joy #joy", "happy a#b #Joy #joy #joy", ["a#b", "#Joy", "#joy", "#joy"]),
    ("#end\nUSERNAME #a\nnext", "#a\nnext", ["#a\nnext"]),
    ("", "", []),
    (None, None, []),
]


@pytest.mark.parametrize("raw, clean, tags", CLEAN_CASES)
def test_clean_text_order_effects(spark, raw, clean, tags):
    corpus = spark.createDataFrame([(1, "joy", raw)], "msg_id long, feeling string, text string")
    got = cleaning.clean_corpus(corpus, DICTS).first()["clean"]
    assert got == clean
    found = [r["hashtag"] for r in hashtags.extract_hashtags(corpus, DICTS).orderBy("position").collect()]
    assert found == tags


def test_column_and_frame_cleaning_agree(spark):
    corpus = spark.createDataFrame(
        [(i, "joy", raw) for i, (raw, _, _) in enumerate(CLEAN_CASES)], "msg_id long, feeling string, text string"
    )
    col = corpus.select("msg_id", text.clean_text("text", DICTS.punctuation, DICTS.stop_words, DICTS.slang).alias("c"))
    frame = cleaning.clean_corpus(corpus, DICTS)
    assert sorted(col.collect()) == sorted(frame.select("msg_id", F.col("clean").alias("c")).collect())


def test_squeeze_keeps_inner_tabs(spark):
    got = _one_col(spark, ["\t  a   b\tc  \n"]).select(text.squeeze_spaces("s").alias("t")).first()["t"]
    assert got == "a b\tc"


SYMBOLS = SymbolLists(
    MappingProxyType(
        {
            "pos": ("😁",),
            "neg": ("😢",),
            "others": ("😁", "🍕"),
            "additional": ("☀",),
            "emoticon_pos": (":)", ":o)", "xD"),
            "emoticon_neg": (":(", "T_T"),
        }
    )
)


@pytest.mark.parametrize(
    "raw, substring, exact",
    [
        ("hi 😁 :)", (1, 0, 1, 0, 1, 0), (1, 0, 1, 0, 1, 0)),
        ("😁😁 hi😢", (0, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 0)),
        ("a  b", (1, 1, 1, 1, 1, 1), (0, 0, 0, 0, 0, 0)),
        ("o : D", (0, 0, 0, 0, 3, 1), (0, 0, 0, 0, 0, 0)),
        ("☀ 🍕 T_T  ", (0, 0, 1, 1, 0, 1), (0, 0, 1, 1, 0, 1)),
        ("", (1, 1, 1, 1, 1, 1), (0, 0, 0, 0, 0, 0)),
        (None, (None,) * 6, (None,) * 6),
    ],
)
def test_symbol_profile_both_rules(spark, raw, substring, exact):
    corpus = spark.createDataFrame([(1, "joy", raw)], "msg_id long, feeling string, text string")
    cols = ["pos", "neg", "others", "additional", "emoticon_pos", "emoticon_neg"]
    sub = symbols.symbol_counts(corpus, SYMBOLS, "substring").select(*cols).first()
    ex = symbols.symbol_counts(corpus, SYMBOLS, "exact").select(*cols).first()
    assert tuple(sub) == substring
    assert tuple(ex) == exact


@pytest.mark.parametrize(
    "file_name, resource, score",
    [
        ("alpha_joy.txt", "alpha", "alpha_joy"),
        ("gamma_POS.txt", "gamma_POS", "gamma_POS"),
        ("gamma_pos.txt", "gamma", "gamma_pos"),
        ("a_b_c.txt", "a_b", "a_b_c"),
        ("plain-list.txt", "plain-list", "plain-list"),
        ("mood_tab.tsv", "mood", "mood"),
        ("stable_v2.tsv", "stable", "stable"),
        ("pol_v2.txt", "pol", "pol_v2"),
        ("noext", "noext", "noext"),
    ],
)
def test_resource_names(spark, file_name, resource, score):
    row = _one_col(spark, [file_name]).select(
        names.resource_name("s").alias("r"), names.score_name("s").alias("c")
    ).first()
    assert row["r"] == resource
    assert row["c"] == score


def test_labels_from_file_names(spark):
    paths = ["tweets/a_b_joy_1.txt", "tweets/a_b_Joy", "tweets/ab_c.txt", "x/y_z_sad ness.txt", "t/a_b_"]
    rows = _one_col(spark, paths).select(names.label_of(names.file_name_of("s")).alias("f")).collect()
    assert [r["f"] for r in rows] == ["joy", "Joy", None, "sad ness.txt", ""]


def _small_lexicon(spark):
    bom = "\ufeff"
    words = [
        ("lexicon/Joy/alpha_joy.txt", 0, "glad\r"),
        ("lexicon/Joy/alpha_joy.txt", 1, "bright\r"),
        ("lexicon/Joy/alpha_joy.txt", 2, "glad\r"),
        ("lexicon/Joy/alpha_joy.txt", 3, "over_the_moon\r"),
        ("lexicon/Joy/beta_joy.txt", 0, "glad warm"),
        ("lexicon/Joy/beta_love.txt", 0, "warm"),
        ("lexicon/Pos/gamma_POS.txt", 0, bom + "glad"),
        ("lexicon/Pos/gamma_POS.txt", 1, "Fine(a)"),
    ]
    scores = [
        ("scores/val.txt", 0, "glad\t3"),
        ("scores/val.txt", 1, "gloom\t-2"),
        ("scores/mood_tab.tsv", 0, "bright\t7.50"),
        ("scores/mood_tab.tsv", 1, "bright\t6.25"),
        ("scores/mood_tab.tsv", 2, "broken line"),
        ("scores/mood_tab.tsv", 3, "odd\tn/a"),
    ]
    w = spark.createDataFrame(words, "path string, line_no long, line string")
    s = spark.createDataFrame(scores, "path string, line_no long, line string")
    return w, s
