"""Main text of hand-written pages and of unseen layouts."""

import random

from affectlab.llm.main_text import add_main_text, extract, extract_pages, made_up_page, parse, train

LONG = "A sentence of the article that goes on for a while, with commas, and then it ends. " * 3
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>
<header><a href="/">Site</a><form>Search <input></form></header><nav><ul><li><a href="/a">A</a><li><a href="/b">B</a></ul></nav>
<div class="cookie-notice">We use cookies.</div>
<div class="post-content"><h1>Head &amp; line</h1><p>{LONG}<b>bold<br>next&nbsp;line<p>Short.<script>var x = "<p>no</p>";</script>
<ul><li>point one, which is part of the text</li><li>point two, which is as well</li></ul></div>
<aside><h3>Related</h3><ul><li><a href="/c">C</a></li></ul></aside>
<section class="comments"><div class="comment"><p>Nice article, thanks a lot for writing it!</p></div></section>
<footer>&copy; Site <p>unclosed"""


def test_hand_written_page():
    whole = " ".join(LONG.split())
    expected = ["Head & line", whole + " bold next line", "Short.", "point one, which is part of the text", "point two, which is as well"]
    assert extract([PAGE.encode()], train()) == ["\n\n".join(expected)]


def test_unseen_layouts():
    rng, right = random.Random(1234), 0
    for _ in range(200):
        source = made_up_page(rng)
        expected = "\n\n".join(text for _, text in parse(source).blocks if "\x01" in text)
        right += extract([source.encode()], train()) == [expected]
    assert right >= 190


def test_scripts_hide_only_themselves():
    """Comparisons and comment marks inside a script neither end it late nor swallow what follows."""
    whole = " ".join(LONG.split())
    for script in ("for (i = 0; i<n; i++) go();", "if (a<b) s = 'x'", 's = "<!--"', 's = "<div>"'):
        source = f"<html><body><article><p>{LONG}</p><script>{script}</script><p>{LONG}</p><style>a<b</style><p>End.</p></article></body></html>"
        assert extract([source.encode()], train()) == [f"{whole}\n\n{whole}\n\nEnd."]
    assert extract([f"<head><title>T</title><!--><p>{LONG}</p>".encode()], train()) == [whole]


def test_layouts_without_telling_names():
    """Plain ``div`` elements: link density, size and place tell the menu and the copyright line from the text."""
    whole = " ".join(LONG.split())
    menu, end = '<a href="/">Home</a> <a href="/n">News</a> <a href="/c">Contact</a>', "\u00a9 2024 Site. All rights reserved."
    listed = "<ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul>"
    text = f"<h1>A headline</h1><p>{LONG}</p><p>Short one.</p><p>{LONG}</p>"
    for page in (
        f"<div>{menu}</div><div>{text}</div><div>{end}</div>",
        f'<div class="x1"><div class="x2">{listed}</div><div class="x3">{text}</div><div class="x4"><p>{end}</p></div></div>',
        f"<div>{listed}</div><div><div>{text}</div></div><div>{end}</div>",
    ):
        got = extract([f"<html><body>{page}</body></html>".encode()], train())
        assert got == [f"A headline\n\n{whole}\n\nShort one.\n\n{whole}"]


def test_odd_pages(spark, tmp_path):
    rows = [(1, "u", None), (2, None, ""), (2, None, ""), (3, "u", "<p"), (4, "u", "<article><p>" + "word " * 100000), (5, "u", "<nav><a href='x'>menu</a></nav>"), (None, "u", PAGE)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    df.write.parquet(f"{tmp_path}/pages.parquet")
    out = sorted(((r.page_id or 0, r.n_chars) for r in extract_pages(spark, str(tmp_path)).collect()))
    assert [n for i, n in out if i in (1, 2, 3, 5)] == [0] * 5 and out[-2] == (4, 499999)
    assert add_main_text(df.withColumnRenamed("url", "TEXT").limit(0)).columns == ["page_id", "html", "text"]
