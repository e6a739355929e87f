"""Main text of web pages: boosted trees judge the nodes of a page, a tree search keeps them consistent.

Every block element is a node. The trees estimate from its tag, its depth, its place and size among its
siblings, the density of its text and links, and the hashed words of its attributes whether main text
lies in it. What an attribute word speaks for is learned as well; many pages have none that tell
anything, so the trees also learn from layouts without. The search then keeps the best part of the page
that hangs together: a node can only be kept below kept ones, so nothing inside a rejected menu comes back.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affectlab.llm.boosting import BoostedTrees, fit_boosted
from affectlab.llm.columns import append_columns

TAG = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+[^>]*)>|<[!?/][^>]*>|<[a-zA-Z/!?][^<>]*\Z""", re.S)
NAMES = re.compile(r"""(?:class|id|role|itemprop|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
WORD = re.compile(r"[a-z]+")
# Elements whose content is never text of the page.
HIDDEN = {"script", "style", "head", "template", "noscript", "textarea", "select", "svg", "iframe", "object", "math", "button"}
# Elements whose content has no markup: only their own closing tag ends them.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in ("script", "style", "textarea", "title", "iframe", "xmp")}
# Elements that begin and end a block of text.
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4"
    " h5 h6 header hgroup html li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
BREAKS = {"br", "hr", "img", "input", "wbr"}
# Elements that an opening tag of the same kind, or any block for p, closes.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
GROUPS = ("p pre blockquote", "h1 h2 h3 h4 h5 h6", "li dt dd", "ul ol dl menu", "td th tr table tbody thead", "div section", "article main", "nav", "header hgroup", "footer", "aside", "form fieldset", "body html")
GROUP_OF = {tag: i for i, tags in enumerate(GROUPS) for tag in tags.split()}
ATTRIBUTE_SLOTS = 4096
LETTERS = "aeiouklmnrst"


@dataclass
class Page:
    """Block elements in page order, and runs of text with the element they belong to."""

    parents: list[int] = field(default_factory=lambda: [-1])
    tags: list[str] = field(default_factory=lambda: ["html"])
    names: list[list[int]] = field(default_factory=lambda: [[]])
    blocks: list[tuple[int, str]] = field(default_factory=list)
    sizes: list[tuple[int, int, int]] = field(default_factory=list)


@lru_cache(maxsize=1 << 16)
def _slots(attributes: str) -> list[int]:
    """Hashed words of an element's class, id, role and label."""
    return [zlib.crc32(w.encode()) % ATTRIBUTE_SLOTS for w in sorted(set(WORD.findall(" ".join(NAMES.findall(attributes)).lower())))]


def parse(source: str) -> Page:
    """Read a page leniently: unclosed, unknown and cut-off tags are common."""
    page, stack, run, links, in_link, at = Page(), [0], [], 0, 0, 0
    hidden = None

    def flush():
        nonlocal links
        text = " ".join(html.unescape("".join(run)).split())
        if text:
            page.blocks.append((stack[-1], text))
            page.sizes.append((stack[-1], len(text), min(links, len(text))))
        run.clear()
        links = 0

    while match := TAG.search(source, at):
        if not hidden and match.start() > at:
            run.append(source[at : match.start()])
            links += in_link and match.start() - at
        at = match.end()
        if not match[2]:
            continue
        tag, closing = match[2].lower(), bool(match[1])
        if tag in RAW and not closing:
            end = RAW[tag].search(source, at)
            at = end.start() if end else len(source)
            if hidden:
                continue
        if hidden:
            hidden = None if closing and tag == hidden or hidden == "head" and not closing and tag in BLOCKS else hidden
            if hidden or closing:
                continue
        if tag in HIDDEN:
            hidden = None if closing or match[3].endswith("/") and tag not in RAW else tag
        elif tag == "a":
            in_link = 0 if closing else 1
        elif tag in BREAKS:
            run.append(" ")
        elif tag in BLOCKS:
            flush()
            if closing:
                for depth in range(len(stack) - 1, 0, -1):
                    if page.tags[stack[depth]] == tag:
                        del stack[depth:]
                        break
                continue
            top = page.tags[stack[-1]]
            if len(stack) > 1 and (top == "p" or top in CLOSED_BY.get(tag, ())):
                stack.pop()
            page.parents.append(stack[-1])
            page.tags.append(tag)
            page.names.append(_slots(match[3]) if match[3] and len(match[3]) < 1000 else [])
            stack.append(len(page.parents) - 1)
    if not hidden:
        run.append(source[at:])
    flush()
    return page


def features(page: Page, speaks_for: np.ndarray) -> np.ndarray:
    """One row per element: kind of tag, what attribute words here and above speak for, place, size and density."""
    n = len(page.parents)
    text, links, runs, below, direct = [0] * n, [0] * n, [0] * n, [1] * n, [0] * n
    for node, size, linked in page.sizes:
        text[node] += size
        links[node] += linked
        runs[node] += 1
        direct[max(0, page.parents[node])] += size - linked
    children, largest = [0] * n, [0] * n
    for i in range(n - 1, 0, -1):
        p = page.parents[i]
        for column in (text, links, runs, below):
            column[p] += column[i]
        children[p] += 1
        if not largest[p] or text[i] - links[i] >= text[largest[p]] - links[largest[p]]:
            largest[p] = i
    # The element whose children hold most of the running text, and everything above it.
    carrier = max(range(n), key=direct.__getitem__)
    holds, node = [0] * n, carrier
    while node >= 0:
        holds[node], node = 1, page.parents[node]
    rows, seen, depth, low, high, kinds = [], [0] * n, [0] * n, [0.0] * n, [0.0] * n, [0] * n
    for i in range(n):
        p, group = page.parents[i], GROUP_OF.get(page.tags[i], 5)
        own = [speaks_for[slot] for slot in page.names[i]]
        least, most = min(own, default=0.0), max(own, default=0.0)
        low[i], high[i], kinds[i] = min(0.0, least), max(0.0, most), 1 << group if group > 5 else 0
        if i:
            depth[i], low[i], high[i], kinds[i] = depth[p] + 1, min(low[p], low[i]), max(high[p], high[i]), kinds[p] | kinds[i]
            seen[p] += 1
            if holds[p] == 2 or p == carrier:
                holds[i] = 2
        whole, size = max(1, text[0]), text[i]
        top = largest[p] if i else 0
        rows.append((
            group, least, most, low[i], high[i], bool(kinds[i] & 0b111110000000), bool(kinds[i] & 1 << 6), holds[i], depth[i],
            seen[p] / children[p] if i else 1, children[p] if i else 1, children[p] - seen[p] if i else 0, (i > top) - (i < top),
            np.log1p(size), size / whole, size / max(1, text[p]) if i else 1, size / max(1, text[top]),
            links[i] / max(1, size), size / max(1, runs[i]), runs[i], below[i] / (size + 1), children[i],
        ))
    return np.array(rows, float)


def made_up_page(rng: random.Random) -> str:
    """A random layout for training, with marks in the text of its main part.

    Layouts vary in their elements, their class names and in how much text their parts have. Some have
    class names that tell nothing or none at all, and some of these consist of plain ``div`` elements.
    """
    telling, plain = rng.random() < 0.6, rng.random() < 0.35

    def words(low, high, mark=""):
        return " ".join([mark + "word"] + ["word" * rng.randint(1, 2) for _ in range(rng.randint(low, high))]) + rng.choice([".", ".", ""])

    def name(options):
        if not telling or rng.random() < 0.1:
            options = "".join(rng.choices(LETTERS, k=6)) if rng.random() < 0.5 else ""
        word = rng.choice(options.split() or [""])
        return rng.choice([f' class="{word}"', f' class="{word} {"".join(rng.choices(LETTERS, k=5))}"', f' id="{word}"']) if word else ""

    def element(tag, options, inner):
        tag = "div" if plain else tag
        return f"<{tag}{name(options)}>{inner}</{tag}>"

    def links(low=2, high=9):
        items = [f'<a href="/x">{words(0, 2)}</a>' for _ in range(rng.randint(low, high))]
        return rng.choice(["", " ", " | "]).join(items) if rng.random() < 0.4 else "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>"

    def comments():
        kind, each = rng.choice(["div", "section", "ol"]), rng.choice(["div", "li", "article"])
        entries = "".join(f'<{each} class="{rng.choice(["comment", "reply"])}"><p>{words(4, 50)}</p></{each}>' for _ in range(rng.randint(1, 6)))
        return f'<{kind} class="{rng.choice(["comments", "replies", "discussion", "comment-list"])}">{entries}</{kind}>'

    before = [
        lambda: element("nav", "menu nav navigation links", links()),
        lambda: element("div", "menu navbar tabs", links()),
        lambda: element("header", "header top", rng.choice([words(0, 4), f"<p>{words(1, 8)}</p>{links(1, 4)}", f'<a href="/">{words(0, 2)}</a>'])),
    ]
    around = [
        lambda: element("aside", "sidebar related more", f"<h3>{words(1, 3)}</h3>{links(2, 6)}"),
        lambda: element("div", "ad ads banner sponsored promo", words(3, 25)),
        lambda: element("div", "cookie notice consent alert newsletter", rng.choice([words(3, 25), f"<p>{words(3, 25)}</p>"])),
        lambda: element("div", "share social tags", links(2, 5)),
        lambda: f"<form><label>{words(0, 3)}</label><p>{words(2, 12)}</p></form>",
    ]
    after = [lambda: element("footer", "footer bottom copyright", rng.choice(["", links(1, 4)]) + rng.choice([words(1, 14), f"<p>{words(1, 14)}</p>"]))]
    if telling and not plain:  # only their names or elements tell these from an article
        around.append(lambda: f'<aside{name("sidebar about author")}><h3>{words(1, 3)}</h3><p>{words(3, 40)}</p></aside>')
    body = []
    paragraph = "div" if plain and rng.random() < 0.3 else "p"
    for k in range(rng.randint(1 if not plain else 2, 14)):
        kind = rng.choice([paragraph] * 8 + ["h2", "li", "blockquote", "div", "td"])
        text = words(0 if rng.random() < 0.2 and k else 5, 90, "\x01")
        body.append({"li": f"<ul><li>{text}</li></ul>", "td": f"<table><tr><td>{text}</td></tr></table>"}.get(kind, f"<{kind}>{text}</{kind}>"))
        if telling and rng.random() < 0.08:
            body.append(rng.choice(around)())
    inner = f"<h1>{words(2, 9, chr(1))}</h1>" + "".join(body)
    if rng.random() < 0.3:
        inner += comments()
    shape = "div" if plain else rng.choice(["article"] * 3 + ["main"] + ["div"] * 3)
    page = "".join(p() for p in rng.sample(before, rng.randint(0, 3)) + rng.sample(around, rng.randint(0, 2)))
    page += f"<{shape}{name('article post content entry story main text') if shape == 'div' or rng.random() < 0.3 else ''}>{inner}</{shape}>"
    if rng.random() < 0.35:
        page += comments()
    page += "".join(p() for p in rng.sample(around, rng.randint(0, 2)) + after[: rng.random() < 0.8])
    for _ in range(rng.randint(0, 2)):
        page = f"<div{name('page wrapper container site')}>{page}</div>"
    return f"<html><body>{page}</body></html>"


@dataclass
class Extractor:
    """What each hashed attribute word speaks for, in log-odds, and the trees."""

    speaks_for: np.ndarray
    trees: BoostedTrees


@lru_cache(maxsize=2)
def train(pages: int = 2400, seed: int = 7) -> Extractor:
    """Learn which elements hold main text from ``pages`` made-up layouts.

    Attribute words are weighed on one half and the trees fitted on the other, so that they trust
    these words no more than they deserve.
    """
    rng, read = random.Random(seed), []
    for _ in range(pages):
        page = parse(made_up_page(rng))
        label = np.zeros(len(page.parents))
        for node, text in page.blocks:
            while "\x01" in text and node >= 0 and not label[node]:
                label[node] = 1
                node = page.parents[node]
        read.append((page, label))
    counts = np.zeros((2, ATTRIBUTE_SLOTS))
    for page, label in read[::2]:
        for names, main in zip(page.names, label):
            counts[int(main), names] += 1
    speaks_for = np.log((counts[1] + 5) / (counts[0] + 5))
    rows = np.concatenate([features(page, speaks_for) for page, _ in read[1::2]])
    return Extractor(speaks_for, fit_boosted(rows, np.concatenate([label for _, label in read[1::2]]), trees=60, depth=5))


def kept_blocks(page: Page, log_odds: np.ndarray) -> list[str]:
    """Text blocks of the connected part of the page, from the top down, with the highest sum of log-odds."""
    value = log_odds.tolist()
    for i in range(len(value) - 1, 0, -1):
        if value[i] > 0:
            value[page.parents[i]] += value[i]
    kept = [value[0] > 0]
    for i in range(1, len(value)):
        kept.append(value[i] > 0 and kept[page.parents[i]])
    return [text for node, text in page.blocks if kept[node]]


def extract(sources: list[bytes], extractor: Extractor) -> list[str]:
    """Main text of each page: blocks in page order, joined by an empty line."""
    pages = [parse(s.decode("utf-8", "replace")) for s in sources]
    rows = [features(p, extractor.speaks_for) for p in pages]
    odds = np.split(extractor.trees.log_odds(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1])
    return ["\n\n".join(kept_blocks(p, o)) for p, o in zip(pages, odds)]


def add_main_text(df: DataFrame, column: str = "html", text: str = "text", extractor: Extractor | None = None) -> DataFrame:
    """Add the main text of the pages in ``column``; it replaces a column of that name.

    Null and empty pages, and pages without main text, get an empty text. White space within a block
    is one space, character references are decoded.
    """
    shared = df.sparkSession.sparkContext.broadcast(extractor or train())

    def compute(sources: list[bytes], rows: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(extract(sources, shared.value), pa.string())]

    return append_columns(df, column, f"`{text}` string", compute)


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its number of characters."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return add_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
