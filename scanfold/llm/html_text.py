"""Main text of web pages: a linear-chain conditional random field over the page's text blocks.

A page is cut into leaf blocks, the runs of text between block-level tags. Each
block is described by its ancestors' tags and class words and by its own text
(length, links, punctuation). The field scores every block as content or
boilerplate together with its neighbours and Viterbi decoding picks the best
sequence for the page, so a short paragraph inside an article is kept and a
long one inside a footer is not.

The weights are trained on labelled pages that ``labelled_pages`` renders from a
seed: articles in many layouts, with menus, headers, footers, sidebars, notices,
adverts, forms and reader comments around them. The number of training pages is
bounded by ``TRAINING_PAGES``.

Scripts, styles, comments and other markup are no text. Character references are
decoded, white space within a block becomes one space, and blocks are joined by
line feeds. Null and empty pages, and pages without content blocks, give an empty
text. Unclosed and stray tags are tolerated.
"""

from __future__ import annotations

import functools
import html
import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.sources.tables import table

TRAINING_PAGES = 500
# Tags that do not end a block of text.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub "
             "sup time tt u var wbr img math mi mn mo mrow msub msup mfrac msqrt mtext".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown as text. Tags within the raw ones are no markup, so without an end tag they last to the page's end;
# the others are left out only up to an end tag.
RAW = "script|style|textarea|title|iframe"
HIDDEN = "noscript|template|svg|select|button|object|canvas"
# A quote opens a value only behind an equals sign; elsewhere it is a character like any other.
ATTRIBUTES = r"""(?>=\s*(?:"[^"]*"|'[^']*')|[^>])*+"""
TOKEN = re.compile(rf"<!--.*?(?:-->|$)|<(?P<raw>{RAW})(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|$)|<svg(?=[\s/]){ATTRIBUTES}(?<=/)>"
                   rf"|<(?P<hidden>{HIDDEN})(?=[\s/>]){ATTRIBUTES}>.*?</(?P=hidden)\s*>"
                   rf"|<!?[?]?(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9-]*)(?P<attributes>{ATTRIBUTES})>|<[!?][^>]*>", re.S | re.I)
OPEN_TAG = re.compile(r"\s*<[a-zA-Z/!?]")
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORD = re.compile(r"[a-z]+")
SPACE = re.compile(r"\s+")
BOILERPLATE, CONTENT = 0, 1
BITS = 12


class Block:
    __slots__ = ("text", "path", "linked", "key")

    def __init__(self, text: str, path: tuple[str, ...], linked: int, key: str | None):
        self.text, self.path, self.linked, self.key = text, path, linked, key


def blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order; ``key`` is the innermost ``data-label`` of a training page."""
    out: list[Block] = []
    stack: list[tuple[str, tuple[str, ...], str | None]] = [("", (), None)]
    held: list[str] = []
    linked = in_link = 0

    def close() -> None:
        nonlocal linked
        if text := SPACE.sub(" ", html.unescape("".join(held))).strip():
            out.append(Block(text, stack[-1][1], linked, stack[-1][2]))
        held.clear()
        linked = 0

    at = 0
    page = page or ""
    for m in TOKEN.finditer(page):
        if m.start() > at:
            held.append(page[at:m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            in_link = int(not m["end"]) if tag == "a" else in_link
            if tag == "br":
                held.append(" ")
            continue
        close()
        if m["end"]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        elif tag not in VOID and not m["attributes"].endswith("/"):
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and stack[-1][0] == tag:
                stack.pop()
            names = " ".join("".join(x) for x in NAMES.findall(m["attributes"])).lower()
            label = re.search(r'data-label="(\w+)"', m["attributes"])
            stack.append((tag, stack[-1][1] + (tag, *("." + w for w in WORD.findall(names))), label[1] if label else stack[-1][2]))
    held.append("" if OPEN_TAG.match(page, at) else page[at:])
    close()
    return out


@functools.lru_cache(100_000)
def _slot(name: str) -> int:
    h = 2166136261
    for c in name.encode():
        h = (h ^ c) * 16777619 & 0xFFFFFFFF
    return h % (1 << BITS)


def features(b: Block) -> list[int]:
    """Slots of the block's binary features."""
    n = len(b.text)
    names = {f"in {x}" for x in b.path}
    names |= {"last " + (next((x for x in reversed(b.path) if x[0] != "."), "")), f"size {min(n // 40, 6)}", "bias",
              f"links {4 * b.linked // max(n, 1)}", f"stops {min(sum(b.text.count(c) for c in '.!?'), 3)}",
              f"commas {min(b.text.count(','), 3)}", f"mark {b.text[0] in '©|»›'}"}
    return [_slot(x) for x in names]


class Field:
    """Weights of features per label and of label pairs."""

    def __init__(self):
        self.unary = np.zeros((1 << BITS, 2))
        self.pair = np.zeros((2, 2))

    def scores(self, page: list[list[int]]) -> np.ndarray:
        return np.array([self.unary[f].sum(0) for f in page])

    def fit(self, pages: list[tuple[list[list[int]], list[int]]], passes: int = 10, rate: float = 0.3) -> Field:
        """Gradient ascent on the log-likelihood of the label sequences, with marginals by forward and backward sums."""
        order = random.Random(3)
        for turn in range(passes):
            order.shuffle(pages)
            for page, labels in pages:
                s, n = self.scores(page), len(page)
                ahead, back = s.copy(), np.zeros_like(s)
                for i in range(1, n):
                    ahead[i] += np.logaddexp.reduce(ahead[i - 1][:, None] + self.pair, 0)
                for i in range(n - 2, -1, -1):
                    back[i] = np.logaddexp.reduce(self.pair + s[i + 1] + back[i + 1], 1)
                total = np.logaddexp.reduce(ahead[-1])
                step = rate / (1 + turn)
                change = np.eye(2)[labels] - np.exp(ahead + back - total)
                pairs = np.zeros((2, 2))
                for i in range(1, n):
                    pairs[labels[i - 1], labels[i]] += 1
                    pairs -= np.exp(ahead[i - 1][:, None] + self.pair + s[i] + back[i] - total)
                for f, g in zip(page, change):
                    self.unary[f] += step * g / 4
                self.pair += step * pairs / n
        return self

    def best(self, page: list[list[int]]) -> list[int]:
        """The most likely labels (Viterbi)."""
        if not page:
            return []
        (a, b), (c, d) = self.pair.tolist()
        s = self.scores(page).tolist()
        x, y = s[0]
        back = []
        for u, v in s[1:]:
            back.append((x + a < y + c, x + b < y + d))
            x, y = max(x + a, y + c) + u, max(x + b, y + d) + v
        label = int(y > x)
        out = [label]
        for step in reversed(back):
            label = int(step[label])
            out.append(label)
        return out[::-1]


def labelled_pages(n: int = TRAINING_PAGES, seed: int = 11) -> list[str]:
    """Made-up pages in varied layouts; ``data-label="content"`` marks the elements whose text is the article's."""
    r = random.Random(seed)
    syllables = "an ber co de el fa gra hin is jo ka lu men no or pe qui ra sol tur un ve wo xi ya zu".split()

    def phrase(k: int) -> str:
        return " ".join("".join(r.choices(syllables, k=r.randint(1, 4))) for _ in range(k))

    def prose(k: int) -> str:
        return " ".join(phrase(r.randint(1, 14)).capitalize() + r.choice(".....,!?") for _ in range(k))

    def box(kind: str) -> str:
        tags = {"menu": ("nav", "ul", "div"), "header": ("header", "div"), "footer": ("footer", "div"), "sidebar": ("aside", "div", "section"),
                "advert": ("div", "aside", "ins"), "notice": ("div", "section", "aside"), "comments": ("section", "div", "ol"), "form": ("form", "div"),
                "related": ("div", "section", "aside"), "share": ("div", "ul")}[kind]
        names = {"menu": ("nav", "menu", "navbar", "breadcrumb"), "header": ("header", "masthead", "top"), "footer": ("footer", "copyright", "legal"),
                 "sidebar": ("sidebar", "widget", "side"), "advert": ("ad", "ads", "advert", "sponsored", "promo", "banner"),
                 "notice": ("cookie", "notice", "consent", "alert", "popup", "newsletter"), "comments": ("comments", "comment", "replies", "discussion"),
                 "form": ("search", "login", "subscribe", "form"), "related": ("related", "more", "recommended"), "share": ("share", "social")}[kind]
        tag = r.choice(tags)
        name = f' {r.choice(("class", "id"))}="{r.choice(names)}"' if tag in ("div", "section", "ul", "ol", "ins") or r.random() < 0.5 else ""
        link = lambda: f'<a href="/x">{phrase(r.randint(1, 3))}</a>'
        if kind in ("menu", "share", "related"):
            body = "".join(f"<li>{link()}</li>" for _ in range(r.randint(2, 8)))
            body = body if tag in ("ul", "ol") else f"<ul>{body}</ul>"
        elif kind == "comments":
            each = r.choice(('<div class="comment"><p>{}</p></div>', "<p>{}</p>", "<li>{}</li>", "<div><b>x</b><p>{}</p></div>"))
            body = "".join(each.format(prose(r.randint(1, 4))) for _ in range(r.randint(1, 5)))
        elif kind == "footer":
            body = r.choice(("{}", "<p>{}</p>")).format(
                r.choice(("&copy; ", "")) + phrase(2) + r.choice((" &middot; ", " | ", " ")) + prose(r.randint(1, 3)))
        elif kind == "form":
            body = f"<label>{phrase(2)}</label><input><p>{prose(1)}</p>"
        else:
            body = r.choice(("{}", "<p>{}</p>", "<h3>" + phrase(2) + "</h3><p>{}</p>")).format(prose(r.randint(1, 4)))
        return f"<{tag}{name}>{body}</{tag}>"

    def listed() -> str:
        tag = r.choice(("ul", "ol"))
        item = r.choice((lambda: prose(1), lambda: phrase(r.randint(1, 6)), lambda: f'<a href="/x">{phrase(r.randint(1, 5))}</a>' + r.choice(("", " " + prose(1)))))
        return f"<{tag}>" + "".join(f"<li>{item()}</li>" for _ in range(r.randint(2, 6))) + f"</{tag}>"

    def tabled() -> str:
        row = lambda cell: "<tr>" + "".join(f"<{cell}>{r.choice((phrase(r.randint(1, 3)), str(r.randint(1, 9_999))))}</{cell}>" for _ in range(3)) + "</tr>"
        return f"<table>{row('th')}" + "".join(row("td") for _ in range(r.randint(1, 5))) + "</table>"

    def article() -> str:
        parts = [f"<h1>{phrase(r.randint(2, 9))}</h1>"] * (r.random() < 0.9)
        for _ in range(r.randint(1, 14)):
            text = prose(r.choice((1, 1, 2, 4, 9)))
            kind = r.random()
            if kind < 0.6:
                parts.append(f"<p>{text}</p>")
            elif kind < 0.64:
                parts.append(f"<p><b>{text}<br>")
            elif kind < 0.74:
                level = r.choice("22334456")
                parts.append(f"<h{level}>{phrase(r.randint(1, 5))}</h{level}>")
            elif kind < 0.82:
                parts.append(listed())
            elif kind < 0.85:
                parts.append(f"<blockquote>{text}</blockquote>")
            elif kind < 0.88:
                parts.append(tabled())
            elif kind < 0.9:
                parts.append(f"<pre><code>{phrase(2)} = {phrase(1)}({r.randint(1, 99)})\n{phrase(1)}</code></pre>")
            elif kind < 0.92:
                parts.append(f'<figure><img src="/x.png"><figcaption>{phrase(r.randint(2, 8))}</figcaption></figure>')
            elif kind < 0.94:
                parts.append("<dl>" + "".join(f"<dt>{phrase(2)}</dt><dd>{prose(1)}</dd>" for _ in range(r.randint(1, 3))) + "</dl>")
            else:
                parts.append(f'<div data-label="other">{box(r.choice(("advert", "related", "share", "notice", "form")))}</div>')
        if r.random() < 0.4:
            parts.append(f"<p>{phrase(r.randint(1, 6)).capitalize()}{r.choice('..!?')}</p>")
        return "".join(parts)

    shells = ("<article {}>", "<main {}>", '<div class="content" {}>', '<div id="article" {}>', '<div class="post" {}>',
              '<main><article {}>', '<div class="entry body" {}>', '<section class="story" {}>', "<div {}>")
    pages = []
    for _ in range(n):
        before = [box(k) for k in ("notice", "header", "menu", "advert", "form") if r.random() < 0.6]
        after = [box(k) for k in ("comments", "related", "sidebar", "advert", "footer", "notice") if r.random() < 0.6]
        shell = r.choice(shells)
        closing = "".join(f"</{t}>" for t in reversed(re.findall(r"<(\w+)", shell)))
        inner = [box("comments")] if r.random() < 0.15 else []
        top, end = ("<html><head><title>t</title></head><body>", "</body></html>") if r.random() < 0.8 else ("", "")
        pages.append(top + "".join(before) + shell.format('data-label="content"') + article()
                     + "".join(f'<div data-label="other">{x}</div>' for x in inner) + closing + "".join(after) + end)
    return pages


@functools.lru_cache(1)
def trained() -> Field:
    """The field fitted on the labelled pages; the same in every process."""
    pages = []
    for page in labelled_pages():
        found = blocks(page)
        pages.append(([features(b) for b in found], [int(b.key == "content") for b in found]))
    return Field().fit([p for p in pages if p[0]])


def main_text(page: str | None, field: Field) -> str:
    found = blocks(page)
    labels = field.best([features(b) for b in found])
    return "\n".join(b.text for b, label in zip(found, labels) if label == CONTENT)


def _texts(weights) -> object:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(x, weights.value) for x in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": texts, "n_chars": [len(x) for x in texts]})
    return run


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``."""
    weights = pages.sparkSession.sparkContext.broadcast(trained())
    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInPandas(
        _texts(weights), "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract(table(spark, folder, "pages"))
