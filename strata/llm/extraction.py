"""Main text of web pages, by a consensus on where each host keeps it.

Every page votes: the smallest container that holds its headline and running text,
leaving out links and boilerplate, gets the page's vote by its path of tags and
classes, with digits taken out.  The votes are summed per host in Spark, and each
page is then read again at its host's winning path.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.graph import use_checkpoints

#: Elements whose content is never text of the article.
HIDDEN = frozenset("script style noscript template head title nav header footer aside button select textarea label iframe svg canvas object dialog menu".split())
#: Elements that end a block of text where they start or end.
BLOCK = frozenset("address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe".split())
#: Containers that may hold an article.
CONTAINERS = frozenset("article main section div td body center".split())
#: Words in a class, id or role that mark other matter.
OTHER = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|share|social|related|recommend\w*|comments?|replies|reply|disqus|sidebar|side|menu|nav\w*|breadcrumbs?|header|footer|masthead|pagination|pager|widget|login|search|toolbar|tags)(?=$|[\s_-])", re.I)
#: Those of them that name matter which can outweigh a short article.
APART = re.compile(r"ads?$|advert|banner|sponsor|promo|cookie|consent|notice|alert|popup|modal|newsletter|related|recommend|comment|repl|disqus")
#: Names that tell how a page is laid out, not what the element holds.
STATE = re.compile(r"(?<![\w-])(?:has|with|no|without)-[\w-]+|[\w-]+-(?:open|closed|enabled|disabled)(?![\w-])", re.I)
#: A comment or a tag.  Quotes only count where a value begins, and what is never closed reaches to the end of the page,
#: so no part is read twice.
TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-z]))[^>]*+(?:>|\Z)
    |<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>]*+))*+)(?:>|\Z)""", re.S | re.I | re.X)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)(?:"|\Z)|'([^']*+)(?:'|\Z)|([^\s]*+)))?""")
NAMING = frozenset("class id role".split())
RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+(?:>|\Z)", re.I) for tag in RAW}
#: An element that closes an open one of the second kind when it starts.
CLOSES = {"li": {"li"}, "p": {"p"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
SPACE = re.compile(r"\s+")
#: Running text of fewer words doesn't widen the container: dates, bylines, labels.
FEW_WORDS = 10
#: Elements whose text belongs to an article even if it is short and stands right beside the container.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADINGS | frozenset("p blockquote pre".split())
#: How a short line about rights begins.
RIGHTS = re.compile(r"\W*(?:©|\(c\)|copyright\b|all rights reserved)", re.I)
#: Elements nested deeper count to the container at this depth, as in browsers.
MAX_DEPTH = 512
#: A page is read at its host's path if that holds this share of the running text in its own container.
HOST_SHARE = 0.8
#: Host paths are broadcast up to this many characters, and joined by shuffling beyond it.
BROADCAST_CHARS = 30_000_000
SALTS = 32


class Block(NamedTuple):
    """A block of text."""

    path: str  # of the containers around it
    text: str
    link: bool  # mostly link text
    headline: bool  # the page's main headline
    tag: str  # of the element that holds it


@dataclass
class Marked:
    """An element whose names, or a form whose tag, mark other matter."""

    header: bool  # marked as a header only
    apart: bool
    held: int = 0  # characters of running text
    headline: bool = False

    def hides(self, running: int) -> bool:
        """Whether its blocks are other matter, rather than an article in a marked wrapper or an article's headline."""
        if self.headline and self.header:
            return False
        return 2 * self.held <= running or self.apart and not self.headline


def read_blocks(html: str) -> list[Block]:
    """The page's text blocks in order, in time that grows with its length, however its markup is broken.

    Hidden elements give no blocks, nor do those marked as other matter unless they wrap most of the page's running text.
    """
    blocks, text, linked = [], [], [0, 0]
    stack: list[tuple[str, str, bool, tuple[Marked, ...]]] = [("", "", False, ())]  # tag, path, hidden, marked elements around
    at = links = running = 0
    headline = False
    opened: Counter[str] = Counter()

    def close_block() -> None:
        nonlocal running
        joined = SPACE.sub(" ", unescape("".join(text))).strip()
        if joined:
            link, marks = 2 * linked[1] > linked[0], stack[-1][3]
            blocks.append((Block(stack[-1][1], joined, link, headline and not link, stack[-1][0]), marks))
            if not link:
                running += len(joined)
                for mark in marks:
                    mark.held += len(joined)
                    mark.headline |= headline
        text.clear()
        linked[:] = [0, 0]

    def add(part: str) -> None:
        if part and not stack[-1][2]:
            text.append(part)
            linked[0] += len(part)
            linked[1] += len(part) * (links > 0)

    while token := TOKEN.search(html, at):
        add(html[at : token.start()])
        at = token.end()
        if not token[2]:
            continue
        tag, closing = token[2].lower(), bool(token[1])
        if tag in BLOCK:
            close_block()
            headline = tag == "h1" and not closing
        elif tag == "br":
            add(" ")
        if tag == "a":
            links = int(not closing)
        if closing:
            while opened[tag]:
                last = stack.pop()[0]
                opened[last] -= 1
                if last == tag:
                    break
        elif tag not in VOID and not token[3].endswith("/"):
            while stack[-1][0] in CLOSES.get(tag, ()):
                opened[stack.pop()[0]] -= 1
            names = " ".join(a or b or c for name, a, b, c in ATTRIBUTE.findall(token[3]) if name.lower() in NAMING).strip() if "=" in token[3] else ""
            path = stack[-1][1]
            if tag in CONTAINERS and len(stack) < MAX_DEPTH:
                path += "/" + tag + "".join("." + re.sub(r"\d+", "0", n) for n in names.split()[:2])
            own_header = tag == "header" and ("/article" in stack[-1][1] or "/main" in stack[-1][1])  # the article's own header
            other = names and tag not in ("html", "body", "article", "main") and OTHER.search(names) and OTHER.findall(STATE.sub("", names))
            hidden = stack[-1][2] or tag in HIDDEN and not own_header or bool(other) and tag not in BLOCK
            marks = stack[-1][3]
            if not hidden and (other or tag == "form") and len(stack) < MAX_DEPTH:
                words = [w.strip(" \t\n\r\f_-").lower() for w in other or ()]
                marks += (Marked(bool(words) and set(words) <= {"header", "headers"} and "site" not in names.lower(), any(APART.match(w) for w in words)),)
            if tag in RAW:  # its content isn't markup
                end = RAW_END[tag].search(html, at)
                at = end.end() if end else len(html)
            elif tag in BLOCK or tag in HIDDEN or tag in CONTAINERS or hidden != stack[-1][2]:
                stack.append((tag, path, hidden, marks))
                opened[tag] += 1
    add(html[at:])
    close_block()
    return [block for block, marks in blocks if not any(mark.hides(running) for mark in marks)]


def within(path: str, container: str) -> bool:
    return path == container or path.startswith(container + "/")


def running_text(blocks: list[Block], container: str = "") -> int:
    """Characters of running text in a container."""
    return sum(len(b.text) for b in blocks if not b.link and within(b.path, container))


def best_container(blocks: list[Block]) -> tuple[str, float]:
    """The smallest container that holds the headline and all running text but short fragments, and its score.

    An article element is never parted.
    """
    telling = [b.path for b in blocks if b.headline or not b.link and len(b.text.split()) >= FEW_WORDS]
    paths = telling or [b.path for b in blocks if not b.link] or [b.path for b in blocks]
    if not paths:
        return "", 0.0
    steps = os.path.commonprefix([path.split("/") for path in set(paths)])
    article = next((i for i, step in enumerate(steps) if step.split(".")[0] == "article"), len(steps))
    container = "/".join(steps[: article + 1])
    return container, float(running_text(blocks, container))


def article(blocks: list[Block], container: str) -> list[Block]:
    """The container's blocks, with short prose that stands right beside it.

    That is a heading before it or a paragraph before or after it, in an element around
    the container and not in one of its own.  Nothing is added to an article element.
    """
    inside = [i for i, b in enumerate(blocks) if within(b.path, container)]
    if not inside or re.search(r"/article(?![^./])", container):
        return [blocks[i] for i in inside]

    def beside(b: Block, before: bool) -> bool:
        return within(container, b.path) and not b.link and b.tag in (PROSE if before else PROSE - HEADINGS) and not RIGHTS.match(b.text)

    first, last = inside[0], inside[-1]
    while first and beside(blocks[first - 1], True):
        first -= 1
    while last + 1 < len(blocks) and beside(blocks[last + 1], False):
        last += 1
    kept = set(inside)
    return [b for i, b in enumerate(blocks) if i in kept or first <= i < inside[0] or inside[-1] < i <= last]


def host_of(url: Column) -> Column:
    """The lower-case host name without "www.", or an empty text."""
    host = F.regexp_extract(F.lower(url.cast("string")), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)", 1)
    return F.coalesce(host, F.lit(""))


def _votes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        found = [(host, *best_container(read_blocks(html or ""))) for host, html in zip(frame["host"], frame["html"])]
        yield pd.DataFrame(found, columns=["host", "path", "score"])


def host_paths(pages: DataFrame) -> DataFrame:
    """The container path with most votes for each host, one row per host."""
    votes = pages.select(host_of(F.col("url")).alias("host"), "html").mapInPandas(_votes, "host string, path string, score double").where("path <> ''")
    totals = votes.groupBy("host", "path").agg(F.count("*").alias("pages"), F.sum(F.log1p("score")).alias("score"))
    return totals.groupBy("host").agg(F.max(F.struct("pages", F.round("score", 3), "path"))["path"].alias("path"))


def _extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts = []
        for html, path in zip(frame["html"], frame["path"]):
            blocks = read_blocks(html or "")
            best, held = best_container(blocks)
            if not path or not any(within(b.path, path) for b in blocks) or running_text(blocks, path) < HOST_SHARE * held:
                path = best  # a page unlike the others of its host
            texts.append("\n\n".join(b.text for b in article(blocks, path)))
        yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": texts})


def main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of each page (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url`` and ``text``: the article's blocks in page order,
    parted by an empty line, with character references decoded and white space within
    a block turned into one space.  Null, empty and textless pages give an empty
    text.  Pages without a readable url share the host "".  A page whose own
    container holds clearly more than the host's winning path is read there.  Repeated rows and ids
    are treated one by one; further columns are ignored.
    """
    use_checkpoints(pages.sparkSession)
    paths = host_paths(pages).checkpoint()
    size = paths.agg(F.sum(F.length("host") + F.length("path"))).first()[0] or 0
    rows = pages.select("page_id", "url", "html").withColumn("host", host_of(F.col("url")))
    if size <= BROADCAST_CHARS:
        rows = rows.join(F.broadcast(paths), "host", "left")
    else:  # a large host's pages are spread over several tasks
        rows = rows.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)))
        rows = rows.join(paths.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))), ["host", "salt"], "left")
    return rows.select("page_id", "url", "html", "path").mapInPandas(_extract, "page_id long, url string, text string")
