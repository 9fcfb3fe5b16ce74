"""Main text of web pages by line-block distribution."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from offerlab.llm.store import corpus_table

WINDOW_LINES, LINK_SHARE, ARTICLE_SHARE = 3, 0.5, 0.25
#: text inside these elements is never shown as prose
RAW = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe|object|select)\b[^>]*>"
                 r".*?(?:</\1\s*>|\Z)|<[!?][^>]*>", re.I | re.S)
TAG = re.compile(r"""<(/?)([a-zA-Z][\w:-]*)((?:"[^"<]*"|'[^'<]*'|[^"'>]++|["'])*+)>""")
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
             "span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: elements of page furniture; the first kind often wraps a whole page
WRAPPERS = set("form fieldset".split())
FURNITURE = WRAPPERS | set("head nav header footer aside menu dialog button".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
CONTENT = HEADINGS | {"html", "body", "main", "article"}
#: words in a class, id or role that mark menus, sidebars, notices, adverts, forms and comments
FURNITURE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar nav navbar navigation "
    "menu breadcrumb breadcrumbs header masthead footer cookie cookies consent gdpr notice alert popup modal dialog "
    "newsletter subscribe subscription signup login comment comments disqus reply replies respond responses share sharing "
    "social related recommended recommendations widget pagination pager toolbar search contentinfo complementary".split())
COMMENT_WORDS = set("comment comments disqus reply replies respond responses".split())
ADVERT_WORDS = set("ad ads advert adverts advertisement advertising sponsor sponsored".split())
#: words that also name topics or states: they mark furniture only as a name's last word, or before a word for a part of a page
TOPIC_WORDS = COMMENT_WORDS | set("social related share sharing search alert notice promotion consent subscription".split())
PART_WORDS = set("area bar block body box button buttons container content form icons inner item items link links list media "
                 "outer panel posts section slot thread wrap wrapper".split())
#: a marked wrapper is text if it holds a paragraph's length and this many times the text outside all marks
PARAGRAPH, WRAPPER_SHARE = 140, 20
#: longest line of a menu written as plain blocks
MENU_LINE = 25


def furniture_words(value: str) -> set[str]:
    """Words that mark page furniture among the names in a class, id or role."""
    found = set()
    for name in value.strip("\"'").split():
        words = [w.lower() for w in WORDS.findall(name) if not w.isdigit()]
        for i, word in enumerate(words):
            if word in FURNITURE_WORDS and (word not in TOPIC_WORDS or all(w in PART_WORDS | FURNITURE_WORDS for w in words[i + 1:])):
                found.add(word)
    return found


def furniture_kind(tag: str, attributes: str) -> str:
    """'firm' for hidden parts, adverts and comments, 'part' or 'wrapper' for other page furniture, else ''."""
    kind = "wrapper" if tag in WRAPPERS else "part" if tag in FURNITURE else ""
    if tag in ("html", "body", "main") or not attributes.strip(" /"):
        return kind
    for name, value in ATTRIBUTE.findall(attributes):
        if name.lower() == "hidden" or (name.lower() == "aria-hidden" and "true" in value.lower()):
            return "firm"
        words = furniture_words(value)
        if words & COMMENT_WORDS or (words & ADVERT_WORDS and tag not in CONTENT):
            return "firm"
        if words and tag not in CONTENT:
            kind = kind or "wrapper"
    return kind


@dataclass
class Mark:
    """An element of page furniture; ``depth`` counts open elements of its name."""

    tag: str
    kind: str
    region: int
    depth: int = 1
    titled: bool = False


@dataclass
class Line:
    """A line of a page: its weight is the length of its text outside links, its region the article or main element."""

    text: str
    weight: int
    region: int
    marks: tuple[Mark, ...]


def page_lines(html: str) -> list[Line]:
    """Lines of a page without markup, each with the page furniture it lies in; every block element starts a line.

    Headings weigh their whole text, as titles are often links. Outside articles, short
    plain blocks without a full stop weigh nothing, as menus are often written so.
    An element that never ends marks nothing.
    """
    html = RAW.sub("\n", html)
    lines: list[Line] = []
    marks: list[Mark] = []
    piece: list[str] = []
    regions: list[int] = []
    linked, link, region, count, block, at = 0, False, 0, 0, "", 0

    def end_line():
        nonlocal piece, linked
        text = " ".join(unescape("".join(piece)).split())
        if text:
            weight = len(text) if block in HEADINGS else max(0, len(text) - linked)
            menu = block == "div" and not region and len(text) <= MENU_LINE and text[-1] not in ".!?:;\"'"
            lines.append(Line(text, 0 if menu or weight < LINK_SHARE * len(text) else weight, region, tuple(marks)))
        piece, linked = [], 0

    for m in TAG.finditer(html):
        close, tag = bool(m[1]), m[2].lower()
        piece.append(html[at:m.start()])
        linked += (m.start() - at) * link
        at = m.end()
        if tag == "a":
            link = not close
        kind = "" if close or tag in VOID else furniture_kind(tag, m[3])
        if tag not in INLINE or kind or (close and any(k.tag == tag and k.depth == 1 for k in marks)):
            end_line()
        for i, mark in enumerate(marks):
            if mark.tag == tag:
                mark.depth += -1 if close else 1
                if not mark.depth:
                    del marks[i:]
                    break
        if kind:
            marks.append(Mark(tag, kind, region))
            lines.append(Line("", 0, region, tuple(marks)))
        elif not close and tag in ("h1", "article", "main"):
            for mark in marks:
                mark.titled = True
        if tag in INLINE or tag in VOID:
            continue
        block = "" if close else tag
        if tag in ("article", "main"):
            if not close:
                count += 1
                regions.append(region)
                region = region or count
            elif regions:
                region = regions.pop()
    piece.append(html[at:])
    end_line()
    for mark in marks:
        mark.kind = ""
    return lines


def lines_without_furniture(lines: list[Line]) -> list[Line]:
    """Lines outside page furniture, with one empty line in place of each marked element.

    A marked element that holds most of the text is a wrapper of the page, not furniture: its mark is dropped.
    """
    while True:
        outside, own, place = 0, {}, False
        for line in lines:
            line.marks = tuple(k for k in line.marks if k.kind)
            if not line.marks:
                outside += line.weight
                place = place or line.region > 0
            elif not any(k.kind == "firm" for k in line.marks[1:]):
                first = line.marks[0]
                own[id(first)] = (own.get(id(first), (0,))[0] + line.weight, first)
        weight, mark = max(own.values(), key=lambda x: x[0], default=(0, None))
        wraps = mark is not None and (mark.region or not place) and (
            weight > outside if mark.titled else mark.kind == "wrapper" and weight > max(PARAGRAPH, WRAPPER_SHARE * outside))
        if not wraps:
            break
        mark.kind = ""
    kept, last = [], None
    for line in lines:
        first = line.marks[0] if line.marks else None
        if first is None and line.text:
            kept.append(line)
        elif first is not None and first is not last:
            kept.append(Line("", 0, line.region, ()))
        last = first
    return kept


def main_text(html: str | None) -> str:
    """The text between the surges and dives of the line-block distribution.

    The distribution sums line weights over windows of lines. Windows do not cross the
    bounds of an article or main element. Within one, the text reaches from the first
    surge to the last dive, so lists of links at its ends go and those amid its text
    stay. Outside all of them, it reaches from the last window without text before the
    peak to the first one after it. The heaviest of these texts is returned, with every
    article of at least a quarter of its weight.
    """
    lines = lines_without_furniture(page_lines(html or ""))
    weights = np.array([line.weight for line in lines], np.int64)
    if not weights.any():
        weights = np.array([len(line.text) for line in lines], np.int64)
    regions = np.array([line.region for line in lines])
    texts = []
    for region in np.unique(regions):
        rows = np.flatnonzero(regions == region)
        total = np.concatenate(([0], np.cumsum(weights[rows])))
        width = min(WINDOW_LINES, len(rows))
        blocks = total[width:] - total[:-width]
        full, empty = np.flatnonzero(blocks), np.flatnonzero(blocks == 0)
        if not len(full):
            continue
        first, last = (full[0], full[-1]) if region else (blocks.argmax(),) * 2
        surge = int(max(empty[empty < first], default=-width)) + width
        dive = int(min(empty[empty > last], default=len(rows)))
        texts.append((int(total[dive] - total[surge]), int(region), rows[surge:dive]))
    most = max((weight for weight, _, _ in texts), default=0)
    chosen = [rows for weight, region, rows in texts if weight == most or (region and weight >= ARTICLE_SHARE * most)]
    return " ".join(lines[i].text for i in sorted(i for rows in chosen for i in rows) if lines[i].text)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add text (main text of the page) and n_chars (its code points) to ``pages``.

    Character references are decoded and white space inside a block becomes one space.
    Null, empty and text-free pages give an empty text.
    """
    read = pandas_udf(lambda pages: pages.map(main_text, na_action=None).astype(str), "string")
    return (pages.drop("text", "n_chars").withColumn("text", read(F.col(html_col)))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_main_text(corpus_table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")
