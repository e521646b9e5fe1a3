"""Main text of web pages by maximum-scoring subsequence.

A page is a row of words and tags. Words score by the elements around them, with
weights learned from pages that mark their main text; tags cost a little. The
contiguous region with the highest sum holds the main text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starforge.llm.text import text_slices

#: Comments, elements whose content is no markup, and tags. Quotes belong to a tag only around a whole attribute value.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|object|canvas|textarea|title|xmp)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>=]|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME_PART = re.compile(r"[a-z]+|[A-Z][a-z]*")

#: Elements that begin a new block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre
    search section summary table tbody td tfoot th thead tr ul""".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that mark the main text.
MAIN = frozenset("article main".split())
#: Elements that never hold main text.
FURNITURE = frozenset("head nav aside footer menu dialog form button select fieldset search".split())
#: Parts of class, id and role names with the same meaning.
FURNITURE_NAMES = frozenset("""ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies disqus footer gdpr login menu modal nav navbar
    navigation newsletter notice notices pagination popup promo related reply replies respond search share sharing
    sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget""".split())
#: Words that say nothing about an element. Inside the marked main text, names must consist of these and the ones above.
NEUTRAL_NAMES = frozenset("""area bar block body box button buttons container content group inner item items label link
    links list outer panel post posts section slot wrap wrapper""".split())
#: Headers belong to the page unless they stand in the marked main text.
HEADERS = frozenset(["header", "masthead"])
#: Elements of these kinds can also stand around a whole page.
AROUND_PAGES = frozenset("form fieldset".split())
#: An element named like furniture holds the page if less than this share of its words stands outside all furniture.
REST = 0.1
#: What a tag costs; less than any word of main text gains.
TAG_COST = 0.01


def _wrappers(parts: list[tuple]) -> set[int]:
    """Elements that look like furniture but enclose the marked main text or nearly all words of the page."""
    sized = [(len(text.split()), main, furniture) for text, _, main, _, furniture in parts if text.strip()]
    wrappers: set[int] = set()
    while True:
        left, held, marked = 0, Counter(), Counter()
        for words, main, furniture in sized:
            outer = next((f for f in furniture if f not in wrappers), None)
            if outer is None:
                if main:
                    return wrappers
                left += words
            else:
                held[outer] += words
                marked[outer] += words * main
        largest = max(held, key=lambda f: (marked[f], held[f]), default=None)
        if largest is None or max(marked[largest], REST * held[largest]) <= left:
            return wrappers
        wrappers.add(largest)


def _named_like_furniture(tag: str, values: list[str], main: bool) -> bool:
    """Whether a tag or part of a name says furniture; inside main text the whole of a name must."""
    for name in (tag, *" ".join(values).split()):
        parts = {part.lower() for part in NAME_PART.findall(name)}
        if not FURNITURE_NAMES.isdisjoint(parts) and (not main or parts <= FURNITURE_NAMES | NEUTRAL_NAMES):
            return True
    return False


def page_parts(page: str) -> Iterator[tuple[str, frozenset | None, bool, bool]]:
    """Texts of a page in order: the text, names of its open elements, whether in marked main text, whether a block ended.

    Texts in page furniture are left out. A tag comes as an empty text.
    """
    parts: list[tuple] = []  # the last field has the places of the furniture around, None if it never holds main text
    open_elements: list[tuple[str, frozenset, bool, tuple | None]] = [("", frozenset(), False, ())]
    at = 0
    for found in MARKUP.finditer(page):
        _, around, main, furniture = open_elements[-1]
        if found.start() > at and furniture is not None:
            parts.append((page[at:found.start()], around, main, False, furniture))
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        block = tag in BLOCKS
        if found[2] or block:  # an end tag, or a block, which ends an open paragraph
            name = tag if found[2] else "p"
            for depth in range(len(open_elements) - 1, 0, -1):
                if open_elements[depth][0] == name:
                    del open_elements[depth:]
                    break
        _, around, main, furniture = open_elements[-1]
        if not found[2] and tag not in VOID:
            values = ["".join(value) for value in ATTRIBUTE.findall(found[4])] if "=" in found[4] else []
            names = {tag, *(part.lower() for part in NAME_PART.findall(" ".join(values)))}
            named = not FURNITURE_NAMES.isdisjoint(names) and _named_like_furniture(tag, values, main)
            main = main or tag in MAIN and not (furniture and named)  # a comment can be an article, too
            if furniture is not None and (tag in FURNITURE or tag not in MAIN and tag != "body" and (
                    named or not main and not HEADERS.isdisjoint(names))):
                wraps = not main and (tag in AROUND_PAGES or tag not in FURNITURE | HEADERS)
                furniture = (*furniture, found.start()) if wraps else None
            around = around | names - MAIN
            open_elements.append((tag, around, main, furniture))
        if furniture is not None:
            parts.append(("" if tag != "br" else " ", around, main, block, furniture))
    if at < len(page) and open_elements[-1][3] is not None:
        parts.append((page[at:], *open_elements[-1][1:3], False, open_elements[-1][3]))
    wrappers = _wrappers(parts) if any(part[4] for part in parts) else set()
    for text, around, main, ended, furniture in parts:
        if wrappers.issuperset(furniture):
            yield html.unescape(text), around, main, ended


def learn_weights(pages: list[str]) -> dict[str, float]:
    """Log-odds by element name that a word is main text, from pages that mark theirs; "" has the prior."""
    inside, outside = Counter(), Counter()
    for page in pages:
        parts = list(page_parts(page))
        if any(main for _, _, main, _ in parts):
            for text, around, main, _ in parts:
                for name in ("", *around):
                    (inside if main else outside)[name] += len(text.split())
    share = (inside[""] + 1) / (outside[""] + 1)
    return {"": max(1.0, math.log(share))} | {
        name: min(0.0, math.log((inside[name] + 1) / (outside[name] + 1) / share))
        for name in inside | outside if name}


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """Blocks of the best region, white space made single, joined by line feeds."""
    parts = list(page_parts(page or ""))
    marked = any(main and text.strip() for text, _, main, _ in parts)
    best = total = 0.0
    first = start = end = 0
    for place, (text, around, main, _) in enumerate(parts):
        words = len(text.split())
        if not words:
            total -= TAG_COST
        elif marked:
            total += words if main else -words
        else:
            total += words * max(-1.0, weights.get("", 1.0) + sum(weights.get(name, 0.0) for name in around))
        if total <= 0:
            total, start = 0.0, place + 1
        elif total > best:
            best, first, end = total, start, place + 1
    blocks, texts = [], []
    for text, _, main, ended in [*parts[first:end], ("", None, False, True)]:
        if ended:
            blocks.append(" ".join("".join(texts).split()))
            texts = []
        if main or not marked:
            texts.append(text)
    return "\n".join(block for block in blocks if block)


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                      html_column: str = "html", learning_pages: int = 2_000) -> DataFrame:
    """The id, url, ``text`` and ``n_chars`` (code points) of every page.

    Weights come from at most ``learning_pages`` pages, those with the smallest hashed
    ids. Null and empty pages have an empty text. Repeated rows and null ids are handled
    like others; an empty table gives no rows; other columns are not read.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    chosen = rows.select("id").where("id is not null").distinct().orderBy(F.xxhash64("id"), "id").limit(learning_pages)
    sample = rows.join(F.broadcast(chosen), "id").where("html is not null").select("html").collect()
    weights = learn_weights([r["html"] for r in sample])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = [main_text(page, weights) for page in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[id_column, url_column, "text", "n_chars"])

    kind = pages.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(extract, f"`{id_column}` {kind}, `{url_column}` string, text string, n_chars long")
