"""Extracts the main text of web pages with wrappers inferred from each host's pages.

A wrapper is a regular expression without alternatives over the elements of a
host's pages.  Pages are aligned with it one after the other: what only some
pages have becomes optional, what recurs or changes places becomes a repeated
group, and every element with text becomes a slot.  Slots whose text belongs to
the article are then read from every page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.session import materialize
from runnel.sources.tables import read_table

# Elements inside a block of text; all others begin and end one.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span strike strong "
    "sub sup time tt u var".split()
)
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are never part of an article.
OUTSIDE = frozenset(
    "aside button canvas datalist dialog footer form head iframe label math menu nav noscript object option script select style "
    "svg template textarea title".split()
)
# Words in an element's class or id, or its role, that mark it as something else than the article.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disclaimer disqus footer masthead menu modal nav navbar navigation newsletter notice notices "
    "pager pagination popup promo promoted recommended related reply respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
# The element that holds an article where there is one.
ARTICLE = frozenset(("article", "main"))
# Elements that end when one of these begins beside them.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

FLUSH = 50_000  # elements whose facts a task holds before it hands them on
BROADCAST = 10_000  # most hosts whose slots are sent to every task
SALT = 32  # tasks that share a host's pages where slots are joined by a shuffle


class Element(NamedTuple):
    """An open element: its place in the wrapper, whether it lies outside or inside an article, and the children met."""

    node: int
    tag: str
    outside: bool
    inside: bool
    children: dict[int, str]


def _node(parent: int, label: str) -> int:
    return int.from_bytes(blake2b(f"{parent} {label}".encode(), digest_size=8).digest(), "big", signed=True)


def _label(tag: str, names: dict[str, str | None]) -> str:
    """What elements are aligned by: the tag and the first word of its class or id, without numbers."""
    name = (names.get("class") or names.get("id") or "").split()
    return tag + ("." + re.sub(r"\d+", "", name[0]).strip("-_") if name else "")


def _marked(names: dict[str, str | None]) -> bool:
    if "hidden" in names:
        return True
    words = " ".join(names.get(k) or "" for k in ("class", "id", "role")).split()
    parts = (re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", word).lower()) for word in words)
    return any(not {"no", "has", "with", "without"} & set(part) and MARKS & set(part) for part in parts)


class Page(HTMLParser):
    """One page as text blocks and as the elements that hold them.

    ``blocks`` has ``(node, text, linked characters)`` for each block that may
    belong to an article, and ``elements`` what ``Wrapper.align`` needs.
    """

    def __init__(self, html: str | None) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str, int]] = []
        self.elements: dict[int, list] = {0: [-1, "page", False, False, set(), False]}
        self.text: list[str] = []
        self.linked, self.in_link, self.has_article = 0, False, False
        self.open = [Element(0, "", False, False, {})]
        self.feed(html or "")
        self.close()
        self.end_block()

    def end_block(self) -> None:
        at = self.open[-1]
        if self.text and not at.outside:
            text = " ".join("".join(self.text).split())
            if text:
                self.blocks.append((at.node, text, self.linked))
        self.text, self.linked = [], 0

    def handle_data(self, data: str) -> None:
        if not self.open[-1].outside:
            self.text.append(data)
            if self.in_link:
                self.linked += len(data)

    def leave(self, tags: set[str] | frozenset[str]) -> None:
        """Close open elements as long as they have one of these tags."""
        while self.open[-1].tag in tags:
            self.open.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.in_link = self.in_link or tag == "a"
            return
        if tag in VOID:
            if tag == "hr":
                self.end_block()
            elif tag == "br":
                self.text.append(" ")
            return
        self.end_block()
        self.leave({"p"} | ENDS.get(tag, set()))
        if tag == "body" or tag in ARTICLE:
            self.leave({"head", "title", "noscript"})
        parent, names = self.open[-1], dict(attrs)
        is_article = tag in ARTICLE and not parent.outside
        frame = is_article or tag in ("html", "body")  # their classes describe the whole page
        outside = parent.outside or tag in OUTSIDE or (tag == "header" and not parent.inside) or (not frame and _marked(names))
        label = _label(tag, {} if frame else names)
        node = _node(parent.node, label)
        # Siblings that come before, and whether the element comes again under one parent.
        facts = self.elements.setdefault(node, [parent.node, label, outside, is_article or parent.inside, set(), False])
        facts[4].update(parent.children)
        facts[5] = facts[5] or node in parent.children
        parent.children[node] = label
        self.has_article = self.has_article or is_article
        self.open.append(Element(node, tag, outside, is_article or parent.inside, {}))

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.in_link = self.in_link and tag != "a"
        elif any(e.tag == tag for e in reversed(self.open)):
            self.end_block()
            while self.open.pop().tag != tag:
                pass


class Wrapper:
    """What pages of one host have in common, for each element."""

    def __init__(self) -> None:
        self.nodes: dict[int, list] = {}

    def align(self, page: Page) -> None:
        """Widen the wrapper so that it also matches ``page``."""
        whole = hash_text("\n".join(text for _, text, _ in page.blocks))
        for node, (parent, label, outside, inside, before, again) in page.elements.items():
            known = self.nodes.get(node)
            if known is None:
                known = self.nodes[node] = [parent, label, outside, inside, set(), False, 0, 0, 0, 0, None, None, None, None]
            known[4] |= before
            known[5] |= again
            known[6] += 1
            known[7] += page.has_article
        for node, text, linked in page.blocks:
            known = self.nodes[node]
            known[8] += len(text)
            known[9] += linked
            for at, value in ((10, hash_text(text)), (12, whole)):  # the least and the greatest
                known[at] = value if known[at] is None else min(known[at], value)
                known[at + 1] = value if known[at + 1] is None else max(known[at + 1], value)


def hash_text(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


_FACTS = (
    "host string, node long, parent long, label string, outside boolean, inside boolean, before array<long>, again boolean, "
    "pages long, beside long, chars long, linked long, low long, high long, page_low long, page_high long"
)


def _align_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Wrappers of the task's pages; pages of one host in other tasks add to theirs afterwards."""
    wrappers: dict[str, Wrapper] = {}

    def facts() -> pd.DataFrame:
        rows = [(host, node, *f[:4], list(f[4]), *f[5:]) for host, w in wrappers.items() for node, f in w.nodes.items()]
        frame = pd.DataFrame(rows, columns=[field.split()[0] for field in _FACTS.split(", ")])
        return frame.astype(dict.fromkeys(["low", "high", "page_low", "page_high"], "Int64"))

    held = 0
    for batch in batches:
        for host, html in zip(batch.host, batch.html):
            wrapper = wrappers.setdefault(host, Wrapper())
            held -= len(wrapper.nodes)
            wrapper.align(Page(html))
            held += len(wrapper.nodes)
            if held > FLUSH:
                yield facts()
                wrappers, held = {}, 0
    if wrappers:
        yield facts()


def page_host(url: Column) -> Column:
    """The lower-cased host of a URL, empty without one."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1)), F.lit(""))


def infer_slots(pages: DataFrame) -> DataFrame:
    """The elements of each ``host``'s wrapper, with ``keep``: whether their text belongs to the article.

    That is text inside an article element, apart from menus, forms, comments
    and so on in it.  On pages without such an element it is text that is mostly
    unlinked and differs between pages that differ.
    """
    facts = pages.select(page_host(F.col("url")).alias("host"), "html").mapInPandas(_align_pages, _FACTS)
    same = lambda name: F.any_value(name).alias(name)
    each = facts.groupBy("host", "node").agg(
        *(same(name) for name in ("parent", "label", "outside", "inside")),
        F.array_distinct(F.flatten(F.collect_set("before"))).alias("before"),
        F.max("again").alias("again"),
        *(F.sum(name).alias(name) for name in ("pages", "beside", "chars", "linked")),
        *(F.min(name).alias(name) for name in ("low", "page_low")),
        *(F.max(name).alias(name) for name in ("high", "page_high")),
    )
    differs = (F.col("low") != F.col("high")) | (F.col("page_low") == F.col("page_high"))
    alone = (2 * F.col("beside") < F.col("pages")) & (2 * F.col("linked") < F.col("chars")) & differs
    return each.withColumn("keep", ~F.col("outside") & F.col("low").isNotNull() & (F.col("inside") | F.coalesce(alone, F.lit(False))))


def _expression(key: tuple[str], elements: pd.DataFrame) -> pd.DataFrame:
    """A host's wrapper as text."""
    facts = {e.node: e for e in elements.itertuples()}
    children: dict[int, list] = {}
    for e in facts.values():
        children.setdefault(e.parent, []).append(e)

    def written(e) -> str:
        inner = ("#text" if e.chars else "") + sequence(e.node, e.pages)
        return f"<{e.label}>{inner}</>"

    def sequence(parent: int, pages: int) -> str:
        """Children in page order; those that come both before and after each other form a repeated group."""
        left, groups, out = sorted(children.get(parent, []), key=lambda e: e.label), [], []
        while left:
            groups.append([left.pop(0)])
            for member in groups[-1]:  # grows while it is read
                mixed = {e.node for e in left if e.node in member.before and member.node in e.before}
                groups[-1] += [e for e in left if e.node in mixed]
                left = [e for e in left if e.node not in mixed]
        while groups:
            later = lambda group: sum(o.node in e.before for other in groups if other is not group for o in other for e in group)
            group = min(groups, key=later)
            groups = [g for g in groups if g is not group]
            first = group[0]
            if len(group) > 1:
                out.append("(" + "".join(written(e) + "?" for e in group) + ")+")
            else:
                sign = "*" if first.again and first.pages < pages else "+" if first.again else "?" if first.pages < pages else ""
                out.append(f"({written(first)}){sign}" if sign else written(first))
        return "".join(out)

    return pd.DataFrame({"host": [key[0]], "wrapper": [sequence(0, facts[0].pages)]})


def host_wrappers(slots: DataFrame) -> DataFrame:
    """``host`` and ``wrapper``, the expression that its pages match, from ``infer_slots``."""
    return slots.groupBy("host").applyInPandas(_expression, "host string, wrapper string")


def _read_slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = []
        for html, kept in zip(batch.html, batch.kept):
            slots = set() if kept is None else set(kept)
            texts.append("\n".join(text for node, text, _ in Page(html).blocks if node in slots))
        yield batch[["page_id", "url"]].assign(text=texts)


def extract_text(pages: DataFrame, broadcast: int = BROADCAST) -> DataFrame:
    """``page_id``, ``url`` and ``text``: the article of each page, a line for each block of text.

    Character references are decoded, white space inside a block becomes one
    space, and menus, headers, footers, sidebars, notices, adverts, forms, scripts
    and comments are left out.  Nothing else is, however long the page.  Null and
    empty pages have an empty text.  Pages without a host share a wrapper.  Repeated
    rows come out as often as they go in.  Other columns are ignored.
    """
    slots = infer_slots(pages).where("keep")
    slots = materialize(slots.groupBy("host").agg(F.collect_set("node").alias("kept")))
    rows = pages.select("page_id", "url", "html", page_host(F.col("url")).alias("host"))
    if slots.count() <= broadcast:
        found = rows.join(F.broadcast(slots), "host", "left")
    else:
        copies = slots.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALT - 1))))
        salted = rows.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALT)).cast("int"))
        found = salted.join(copies, ["host", "salt"], "left")
    return found.select("page_id", "url", "html", "kept").mapInPandas(_read_slots, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page and its length; see ``extract_text``."""
    texts = extract_text(read_table(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
