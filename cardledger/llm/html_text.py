"""Main text of web pages by wrappers learned from pages of the same host."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.url_filter import host_of
from cardledger.sources.locations import write_and_reread

HOST_PAGES = 5
ALL_HOSTS = "*"

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that stand on lines of their own; all others are part of the text around them.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "dir",
          "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "frameset", "h1", "h2", "h3", "h4",
          "h5", "h6", "head", "header", "hgroup", "html", "legend", "li", "listing", "main", "menu", "nav", "ol",
          "optgroup", "option", "p", "plaintext", "pre", "search", "section", "summary", "table", "tbody", "td",
          "tfoot", "th", "thead", "title", "tr", "ul", "xmp"}
UNSEEN = {"head", "title", "script", "style", "noscript", "template", "iframe", "object", "svg", "math", "canvas",
          "video", "audio", "button", "select", "textarea", "fieldset", "dialog", "label", "rp"}
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
AROUND = {"nav", "footer", "aside", "menu", "form"}
# Blocks nested deeper than this share the slot of the one at this depth.
SLOT_DEPTH = 100
# Whole class names, ids and roles of parts of a page beside its article.
SIDE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
              "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal", "nav",
              "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo", "related", "replies",
              "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
              "ad-banner", "ad-container", "ad-slot", "ad-unit", "adsbygoogle", "comment-list", "comments-area",
              "cookie-banner", "cookie-consent", "cookie-notice", "disqus_thread", "footer-widgets", "main-menu",
              "main-nav", "main-navigation", "nav-menu", "page-footer", "related-articles", "related-posts",
              "search-form", "share-buttons", "site-footer", "site-header", "site-navigation", "social-links",
              "social-share", "widget-area"}
# Start tags that end an open element of the second set's names.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
# How names of reader comments begin.
COMMENT_NAME = re.compile(r"(?:comments?|commentlist|commentform|respond|disqus)(?![a-z])")
_NAME_WORD = re.compile(r"[a-z]+")


class PageBlocks(HTMLParser):
    """Cuts a page into blocks: ``(slot, side, in_article, text)`` in page order.

    A slot is the path of block elements with their classes that leads to a text. ``side``
    says that the path leaves the article: menus, footers, adverts, forms, comments and the
    like. A part that holds the page's main element or its only articles is not beside them,
    whatever its name, nor is a form with an article or most of the page's text, or a part
    whose name only begins like that of comments and that holds the page's title.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        # Open elements: tag, name in the slot ("" for inline ones), side parts around, in an article, unseen.
        # A side part has a number, below zero if its tag makes it one and above if its name does.
        self.open: list[tuple[str, str, frozenset[int], bool, bool]] = [("", "", frozenset(), False, False)]
        self.slot, self.text, self.blocks = "", [], []
        self.sides, self.around_main, self.around_articles = 0, frozenset(), []
        self.forms, self.comments = set(), set()  # side parts that may hold the article after all
        self.feed(html)
        self.close()
        self._end_block()
        self._settle_sides()

    def _settle_sides(self) -> None:
        """Replace the side parts around each block by whether it is beside the article."""
        length: Counter[int] = Counter()
        for _, sides, _, text in self.blocks:
            length.update(dict.fromkeys(sides & self.forms, len(text)))
        most = sum(len(text) for *_, text in self.blocks) / 2
        self.around_main |= {n for n in self.forms if length[n] > most}
        around = [sides - self.around_main for sides in self.around_articles]
        # If every article is in a side part, it may be a comment or the page's own: all texts count alike.
        unsure = frozenset() if not all(around) else frozenset(n for sides in around for n in sides if n > 0)
        self.blocks = [(slot, bool(sides - self.around_main - unsure), article and unsure.isdisjoint(sides), text)
                       for slot, sides, article, text in self.blocks]

    def _end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                _, _, sides, article, _ = self.open[-1]
                self.blocks.append((self.slot, sides, article, text))
            self.text = []

    def _enter(self) -> None:
        self.slot = "/".join(islice((name for _, name, *_ in self.open if name), SLOT_DEPTH))

    def _leave(self, depth: int) -> None:
        if any(name for _, name, *_ in self.open[depth:]):
            self._end_block()
            del self.open[depth:]
            self._enter()
        else:
            del self.open[depth:]

    def _end_head(self) -> None:
        """Close a head without an end tag, which ends where something begins that it cannot hold."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == "head":
                self._leave(depth)
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body" or self.open[-1][0] == "head" and tag not in IN_HEAD:
            self._end_head()
        if tag not in BLOCKS:
            if tag == "br":
                self.text.append(" ")
            elif tag == "hr":
                self._end_block()
            if tag not in VOID:
                _, _, sides, article, unseen = self.open[-1]
                self.open.append((tag, "", sides, article, unseen or tag in UNSEEN))
            return
        ends = CLOSES.get(tag, {"p"})
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] in ends:
                self._leave(depth)
                break
            if self.open[depth][1] and self.open[depth][0] not in ("p", *ends):
                break
        self._end_block()
        _, _, sides, article, unseen = self.open[-1]
        names = [v.lower() for k, v in attrs if k in ("class", "id", "role") and v]
        words = sorted({w for v in names for w in _NAME_WORD.findall(v)})
        if tag == "main":
            self.around_main |= sides
        if tag == "h1":
            self.around_main |= sides & self.comments
        if tag in ("article", "main"):
            self.around_articles.append(sides)
            self.around_main |= sides & self.forms
        elif len(sides) == SLOT_DEPTH:
            pass  # beside the article many times over
        elif tag in AROUND or tag == "header" and not article:
            self.sides += 1
            sides |= {-self.sides}
            if tag == "form":
                self.forms.add(-self.sides)
        elif tag not in ("html", "body"):
            words_of_names = [w for v in names for w in v.split()]
            if not SIDE_NAMES.isdisjoint(words_of_names) or any(map(COMMENT_NAME.match, words_of_names)):
                self.sides += 1
                sides |= {self.sides}
                if SIDE_NAMES.isdisjoint(words_of_names):
                    self.comments.add(self.sides)
        name = ".".join([tag, *words])
        self.open.append((tag, name, sides, article or tag in ("article", "main"), unseen or tag in UNSEEN))
        self._enter()

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                self._leave(depth)
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and not data.isspace():
            self._end_head()
        if not self.open[-1][4]:
            self.text.append(data)


def layout_of(slots: list[str]) -> dict:
    """The tree of a page's slots: every element name once below its parent, in page order."""
    tree: dict = {}
    for slot in slots:
        node = tree
        for name in slot.split("/"):
            node = node.setdefault(name, {})
    return tree


def match_trees(a: dict, b: dict) -> tuple[int, list[tuple[str, str]]]:
    """Simple tree matching: the largest order-keeping match of equal names, as pairs of paths.

    Children match if their tags are equal; their classes may differ, which counts less
    than a full match.
    """
    left, right = list(a), list(b)
    best = [[(0, [])] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, x in enumerate(left):
        for j, y in enumerate(right):
            found = max(best[i][j + 1], best[i + 1][j], key=lambda m: m[0])
            if x.split(".")[0] == y.split(".")[0]:
                inside, pairs = match_trees(a[x], b[y])
                score = best[i][j][0] + inside + (3 if x == y else 1)
                if score > found[0]:
                    below = [(f"{x}/{p}", f"{y}/{q}") for p, q in pairs]
                    found = (score, best[i][j][1] + [(x, y)] + below)
            best[i + 1][j + 1] = found
    return best[-1][-1]


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page its layout, and for each slot a hash of the texts there. Side parts do not count."""
    for batch in batches:
        layouts, slots, hashes = [], [], []
        for html in batch.column(1):
            texts: dict[str, xxhash.xxh64] = {}
            for slot, side, _, text in PageBlocks(html.as_py() or "").blocks:
                if not side:
                    texts.setdefault(slot, xxhash.xxh64()).update(text + "\n")
            layouts.append(json.dumps(layout_of(list(texts))))
            slots.append(list(texts))
            hashes.append([h.intdigest() - (1 << 63) for h in texts.values()])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(layouts, pa.string()), pa.array(slots, pa.list_(pa.string())),
             pa.array(hashes, pa.list_(pa.int64()))], ["host", "layout", "slots", "texts"])


def _alignments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name each slot of a layout after its counterpart in the host's most common layout."""
    for batch in batches:
        rows = []
        for scope, layout, common in zip(*[batch.column(i).to_pylist() for i in range(3)]):
            _, pairs = match_trees(json.loads(layout), json.loads(common))
            rows.extend((scope, layout, slot, place) for slot, place in pairs)
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns],
                                         ["scope", "layout", "slot", "place"])


def learn_wrappers(pages: DataFrame, host_pages: int = HOST_PAGES) -> DataFrame:
    """Per host, the slots that are template: ``host``, ``template`` (array of slots).

    ``pages`` has ``host`` and ``html``. All pages of a host are aligned by matching their slot
    trees with the host's most common one. A slot belongs to the template if its text is the
    same on every page that has it, and at least ``host_pages`` pages have it; the others hold
    content. Pages of a host that differ at most in their side parts count as one. A host
    with fewer than ``host_pages`` pages has too few to tell, and gets the template learned
    from the pages of all hosts.
    """
    profiles = write_and_reread(pages.select("host", "html").mapInArrow(
        _profiles, "host string, layout string, slots array<string>, texts array<bigint>").distinct(), "page-layouts")
    scoped = profiles.withColumn("scope", F.explode(F.array(F.col("host"), F.lit(ALL_HOSTS))))
    layouts = scoped.groupBy("scope", "layout").agg(F.count(F.lit(1)).alias("pages"))
    common = layouts.groupBy("scope").agg(
        F.max_by("layout", F.struct("pages", "layout")).alias("common"), F.sum("pages").alias("scope_pages"))
    enough = common.where((F.col("scope_pages") >= host_pages) | (F.col("scope") == ALL_HOSTS))
    places = write_and_reread(layouts.join(enough, "scope").select("scope", "layout", "common").mapInArrow(
        _alignments, "scope string, layout string, slot string, place string"), "aligned-slots")
    texts = (scoped.select("scope", "layout", F.explode(F.arrays_zip("slots", "texts")).alias("t"))
             .select("scope", "layout", F.col("t.slots").alias("slot"), F.col("t.texts").alias("text")))
    fixed = (texts.join(places, ["scope", "layout", "slot"]).groupBy("scope", "place")
             .agg(F.count(F.lit(1)).alias("pages"), F.min("text").alias("least"), F.max("text").alias("most"))
             .where((F.col("least") == F.col("most")) & (F.col("pages") >= host_pages)))
    template = (places.join(fixed, ["scope", "place"]).groupBy("scope").agg(F.collect_set("slot").alias("template")))
    hosts = common.where(F.col("scope") != ALL_HOSTS).select(
        F.col("scope").alias("host"),
        F.when(F.col("scope_pages") >= host_pages, F.col("scope")).otherwise(ALL_HOSTS).alias("scope"))
    return hosts.join(template, "scope").select("host", "template")


def main_text(html: str | None, template: set[str]) -> str:
    """The blocks of a page outside its template, one to a line.

    If the page marks an article, all of it counts and nothing else: what other pages
    repeat there, such as an author or a heading, is content.
    """
    blocks = [b for b in PageBlocks(html or "").blocks if not b[1]]
    own = [b for b in blocks if b[2]] or [b for b in blocks if b[0] not in template]
    return "\n".join(text for *_, text in own)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row of ``pages``.

    Menus, headers, footers, adverts, forms, comments and the like are left out, and so is
    what the wrapper of the page's host knows as template. White space within a block
    becomes one blank. A NULL or empty html, or a page without an article, gives an
    empty text; pages without a host form a host of their own.
    """
    picked = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                          host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))
    # Stored first: Spark then knows their size, and moves the pages only if they are many.
    wrappers = write_and_reread(learn_wrappers(picked), "wrappers")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), set(template or ()))
                     for html, template in zip(batch.column(2), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    id_type = pages.schema[id_col].dataType.simpleString()
    return (picked.join(wrappers, "host", "left").select("page_id", "url", "html", "template")
            .mapInArrow(run, f"page_id {id_type}, url string, text string"))
