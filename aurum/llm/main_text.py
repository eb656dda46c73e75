"""Main text of web pages by composite text density.

A page is read into its element tree. Parts around an article (menus, forms, adverts, comments and the
like) are left out first, by tag or by a whole class name, id or role; one that holds the article itself or
most of the page's text is kept. Every other element gets a density: characters per tag,
lowered as links take up more of both. The element whose children's densities sum up highest is the
core of the article. The article is the `article` or `main` element around it if there is one; else it
is the core and every subtree as dense as the thinnest element on the way from the core up to the body.

A null, empty or text-free page gives an empty text. Tags may be left open or crossed. Repeated rows
stay repeated, and columns other than page_id, url and html are ignored, whatever their names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm.words import text_slices
from aurum.sources.tables import read_table

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<svg(?=[\s/])[^>]*/>
    |<(script|style|template|noscript|iframe|svg|title|textarea|select)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)
    |<[!?][^>]*>
    |<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""",
    re.S | re.I | re.X,
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr".split())
LEFT_OUT = frozenset("nav footer aside form button dialog menu".split())
ARTICLE = frozenset(("article", "main"))
# An element of the first kind ends at the start of another of its own group.
ENDS_BEFORE = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
HOLDS_OWN = frozenset("ul ol dl table div article main section body td th blockquote".split())
# Classes, ids and roles of parts around an article, as whole names with - for _.
AROUND = frozenset(
    """ad ads adbox advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disclaimer footer gdpr menu modal nav navbar navigation newsletter notice notices popup
    promo promoted related replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget
    ad-container ad-slot ad-unit comment-form comment-list comments-area cookie-banner cookie-consent cookie-notice
    main-menu main-navigation newsletter-signup related-articles related-posts search-form share-buttons site-footer
    site-navigation social-links social-share""".split()
)
# Names of a site's head; within an article they name its own head, and on a heading the heading.
HEAD = frozenset("header masthead site-header".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
FAR_LONGER = 5  # times the text outside a part from which the part is taken for the page's own content


def _seems_around(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in LEFT_OUT or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    names = {name for value in NAMED.findall(attributes) for name in value.strip("\"'").lower().replace("_", "-").split()}
    return not AROUND.isdisjoint(names) or not (in_article or tag in HEADINGS or HEAD.isdisjoint(names))


class Page:
    """Element tree of a page without the parts around an article.

    Elements are numbered in page order, so a parent comes before its children. `flow` holds the text in
    order with a line feed at each block's edge; element i covers flow[begin[i]:end[i]].
    """

    def __init__(self, html: str):
        self.tags, self.parents, self.begin, self.end = ["html"], [-1], [0], [0]
        self.flow: list[str] = []
        self.texts: list[tuple[int, int, bool]] = []  # element, characters, within a link
        self.open, self.links, self.articles = [0], 0, 0
        self.around: set[int] = set()  # elements that by tag or name stand around an article
        at = 0
        for found in MARKUP.finditer(html):
            self._text(html[at : found.start()])
            at = found.end()
            if tag := found[3]:
                (self._close if found[2] else self._start)(tag.lower(), found[4])
        self._text(html[at:])
        self._pop(0)
        if self.around:
            self._leave_out()

    def _text(self, text: str) -> None:
        if text:
            text = unescape(text) if "&" in text else text
            self.flow.append(text)
            if count := len(text.strip()):
                self.texts.append((self.open[-1], count, self.links > 0))

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE:
            self._end_open(("p",))
            self.flow.append("\n")
        if tag in VOID:
            return
        if tag in ENDS_BEFORE:
            self._end_open(ENDS_BEFORE[tag])
        if _seems_around(tag, attributes, self.articles > 0):
            self.around.add(len(self.tags))
        self.parents.append(self.open[-1])
        self.open.append(len(self.tags))
        self.tags.append(tag)
        self.begin.append(len(self.flow))
        self.end.append(len(self.flow))
        self.links += tag == "a"
        self.articles += tag in ARTICLE

    def _end_open(self, tags: tuple[str, ...]) -> None:
        """End the nearest open element of these tags, unless an element between may hold one of its own."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                return self._pop(depth)
            if tag in HOLDS_OWN:
                return None

    def _close(self, tag: str, _: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                return self._pop(depth)

    def _pop(self, depth: int) -> None:
        for element in reversed(self.open[depth:]):
            if self.tags[element] not in INLINE:
                self.flow.append("\n")
            self.end[element] = len(self.flow)
            self.links -= self.tags[element] == "a"
            self.articles -= self.tags[element] in ARTICLE
        del self.open[depth:]

    def _leave_out(self) -> None:
        """Empty the parts around the article, except those that hold it.

        A part holds it if `main` is inside, or an `article` with none or only far shorter ones outside. So
        does a part with most of the page's text and far more than all such parts leave, if it stands within
        the article or the page marks none. Text in links does not count. What is in a kept part is judged
        in turn.
        """
        size, has_main = len(self.tags), "main" in self.tags
        chars, mains, longest = [0] * size, [False] * size, [-1] * size
        for element, count, linked in self.texts:
            chars[element] += count * (not linked)
        part, in_main, in_article, own_longest = [0] * size, [False] * size, [False] * size, [-1] * size
        for i in range(1, size):
            above = self.parents[i]
            part[i] = i if i in self.around else part[above]
            in_main[i] = in_main[above] or self.tags[i] == "main"
            in_article[i] = in_article[above] or self.tags[i] in ARTICLE and i not in self.around and in_main[i] >= has_main
        clear = chars[:]  # text outside the parts within an element
        for i in range(size - 1, 0, -1):
            above = self.parents[i]
            if self.tags[i] in ARTICLE and in_article[i] and i not in self.around:
                mains[i] |= self.tags[i] == "main"
                longest[i] = max(longest[i], clear[i])
                own_longest[part[i]] = max(own_longest[part[i]], clear[i])
            chars[above] += chars[i]
            clear[above] += clear[i] * (i not in self.around)
            mains[above] |= mains[i]
            longest[above] = max(longest[above], longest[i])
        outside, outside_longest, gone = clear[0], own_longest[0], [False] * size
        for i in range(1, size):
            gone[i] = gone[self.parents[i]]
            if gone[i] or i not in self.around:
                continue
            most = 2 * chars[i] > chars[0] and chars[i] > FAR_LONGER * outside
            if mains[i] or longest[i] > max(-1, FAR_LONGER * outside_longest) or most and (in_article[i] or longest[0] < 0):
                outside += clear[i]
                outside_longest = max(outside_longest, own_longest[i], clear[i] if in_article[i] else -1)
            else:
                gone[i] = True
                self.flow[self.begin[i] : self.end[i]] = [""] * (self.end[i] - self.begin[i])
        self.texts = [text for text in self.texts if not gone[text[0]]]

    def densities(self) -> list[float]:
        """Composite text density of every element."""
        size = len(self.tags)
        chars, tags, link_chars, link_tags = [0] * size, [1] * size, [0] * size, [int(tag == "a") for tag in self.tags]
        for element, count, linked in self.texts:
            chars[element] += count
            link_chars[element] += count * linked
        for i in range(size - 1, 0, -1):
            for counts in (chars, tags, link_chars, link_tags):
                counts[self.parents[i]] += counts[i]
        share = link_chars[0] / max(1, chars[0])
        out = []
        for c, t, lc, lt in zip(chars, tags, link_chars, link_tags):
            if not c:
                out.append(0.0)
                continue
            base = log(c / max(1, c - lc) * lc + share * c + e)
            out.append(c / t * log(c / max(1, lc) * t / max(1, lt) + 1) / log(base + 1))
        return out

    def roots(self) -> list[int]:
        """Elements whose subtrees make up the article, in page order."""
        density = self.densities()
        sums = [0.0] * len(density)
        for i in range(1, len(density)):
            sums[self.parents[i]] += density[i]
        core = max(range(len(sums)), key=lambda i: (sums[i] or density[i], -i))
        path = [core]
        while self.parents[path[-1]] >= 0:
            path.append(self.parents[path[-1]])
        if around := [i for i in path if self.tags[i] in ARTICLE]:
            return around[-1:]
        least = min(density[i] for i in path)
        on_path, kept = set(path), {core}
        kept.update(i for i in range(1, len(density)) if i not in on_path and self.parents[i] in on_path - {core} and density[i] >= least > 0)
        return sorted(kept)


def main_text(html: str | None) -> str:
    """Text of a page's article: white space made single, blocks joined by one space."""
    if not html:
        return ""
    page = Page(html)
    return " ".join(" ".join("".join(page.flow[page.begin[i] : page.end[i]]).split()) for i in page.roots()).strip()


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, pieces in text_slices(batch.column("html")):
                texts = pa.array([main_text(html) for html in pieces.to_pylist()], pa.string())
                rest = [batch.column(name).slice(at, len(pieces)) for name in ("page_id", "url")]
                yield pa.record_batch([*rest, texts], names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
