"""Main text of web pages by a site style tree.

Pages of one host share a template. Merging their element trees gives a style tree whose branches
are paths of tags with their classes, such as ``body > div.notice``. A branch that looks and reads
the same on most pages is template; one whose children (presentation) and words (content) differ
from page to page is what readers came for. The importance of a branch is the normalised entropy of
both over the host's distinct pages, and branches of low importance are cut from every page. Copies
of a page, equal in text and elements, count once: they say nothing about what is template.

What HTML itself marks as no part of an article (menus, footers, forms, hidden parts, and the usual
class names of adverts, notices and comments) is left out before, so that also sites of a single
page come out clean. A class name or id marks a part only as a whole: ``site-footer`` does,
``has-sidebar`` doesn't. ``article`` and ``main`` elements, what they hold and what holds them are
never cut. Where they hold a page's main text, only their text counts; a teaser card beside a longer
text doesn't hide it. An article inside a marked part, such as a form around the whole page, counts
unless it is as short as a teaser and the page has more to read.

Defined results: a NULL or empty html gives the empty text; pages without a readable host, and
hosts with fewer than ``min_pages`` distinct pages, are cleaned by their markup alone.
"""

from __future__ import annotations

import html
import re
import zlib

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.rows import map_slices

# Elements whose text is never shown as text, not even that of an article inside.
DROPPED = set("""head script style noscript template button select textarea svg iframe object canvas
    audio video math datalist""".split())
# Elements that are no part of an article, though they may be wrapped around one.
ASIDE = set("nav aside footer form dialog menu".split())
# Words that mark such parts where a class name or id consists of them and of words for places and
# kinds of boxes, and ARIA roles that do.
MARKS = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie
    cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe signup
    sidebar menu nav navbar navigation breadcrumb breadcrumbs pagination pager masthead footer
    comment comments disqus respond replies share sharing social related recommended widget toolbar
    login search""".split())
BOXES = set("""area bar block body bottom box btn button buttons col column container content div fixed
    footer form global group header icons inner item items left lg line links list main md message
    mobile page panel post posts primary right secondary section site slot sm sticky text the title
    top unit wrap wrapper""".split())
ROLES = set("navigation banner contentinfo complementary search form alert dialog menu".split())
BLOCKS = set("""address article blockquote body center dd details div dl dt fieldset figcaption figure
    footer h1 h2 h3 h4 h5 h6 header hr html legend li main ol p pre section summary table tbody
    tfoot thead tr ul caption""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SPACED = {"br", "td", "th"}
# Start tags that end an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SHARES = 64
TEASER = 200  # characters that a teaser, or a stray line beside an article, stays below
SHOWN, MARKED, HIDDEN = range(3)

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|iframe)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attrs>(?:[^\"'>]|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/][^>]*+>", re.I | re.S)
_ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


def _is_mark(name: str) -> bool:
    """Whether a class name or id, as a whole, names a part that is not the article."""
    parts = {p.lower() for p in _NAME_PARTS.findall(name) if not p.isdigit()}
    return not MARKS.isdisjoint(parts) and parts <= MARKS | BOXES


def _element(tag: str, attrs: str, inside: bool) -> tuple[str, int]:
    """An element's name in the style tree, and whether its markup shows, marks or hides it."""
    state = HIDDEN if tag in DROPPED else \
        MARKED if tag in ASIDE or (tag == "header" and not inside) else SHOWN
    if not attrs.strip(" /"):
        return tag, state
    values = {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "")
              for m in _ATTRIBUTE.finditer(attrs)}
    if tag not in ("body", "html"):
        names = " ".join(values.get(a, "") for a in ("class", "id")).split()
        if tag not in ("article", "main") and (
                "hidden" in values or values.get("aria-hidden") == "true"
                or _HIDDEN.search(values.get("style", ""))):
            state = HIDDEN
        elif values.get("role") in ROLES or any(map(_is_mark, names)):
            state = max(state, MARKED)
    return ".".join([tag, *sorted(values.get("class", "").split())]), state


class Page:
    """Text blocks of a page and, per branch of its tree, digests of its look and its words."""

    def __init__(self, source: str, cut: frozenset[int] = frozenset()):
        self.look: dict[int, int] = {}
        self.words: dict[int, int] = {}
        # Texts, each with the number of its article: 0 outside, negative in a marked part.
        self.blocks: list[tuple[str, int]] = []
        self.articles = 0
        self.core: set[int] = set()  # branches of articles, of their contents and ancestors
        self.cut, self.parts = cut, []
        # Open elements: tag, branch, state, article.
        self.open: list[tuple[str, int, int, int]] = [("", 0, SHOWN, 0)]
        at = 0
        for m in _MARKUP.finditer(source):
            self._text(source[at:m.start()])
            at = m.end()
            if m["tag"]:
                tag = m["tag"].lower()
                if tag in BLOCKS:
                    self._flush()
                elif tag in SPACED:
                    self.parts.append(" ")
                if m["end"]:
                    self._close({tag})
                else:
                    self._start(tag, m["attrs"])
        self._text(source[at:])
        self._flush()

    def _text(self, text: str) -> None:
        if text and not self.open[-1][2]:
            self.parts.append(text)

    def _flush(self) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split()) if self.parts else ""
        self.parts = []
        if text:
            self.blocks.append((text, self.open[-1][3]))
            data = text.encode("utf-8", "replace")
            for branch in {e[1] for e in self.open[1:]}:
                self.words[branch] = zlib.crc32(data, self.words.get(branch, 0))

    def _close(self, tags: set[str], within: set[str] = frozenset()) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in tags:
                del self.open[k:]
                return
            if self.open[k][0] in within:
                return

    def _start(self, tag: str, attrs: str) -> None:
        if tag in ENDS:
            self._close(ENDS[tag], {"ul", "ol", "dl", "table", "select"})
        elif tag in BLOCKS:
            self._close({"p"}, {"table", "button"})
        _, parent, state, article = self.open[-1]
        name, own = _element(tag, attrs, article != 0)
        if state == SHOWN:
            self.look[parent] = zlib.crc32(name.encode(), self.look.get(parent, 0))
        if tag in VOID:
            return
        branch = zlib.crc32(f"{parent}>{name}".encode())
        if tag in ("article", "main") and state != HIDDEN:
            # Only inside a marked part does an article's own name tell, as that of a comment.
            if state == SHOWN or own == SHOWN:
                if state == MARKED or not article:
                    self.articles += 1
                    article = self.articles if state == SHOWN else -self.articles
                self.core.update(e[1] for e in self.open[1:])
                state = own = SHOWN
        if article:
            self.core.add(branch)
        self.open.append((tag, branch, max(
            state, own, MARKED if branch in self.cut else SHOWN), article))

    def digest(self) -> int:
        """Equal for pages with the same elements and text."""
        return xxhash.xxh3_64_intdigest(repr((self.look, self.words)).encode()) - (1 << 63)

    def text(self) -> str:
        """The blocks inside articles where these hold the main text, or else all."""
        size: dict[int, int] = {}
        for block, article in self.blocks:
            size[article] = size.get(article, 0) + len(block)
        outside = size.pop(0, 0)
        outside = outside if outside >= TEASER else 0
        most = max([outside, *(n for a, n in size.items() if a > 0)])
        counted = {a for a, n in size.items() if a > 0 or n >= TEASER or n > most}
        if not counted or outside > max(size[a] for a in counted):
            counted.add(0)
        return "\n\n".join(b for b, article in self.blocks if article in counted)


def style_tree(pages: DataFrame) -> DataFrame:
    """host, branch, pages, core (whether it is, holds or lies in an article) and the importance of
    every branch of every host's style tree, over the host's distinct pages."""

    def branches(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for host, source in zip(*(batch.column(c).to_pylist() for c in ("host", "html"))):
            page = Page(source)
            digest = page.digest()
            rows += [(host, digest, b, page.look.get(b, 0), w, b in page.core)
                     for b, w in page.words.items()]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate(
                (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()))],
            ["host", "page", "branch", "look", "words", "core"])

    seen = map_slices(pages.where("host is not null").select("host", "html"), branches,
                      "host string, page bigint, branch bigint, look bigint, words bigint, "
                      "core boolean").distinct()
    # Counts per variant first, so that a host with many pages is summed in its tasks.
    variants = seen.select("host", "branch", "core", F.explode(F.array(
        F.struct(F.lit("look").alias("kind"), F.col("look").alias("variant")),
        F.struct(F.lit("words").alias("kind"), F.col("words").alias("variant")))).alias("v")) \
        .groupBy("host", "branch", "v").agg(
            F.count("*").alias("n"), F.max("core").alias("core"))

    def entropy(kind: str):
        n = F.when(F.col("v.kind") == kind, F.col("n"))
        total = F.sum(n)
        return (F.log(total) - F.sum(n * F.log(n)) / total) / F.log(F.greatest(total, F.lit(2)))

    return variants.groupBy("host", "branch").agg(
        F.sum(F.when(F.col("v.kind") == "words", F.col("n"))).alias("pages"),
        F.max("core").alias("core"),
        (0.1 * entropy("look") + 0.9 * entropy("words")).alias("importance"))


def extract_text(pages: DataFrame, threshold: float = 0.2, min_pages: int = 5) -> DataFrame:
    """page_id, url and the main text of every page."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
                        F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"))
    # One short list per host: the branches of its template. It is repeated for each of SHARES
    # parts of a host's pages, so that the pages of a large host don't meet in one task.
    cuts = style_tree(rows).where(~F.col("core") & (F.col("pages") >= min_pages)
                                  & (F.col("importance") < threshold)) \
        .groupBy("host").agg(F.collect_list("branch").alias("cut")) \
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    rows = rows.withColumn("share", F.pmod(F.xxhash64("page_id", "url"), F.lit(SHARES)).cast("int"))

    def clean(batch: pa.RecordBatch) -> pa.RecordBatch:
        text = [Page(source, frozenset(cut or ())).text() for source, cut in
                zip(*(batch.column(c).to_pylist() for c in ("html", "cut")))]
        return pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(text, pa.string())],
            ["page_id", "url", "text"])

    return map_slices(rows.join(cuts, ["host", "share"], "left").select("page_id", "url", "html", "cut"),
                      clean, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet")).withColumn(
        "n_chars", F.length("text").cast("bigint"))
