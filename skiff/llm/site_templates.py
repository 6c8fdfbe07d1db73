"""Main text of web pages, with the site's template removed.

Menus, notices, footers and the like are the parts of a page that its site repeats. Every
container element's subtree is hashed, and subtrees that many pages of a host share are deleted.
Pages of the same text count once there: copies of a page under several addresses repeat its content
too, and only what recurs on pages that otherwise differ is the site's. What a page says about its own parts helps where a part is
new or rare: elements named as navigation, advert, form, comments and so on go as well, and if
the page marks its article, the text comes from there. Paragraphs and headings within the article
are never deleted for being repeated, since copies of an article repeat them too.

Defined results: a null or empty page, or one without text, gives an empty text. Unclosed,
misnested and stray tags are read as browsers do, near enough for text. A page without a host
shares one with all such pages. Rows of equal id and host are pages of their own.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.llm.common import broadcast_if_small, stored
from skiff.sources.tables import read_table

#: A subtree is part of the template if at least this many pages of the host, of different texts, have it.
PAGES = 5
#: Lists of template parts up to this many pages are sent to every task.
BROADCAST_PAGES = 1_000_000

#: Comments, declarations and tags. A quotation mark opens a value only right after an equals sign; what never closes ends with the page.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>=]*(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*)*)(?:>|\Z)""", re.S
)
ATTRIBUTE = re.compile(r"""([^\s=/>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template".split())
CONTAINERS = frozenset("article aside details dialog div dl fieldset figure footer form header main menu nav ol section table ul".split())
BLOCKS = CONTAINERS | frozenset(
    "address blockquote body caption center dd dt figcaption h1 h2 h3 h4 h5 h6 head hgroup hr html li p pre search summary tbody td tfoot th thead tr".split()
)
#: Elements that an opening tag closes, up to the nearest container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that are never main text, and the names by which others say so.
CHROME = frozenset("aside button dialog footer form head menu nav search select svg".split()) | RAW
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead menu
    nav navbar navigation newsletter notice notices pager pagination popup promo promoted related share sharing sidebar skip social
    sponsor sponsored subscribe toolbar widget""".split()
)


#: Parts that may stand beside those names in the name of such an element, as in ``site-footer`` or ``ad-slot``.
GENERIC = frozenset(
    """area article articles bar bottom box button buttons container content form global header inner item items left link links list main
    outer page policy post posts primary right secondary section side site slot top unit wrap wrapper""".split()
)
KEEP, DOUBTFUL, DROP = 0, 1, 2


def _judged(tag: str, attributes: str, in_article: bool) -> int:
    """What an element's name and attributes say: main text, none, or a name like ``related-work`` that leaves it open."""
    if tag in CHROME or (tag == "header" and not in_article):
        return DROP
    if tag in ("html", "body", "article", "main") or not attributes:
        return KEEP
    verdict = KEEP
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "role" and value in ROLES):
            return DROP
        if name in ("class", "id"):
            for parts in (set(re.findall(r"[^\W\d_]+", one)) for one in value.split()):
                if not NAMES.isdisjoint(parts):
                    if parts <= NAMES | GENERIC:
                        return DROP
                    verdict = DOUBTFUL
    return verdict


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


class Page:
    """One pass over a page: ``containers``, and ``blocks`` of text, each as its pieces with their innermost container."""

    def __init__(self, source: str):
        self.source = source
        self.containers: list[list] = []  # start, end, container around it, verdict on its name
        self.blocks: list[tuple[list[tuple[int, str]], bool]] = []  # pieces, in the article
        stack: list[tuple[str, int, int]] = []  # tag, own or surrounding container, articles open
        text: list[tuple[int, str]] = []
        around, articles, at = -1, 0, 0

        def flush() -> None:
            nonlocal text
            if any(not piece.isspace() for _, piece in text):
                self.blocks.append((text, articles > 0))
            text = []

        def close(depth: int, end: int) -> None:
            nonlocal around, articles
            for tag, own, _ in reversed(stack[depth:]):
                if own >= 0:
                    self.containers[own][1] = end
            del stack[depth:]
            around = next((own for _, own, _ in reversed(stack) if own >= 0), -1)
            articles = stack[-1][2] if stack else 0

        while match := TOKEN.search(source, at):
            if match.start() > at:
                text.append((around, source[at : match.start()]))
            at = match.end()
            if not match[2]:
                continue
            tag = match[2].lower()
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None) if match[1] else None
            if tag in BLOCKS and (not match[1] or depth is not None):
                flush()
            elif tag == "br":
                text.append((around, " "))
            if match[1]:
                if depth is not None:
                    if tag not in BLOCKS and any(t in BLOCKS for t, _, _ in stack[depth + 1 :]):
                        continue  # a stray end of inline markup
                    close(depth, at)
                continue
            if tag in VOID:
                continue
            ends = CLOSES.get(tag, ()) if tag in CLOSES else {"p"} if tag in BLOCKS else ()
            if ends:
                for k in range(len(stack) - 1, -1, -1):
                    if stack[k][0] in ends:
                        close(k, match.start())
                        break
                    if stack[k][0] in CONTAINERS:
                        break
            if tag == "svg" and match[3].endswith("/"):
                continue
            verdict = _judged(tag, match[3], articles > 0)
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
                at = end.end() if end else len(source)
                continue
            own = -1
            if tag in CONTAINERS or verdict:
                own = len(self.containers)
                self.containers.append([match.start(), len(source), around, verdict])
                around = own
            articles += tag in ("article", "main")
            stack.append((tag, own, articles))
        if at < len(source):
            text.append((around, source[at:]))
        flush()

    def digests(self) -> list[int]:
        """A hash of each container's subtree, white space aside."""
        return [_digest(" ".join(self.source[a:b].split())) for a, b, _, _ in self.containers]

    def main_text(self, template: set[int]) -> str:
        gone: list[bool] = []
        digests = self.digests() if template else [0] * len(self.containers)
        for (_, _, parent, verdict), digest in zip(self.containers, digests, strict=True):
            gone.append(verdict == DROP or digest in template or (parent >= 0 and gone[parent]))
        found = []
        for pieces, article in self.blocks:
            text = "".join(piece for own, piece in pieces if own < 0 or not gone[own])
            if text := " ".join(html.unescape(text).split()):
                found.append((text, article))
        marked = any(article for _, article in found)
        return "\n".join(text for text, article in found if article or not marked)


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found, texts = [], []
        for source in batch["html"]:
            page = Page(source or "")
            # Containers with the article's own text; names that leave it open are left to what recurs.
            whole = {own for pieces, article in page.blocks if article for own, piece in pieces if not piece.isspace()}
            while more := {page.containers[k][2] for k in whole if k >= 0} - whole:
                whole |= more
            found.append(sorted({d for k, d in enumerate(page.digests()) if page.containers[k][3] or k not in whole}))
            texts.append(_digest(page.main_text(set())))
        yield pd.DataFrame({"page": batch["page"], "host": batch["host"], "content": texts, "digests": found})


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", id_col: str = "page_id", least_pages: int = PAGES) -> DataFrame:
    """``pages`` without the source, with ``text``: blocks in page order, joined by line breaks."""
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1), F.lit("")))
    keyed = pages.withColumns({"_host": host, "_page": F.xxhash64(id_col, url_col)})
    parts = keyed.select(F.col("_page").alias("page"), F.col("_host").alias("host"), F.col(html_col).cast("string").alias("html"))
    parts = stored(parts.mapInPandas(_hashed, "page long, host string, content long, digests array<long>"), "subtrees")
    parts = parts.select("page", "host", "content", F.explode("digests").alias("digest"))
    template = parts.groupBy("host", "digest").agg(F.count_distinct("content").alias("pages")).where(F.col("pages") >= least_pages)
    lists = parts.join(template, ["host", "digest"]).groupBy("page").agg(F.collect_set("digest").alias("_template"))
    lists = stored(lists.withColumnRenamed("page", "_page"), "page-templates")

    def main_text(sources: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([Page(s or "").main_text(set() if t is None else set(t)) for s, t in zip(sources, templates, strict=True)], dtype=object)

    joined = keyed.join(broadcast_if_small(lists, BROADCAST_PAGES), "_page", "left")
    kept = [c for c in pages.columns if c not in (html_col, "text")]
    return joined.select(*kept, F.pandas_udf(main_text, "string")(F.col(html_col).cast("string"), "_template").alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    found = extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
