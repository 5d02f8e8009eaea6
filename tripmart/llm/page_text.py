"""Extract the main text of web pages by deducing the template that pages of one host share.

A page is a sequence of elements. An element's role is its name and its classes below the role of the
element around it. Roles that occur equally often on every page of a host share an occurrence
vector; they form an equivalence class. Classes found on many of the host's pages nest into its
template, and the texts between their tags are its slots. What a slot holds across all pages tells
whether it is the article, a menu, a fixed notice or a list of records such as comments.

Vectors are never gathered: each page has a random number, and a role keeps the sum of these numbers
times its counts. Roles with equal sums have equal vectors, up to chance hits of a 60-bit number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.shared import checkpointed, read_table

# A class belongs to the template if it occurs on this share of a host's pages.
TEMPLATE_SHARE = 0.3
# The article's element holds at least this share of all text, where no element says that it is the article.
ARTICLE_SHARE = 0.6
# Fixed texts and lists of records count as such only if seen on so many pages and below this share of the text.
LEAST_PAGES = 3
MOST_FIXED_SHARE = 0.1
MOST_RECORD_SHARE = 0.5
RECORD_ROLES = 3
# Values of all templates that are broadcast to the pages, 8 bytes each.
BROADCAST_VALUES = 4_000_000

# Elements that run inside a line of text, elements without content, and elements whose content is no text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q "
             "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
NO_TEXT = "script|style|noscript|template|iframe|svg|math|object|select|textarea|title|button|audio|video|canvas"
# What a new element closes if it is still open.
BLOCKS = set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
             "nav ol p pre section table ul".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
# Elements around or beside an article, by element name and by words of class, id and role.
BESIDE = set("nav header footer aside form dialog menu head".split())
BESIDE_WORDS = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
                   "cookies disqus footer header login masthead menu modal nav navbar navigation newsletter notice "
                   "notices pagination popup promo related replies share sharing sidebar signup social sponsor "
                   "sponsored subscribe toolbar widget".split())
ARTICLE = {"article", "main"}
# Elements that can hold an article's paragraphs.
AROUND = ("html", "body", "div", "section", "table", "tbody", "tr", "td", "center", *ARTICLE)

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({NO_TEXT})\b[^<>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/<>]*)((?:[^<>"']|"[^"<]*"|'[^'<]*')*+|[^<>]*)>|<[!?][^<>]*>""", re.I | re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Role(NamedTuple):
    id: int
    name: str
    # Whether its name or classes place it beside an article.
    beside: bool


class Element(NamedTuple):
    parent: int
    role: Role


@lru_cache(1 << 16)
def _role(parent: int, name: str, attributes: str) -> Role:
    named = " ".join("".join(m) for m in _NAMED.findall(attributes)).lower()
    words = re.findall("[a-z]+", named)
    # Long numbers differ from page to page, as in the id of a post.
    digest = blake2b(f"{parent} {name} {re.sub('[0-9]{3,}', '', named)}".encode("utf-8", "replace"), digest_size=8).digest()
    beside = name in BESIDE or name not in ARTICLE | {"html", "body"} and not BESIDE_WORDS.isdisjoint(words)
    return Role(int.from_bytes(digest, "little", signed=True), name, beside)


class Page:
    """Elements in page order, and runs of text with their element, block and whether they are links."""

    def __init__(self, html: str) -> None:
        self.elements = [Element(-1, Role(0, "", False))]
        self.runs: list[tuple[int, int, bool, str]] = []
        self.unclosed: set[int] = set()
        open_elements, open_names, block, link, at = [0], {}, 0, False, 0
        for token in _TOKEN.finditer(html):
            if at < token.start():
                self.runs.append((open_elements[-1], block, link, html[at : token.start()]))
            at = token.end()
            if not token[3]:
                continue
            name = token[3].lower()
            if name in INLINE:
                link = not token[2] if name == "a" else link
                if name == "br":
                    self.runs.append((open_elements[-1], block, link, " "))
                continue
            block += 1
            if token[2]:
                # An end tag also ends what is still open inside its element; one without a start has no effect.
                while open_names.get(name):
                    last = open_elements.pop()
                    ended = self.elements[last].role.name
                    open_names[ended] -= 1
                    if ended == name:
                        break
                    self.unclosed.add(last)
                continue
            if name in VOID:
                continue
            closes = CLOSES.get(name) or ({"p"} if name in BLOCKS else ())
            while self.elements[open_elements[-1]].role.name in closes:
                open_names[self.elements[open_elements.pop()].role.name] -= 1
            parent = open_elements[-1]
            open_elements.append(len(self.elements))
            open_names[name] = open_names.get(name, 0) + 1
            self.elements.append(Element(parent, _role(self.elements[parent].role.id, name, token[4])))
        self.runs.append((open_elements[-1], block, link, html[at:]))
        self.unclosed.update(open_elements[1:])

    def beside(self) -> list[bool]:
        """Elements that stand beside the article by their names; one around an article or a headline does not."""
        around = [False] * len(self.elements)
        for i in range(len(self.elements) - 1, 0, -1):
            parent, role = self.elements[i]
            around[parent] |= around[i] or role.name in ARTICLE or role.name == "h1"
        return [
            role.beside and not (around[i] and (i in self.unclosed or role.name not in ("nav", "header", "footer", "aside")))
            and not (role.name == "header" and self._in_article(i))
            for i, (_, role) in enumerate(self.elements)
        ]

    def _in_article(self, i: int) -> bool:
        while i > 0:
            i = self.elements[i].parent
            if self.elements[i].role.name in ARTICLE:
                return True
        return False


ROLE_COLUMNS = ("host string, role long, parent long, name string, beside boolean, pages long, total long, vector long, "
                "chars long, links long, low_text long, high_text long")


def count_roles(pages: DataFrame) -> DataFrame:
    """Per host and role: pages, occurrences, vector sum, letters of text and of links, range of text checksums.

    ``pages`` has host, number (random, per page) and html.
    """

    def add(totals: dict, host: str, number: int, html: str) -> None:
        page = Page(html)
        size = len(page.elements)
        chars, links, prints = [0] * size, [0] * size, [0] * size
        for element, _, link, text in page.runs:
            if text := text.strip():
                chars[element] += len(text)
                links[element] += link * len(text)
                prints[element] = crc32(text.encode("utf-8", "replace"), prints[element])
        beside = page.beside()
        roles: dict[int, list] = {}
        for i in range(size - 1, 0, -1):
            parent, role = page.elements[i]
            chars[parent] += chars[i]
            links[parent] += links[i]
            prints[parent] = crc32(prints[i].to_bytes(4, "little"), prints[parent])
            seen = roles.setdefault(role.id, [page.elements[parent].role.id, role.name, beside[i], 0, 0, 0, 0])
            seen[3] += 1
            seen[4] += chars[i]
            seen[5] += links[i]
            seen[6] = crc32(prints[i].to_bytes(4, "little"), seen[6])
        for role_id, (parent_id, name, is_beside, n, n_chars, n_links, text) in roles.items():
            old = totals.setdefault((host, role_id), [parent_id, name, is_beside, 0, 0, 0, 0, 0, text, text])
            old[2] |= is_beside
            for at, more in zip(range(3, 8), (1, n, n * number, n_chars, n_links)):
                old[at] += more
            old[8], old[9] = min(old[8], text), max(old[9], text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals: dict = {}
            for host, number, html in zip(*(column.to_pylist() for column in batch.columns)):
                add(totals, host, number, html)
            rows = [[*key, *values[:5], values[5] % (1 << 60), *values[6:]] for key, values in totals.items()]
            columns = list(zip(*rows)) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = [column.split()[0] for column in ROLE_COLUMNS.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_()}
    types = [kinds[column.split()[1]] for column in ROLE_COLUMNS.split(", ")]
    vector = F.sum(F.col("vector").cast("decimal(38,0)")) % F.lit(1 << 60).cast("decimal(38,0)")
    return pages.select("host", "number", "html").mapInArrow(count, ROLE_COLUMNS).groupBy("host", "role").agg(
        F.min("parent").alias("parent"), F.min("name").alias("name"), F.max("beside").alias("beside"),
        *(F.sum(c).alias(c) for c in ("pages", "total", "chars", "links")), vector.alias("vector"),
        F.min("low_text").alias("low_text"), F.max("high_text").alias("high_text"))


def deduce_templates(roles: DataFrame) -> DataFrame:
    """Per host, the roles that hold the article and those whose text belongs to the template.

    Only classes on many of the host's pages count, so a template has no more roles than a few pages.
    """
    whole = roles.groupBy("host").agg(
        F.max("pages").alias("host_pages"), F.max("chars").alias("host_chars"),
        F.max(F.when(F.col("name").isin(*ARTICLE) & ~F.col("beside"), F.col("chars"))).alias("article_chars"))
    alike = ["host", "pages", "total", "vector"]
    classes = roles.groupBy(*alike).agg(F.count(F.lit(1)).alias("class_roles"))
    template = roles.join(whole, "host").where(F.col("pages") >= TEMPLATE_SHARE * F.col("host_pages")).join(classes, alike)
    share = F.col("chars") / F.greatest("host_chars", F.lit(1))
    once = (F.col("total") == F.col("pages")) & ~F.col("beside") & F.col("name").isin(*AROUND)
    named = F.col("name").isin(*ARTICLE) & ~F.col("beside") & (2 * F.col("chars") >= F.col("article_chars"))
    # Without such an element, the innermost one that is on each page once and holds most of the text.
    largest = F.min(F.when(once & (share >= ARTICLE_SHARE), F.struct("chars", "role"))).over(Window.partitionBy("host"))
    found = template.withColumn("article", F.when(F.col("article_chars") > 0, named).otherwise(F.col("role") == largest["role"]))
    seen_often = F.col("pages") >= LEAST_PAGES
    fixed = seen_often & (F.col("low_text") == F.col("high_text")) & (share < MOST_FIXED_SHARE)
    menu = (2 * F.col("links") > F.col("chars")) & (share < MOST_RECORD_SHARE)
    records = (seen_often & (F.col("total") > F.col("pages")) & (F.col("class_roles") >= RECORD_ROLES) & (share < MOST_RECORD_SHARE))
    surplus = F.col("article_chars").isNull() & ~F.coalesce("article", F.lit(False)) & (fixed | menu | records) & (F.col("name") != "h1")
    return found.groupBy("host").agg(
        F.collect_set(F.when(F.col("article"), F.col("role"))).alias("article"),
        F.collect_set(F.when(surplus, F.col("role"))).alias("surplus"))


def _main_text(html: str, article: set[int], surplus: set[int]) -> str:
    """Blocks of the article's slots, one line each."""
    page = Page(html)
    beside = page.beside()
    left_out, inside = [False] * len(beside), [False] * len(beside)
    for i, (parent, role) in enumerate(page.elements):
        left_out[i] = beside[i] or role.id in surplus or i > 0 and left_out[parent]
        inside[i] = not left_out[i] and (role.id in article or role.name == "h1" or i > 0 and inside[parent])
    # A page without the host's article is taken whole, less what stands beside an article.
    if not any(inside[i] and role.id in article for i, (_, role) in enumerate(page.elements)):
        inside = [not out for out in left_out]
    blocks: dict[int, list[str]] = {}
    for element, block, _, text in page.runs:
        if inside[element]:
            blocks.setdefault(block, []).append(unescape(text))
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of each page as text, without menus, notices, adverts, forms and comments.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Returns one row per
    row: page_id, url and text, with one line per block. Character references are decoded once. A null
    or empty page has an empty text. Pages whose url has no host share one template; repeated rows
    get equal texts, and an empty table gives an empty result.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    pages = pages.select(
        "page_id", "url", host.alias("host"), F.xxhash64("page_id", "url").bitwiseAND((1 << 60) - 1).alias("number"),
        F.coalesce("html", F.lit("")).alias("html"))
    templates = checkpointed(deduce_templates(checkpointed(count_roles(pages))))
    values = templates.agg(F.sum(F.size("article") + F.size("surplus") + 4)).first()[0] or 0
    if values <= BROADCAST_VALUES:  # else pages and templates are shuffled by host
        templates = F.broadcast(templates)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                _main_text(html, set(article or ()), set(surplus or ()))
                for html, article, surplus in zip(*(batch.column(c).to_pylist() for c in ("html", "article", "surplus")))
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.join(templates, "host", "left").select("page_id", "url", "html", "article", "surplus").mapInArrow(
        extract, f"page_id {id_type}, url string, text string")


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page and its length."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
