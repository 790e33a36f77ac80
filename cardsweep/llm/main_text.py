"""Main text of web pages by deducing each site's template.

Pages of one host share a template.  Its tokens are the elements that hold
text, told apart by their path, and the texts themselves, told apart by path and
words.  Tokens that occur equally often on each page form an equivalence class.
A class with elements and texts is a piece of template: a text that comes and
goes with a certain element, such as a sign-up box in the articles of some pages
or a line that each page holds once, belongs to it and is dropped.  A sentence
that an author repeats now and then has a class of its own and stays.  So does
an article that many pages copy: the pages of a class must differ in the rest of
their text.

What stands between template tokens are slots.  Outside of articles, slots that
hold the same words on page after page, or mostly links, are dropped too, with
what is nested in them unless an article or varying text stands in it.  Tags and
names that say what they hold (nav, footer, adverts, comments) are dropped on
every page, also where a host has too few pages for a template.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsweep.llm.storage import prepare_workers, stored

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(script|style|template|noscript|svg|textarea|select|title|iframe)\b.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^>"'])*)(?:>|\Z)
    |<[!?/a-z][^>]*(?:>|\Z)""", re.S | re.I | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that run inside a line of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark picture q s samp small span strike strong sub sup time tt u var wbr img".split())
VOID = frozenset("area base col embed hr input link meta param source track".split())
#: Elements that never hold the article.
ASIDE = frozenset("nav footer aside form button dialog menu head header".split())
#: Words in class, id or role that name something beside the article.
ASIDE_NAMES = frozenset("""ad ads advert adverts advertisement advertisements advertising sponsor sponsored promo banner menu nav navbar navigation
    sidebar breadcrumb breadcrumbs cookie cookies consent notice notices alert popup modal newsletter subscribe comment comments disqus
    footer header masthead share sharing social related recommended widget toolbar pagination pager login signup search""".split())
#: Those that also name a part of a line beside the article.
ADVERT_NAMES = frozenset("ad ads advert adverts advertisement advertisements advertising sponsor sponsored promo".split())
#: Elements that an opening tag of the same kind closes.
SELF_CLOSING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Levels of nesting that paths tell apart; deeper elements share the path of the one at this level.
DEPTH = 100
#: Pages a template needs; share of a host's pages on which its tokens occur; share of different texts below which a slot is
#: constant; share of linked characters above which it is a list of links; share of a text's pages that must differ in the rest of their text.
MIN_PAGES, SUPPORT, VARIETY, LINKED, VARIED = 10, 0.5, 0.2, 0.6, 0.5


class Block(NamedTuple):
    """A block of text: path of its element, token of the text there, whether inside an article or main element, whether beside the text, and linked characters."""

    path: int
    token: int
    main: bool
    aside: bool
    text: str
    linked: int


def _digest(*parts: object) -> int:
    return xxhash.xxh64_intdigest(" ".join(map(str, parts)).encode("utf-8", "surrogatepass")) >> 1


def _names(attributes: str) -> str:
    return " ".join(filter(None, (name for found in NAMES.findall(attributes) for name in found))).lower() if attributes else ""


def _named(names: str, words: frozenset[str]) -> bool:
    return bool(names) and not words.isdisjoint(re.split(r"[^a-z]+", names))


def page_blocks(page: str | None, dropped: frozenset[int] = frozenset()) -> tuple[list[Block], dict[int, int]]:
    """Blocks of a page, and the path around each path.

    ``dropped`` holds the host's template: texts, and paths whose own text, but
    not what is nested in them, stands beside the article.  Memory grows with
    the page's length, however deep its elements are nested.
    """
    page = page or ""
    stack, opened, around = [("", 0, False, False)], Counter(), {}
    blocks, parts, linked, in_link, at = [], [], 0, False, 0
    advert, inner = "", 0  # an advert inside a line, and how many elements of its kind are open

    def close_block() -> None:
        nonlocal parts, linked, advert
        text = " ".join("".join(parts).split())
        if text:
            _, path, main, aside = stack[-1]
            token = _digest(path, text)
            blocks.append(Block(path, token, main, aside or path in dropped or token in dropped, text, linked))
        parts, linked, advert = [], 0, ""

    def add(raw: str) -> None:
        nonlocal linked
        if advert:
            return
        text = html.unescape(raw)
        parts.append(text)
        if in_link:
            linked += len(text)

    def pop() -> None:
        opened[stack.pop()[0]] -= 1

    for token in TOKEN.finditer(page):
        if token.start() > at:
            add(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not token[2]
            if advert == tag:
                inner += -1 if token[2] else 1
                advert = tag if inner else ""
            elif not advert and not token[2] and tag not in ("img", "wbr") and _named(_names(token[4]), ADVERT_NAMES):
                advert, inner = tag, 1
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag in VOID and tag != "hr":
            continue
        close_block()
        if token[2]:
            if opened[tag]:
                while stack[-1][0] != tag:
                    pop()
                pop()
            continue
        if tag == "hr":
            continue
        if stack[-1][0] == "p":
            pop()
        if stack[-1][0] in SELF_CLOSING.get(tag, ()):
            pop()
        _, above, main, aside = stack[-1]
        names, path = _names(token[4]), above
        if len(stack) <= DEPTH:
            path = _digest(above, tag, names)
            around[path] = above
        main = main or tag in ("article", "main")
        aside = aside or tag in ASIDE and not (main and tag == "header") or _named(names, ASIDE_NAMES) and tag not in ("html", "body")
        stack.append((tag, path, main, aside))
        opened[tag] += 1
    add(page[at:])
    close_block()
    return blocks, around


def main_text(page: str | None, dropped: frozenset[int] = frozenset()) -> str:
    """The article's blocks joined by empty lines; without an article or main element, all blocks that are not beside the text."""
    kept = [block for block in page_blocks(page, dropped)[0] if not block.aside]
    inside = [block for block in kept if block.main]
    return "\n\n".join(block.text for block in inside or kept)


def _smallest_phrase(text: str) -> int:
    """Smallest hash of three words in a row: mostly the same in near copies, and different in different texts."""
    words = text.split()
    return min(map(zlib.crc32, (" ".join(three).encode("utf-8", "surrogatepass") for three in zip(words, words[1:], words[2:]))),
               default=zlib.crc32(text.encode("utf-8", "surrogatepass")))


def _host(url: str) -> Column:
    return F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z][\w+.-]*://([^/?#]+)", 1))


def host_templates(pages: DataFrame, url: str = "url", html_column: str = "html") -> DataFrame:
    """Columns host and dropped (texts, and paths of slots, that belong to the template), for hosts with enough pages.

    Copies of a whole page count once.  Vectors are compared by sums of hashes,
    one row per host and token.
    """
    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, number, page in zip(batch["host"], batch["number"], batch["page"]):
                slots: dict[int, list] = {}
                texts: dict[int, list] = {}
                blocks, around = page_blocks(page)
                for path, token, main, aside, text, linked in blocks:
                    slot = slots.setdefault(path, [0, 0, 0, 0, main or aside, main and not aside])
                    slot[0] += 1
                    slot[1] += len(text)
                    slot[2] += linked
                    slot[3] = zlib.crc32(text.encode("utf-8", "surrogatepass"), slot[3])
                    if not aside:
                        texts.setdefault(token, [0, _smallest_phrase(text)])[0] += 1
                for path, slot in slots.items():
                    above, outer = [], path
                    while outer := around.get(outer, 0):
                        above.append(outer)
                    rows.append((host, number, path, *slot, above, None))
                first, second = (sorted({phrase for _, phrase in texts.values()}) + [0, 0])[:2]
                rows += [(host, number, token, times, 0, 0, 0, True, False, None, second if phrase == first else first)
                         for token, (times, phrase) in texts.items()]
            yield pd.DataFrame(rows, columns=["host", "number", "path", "times", "chars", "linked", "words", "settled", "article", "above", "rest"])

    rows = pages.select(_host(url).alias("host"), F.xxhash64(html_column).alias("number"), F.col(html_column).alias("page")).filter("host <> ''")
    found = rows.mapInPandas(tokens, "host string, number long, path long, times int, chars long, linked long, words long, settled boolean, "
                            "article boolean, above array<long>, rest long").distinct()
    vector = F.xxhash64("number", "times")
    every = stored(found.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("pages"), F.sum(vector.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"), F.sum(F.shiftright(vector, 32)).alias("high"),
        F.sum("chars").alias("chars"), F.sum("linked").alias("linked"), F.approx_count_distinct("words").alias("texts"),
        F.max("settled").alias("settled"), F.max("article").alias("article"), F.max("above").alias("above"),
        F.approx_count_distinct("rest").alias("rests")).filter(F.col("above").isNotNull() | (F.col("pages") >= MIN_PAGES)), "page-tokens")
    paths = every.filter(F.col("above").isNotNull())
    repeated = every.filter(F.col("above").isNull() & (F.col("rests") >= F.greatest(F.lit(MIN_PAGES * VARIED), F.col("pages") * VARIED)))
    texts = repeated.join(paths.select("host", "low", "high", "pages").distinct(), ["host", "low", "high", "pages"], "left_semi")
    sizes = paths.groupBy(F.col("host").alias("_host")).agg(F.max("pages").alias("host_pages"))
    template = ~F.col("settled") & ((F.col("texts") < F.col("pages") * VARIETY) | (F.col("linked") > F.col("chars") * LINKED))
    classes = (paths.groupBy("host", "low", "high", "pages").agg(
        F.collect_list(F.when(template, F.col("path"))).alias("slots"))
        .join(sizes, F.col("host") == F.col("_host"))
        .filter((F.col("pages") >= MIN_PAGES) & (F.col("pages") >= F.col("host_pages") * SUPPORT)))
    slots = classes.select("host", F.explode("slots").alias("path"))
    holding = paths.filter(F.col("article") | ~F.col("settled") & ~template).select("host", F.explode("above").alias("path"))
    nested = paths.filter(template).select("host", F.col("path").alias("inner"), F.explode("above").alias("path")).join(
        slots.join(holding, ["host", "path"], "left_anti"), ["host", "path"], "left_semi")
    return slots.union(nested.select("host", "inner")).union(texts.select("host", "path")).groupBy("host").agg(F.collect_set("path").alias("dropped"))


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html_column: str = "html") -> DataFrame:
    """Key, url, text and n_chars of every page.

    A null or empty page has an empty text.  Pages without a url are read
    without a template.  Repeated rows stay repeated.
    """
    prepare_workers()
    templates = stored(host_templates(pages, url, html_column), "templates")
    joined = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html_column).alias("page"), _host(url).alias("_host")).join(
        templates, F.col("_host") == F.col("host"), "left")

    @F.pandas_udf("string")
    def text_of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for page, dropped in batches:
            yield pd.Series([main_text(p, frozenset(() if d is None else d)) for p, d in zip(page, dropped)], dtype=object)

    return (joined.select("key", "url", text_of("page", "dropped").alias("text"))
            .select(F.col("key").alias(key), F.col("url").alias(url), "text", F.length("text").cast("long").alias("n_chars")))


def extract_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
