"""Parts of pages that recur at a host while the articles around them change: adverts, notices, link lists and the like.

What such parts are called does not matter. A part is any container that is not the article itself, named by a code for its
path of tags and classes. It belongs to the host's layout, not to an article, if on every page it is less than half of the
article's text and either says the same everywhere or consists of links.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlane.llm.markup import CONTAINERS, MAIN, Page

#: A part must recur with this many different articles, and this often for each hundred pages of the host.
MIN_ARTICLES = 5
MIN_PER_HUNDRED = 1
#: Articles are told apart by one bit of a signed 64-bit number, so slightly fewer may be counted.
ARTICLE_BITS = 63
PARTS = CONTAINERS - MAIN - {"body", "html"}


def path_codes(page: Page) -> list[int]:
    """A code for each element's path. Two paths with one code are judged together, so a clash can only keep text."""
    codes = [0] * len(page.nodes)
    for i, node in enumerate(page.nodes[1:], 1):
        codes[i] = crc32(f">{node.label}".encode("utf-8", "replace"), codes[node.parent]) if node.label else codes[node.parent]
    return codes


def with_ancestors(page: Page, elements: list[int]) -> set[int]:
    found = set()
    for i in elements:
        while i >= 0 and i not in found:
            found.add(i)
            i = page.nodes[i].parent
    return found


def page_parts(page: Page, article: int) -> Iterator[tuple[int, int, int, bool, bool]]:
    """Code, article bit, text code, whether it is a minor part and whether it is all links, of each part outside or within the article."""
    nodes = page.nodes
    texts, longest = [0] * len(nodes), ""
    for node, text in page.blocks:
        texts[node] += crc32(text.encode("utf-8", "replace"))
        if not nodes[node].aside and len(text) > len(longest):
            longest = text
    for i in range(len(nodes) - 1, 0, -1):
        if not nodes[i].aside:
            texts[nodes[i].parent] += texts[i]
    holds_article = with_ancestors(page, [article])
    seen = 1 << crc32(longest.encode("utf-8", "replace")) % ARTICLE_BITS
    codes = path_codes(page)
    for i, node in enumerate(nodes):
        if node.tag in PARTS and node.chars and not node.aside:
            minor = i not in holds_article and node.chars * 2 < nodes[article].chars
            yield codes[i], seen, texts[i], minor, node.linked >= node.chars


def recurring_parts(parts: DataFrame, pages: DataFrame) -> DataFrame:
    """``host`` and ``parts``, the codes of its recurring parts.

    ``parts`` has ``host``, ``part``, ``times``, ``seen``, ``low``, ``high``, ``minor`` and ``links``, pre-aggregated by any
    number of tasks; ``pages`` has ``host`` and its number of ``pages``. The share of pages that a part must reach bounds
    each host's list by a hundred times the parts of an average page.
    """
    same = F.col("low") == F.col("high")
    return (
        parts.groupBy("host", "part")
        .agg(F.sum("times").alias("times"), F.bit_or("seen").alias("seen"), F.min("low").alias("low"), F.max("high").alias("high"),
             F.bool_and("minor").alias("minor"), F.bool_and("links").alias("links"))
        .where(F.col("minor") & (same | F.col("links")) & (F.bit_count("seen") >= MIN_ARTICLES))
        .join(pages, "host").where(F.col("times") * 100 >= F.col("pages") * MIN_PER_HUNDRED)
        .groupBy("host").agg(F.collect_list("part").alias("parts"))
    )


def set_parts_aside(page: Page, parts: list[int], article: list[int]) -> None:
    """Set the recurring parts aside, with all in them, but not what holds the article's containers."""
    codes, known, holds_article = path_codes(page), set(parts), with_ancestors(page, article)
    for i, node in enumerate(page.nodes[1:], 1):
        if i not in holds_article and (page.nodes[node.parent].aside or node.tag in PARTS and codes[i] in known):
            node.aside = node.aside or 1
