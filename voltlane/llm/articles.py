"""The main text of web pages, by consensus among the pages of each host.

Every page proposes the container that seems to hold its article, named by its generalised path of tags and classes. The
pages of a host vote, and each page's text is then taken from the containers at the winning path. So a page whose own
structure misleads is read like its neighbours. Parts that recur at a host while its articles change are left out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlane.llm.markup import Page, best_container, read_page, text_within
from voltlane.llm.recurring import page_parts, recurring_parts, set_parts_aside
from voltlane.llm.rows import broadcast_if_small, kept
from voltlane.llm.words import small_batches

#: Bytes of pages that a task reads at a time.
BATCH_BYTES = 8 << 20
_VOTES = pa.schema([("host", pa.string()), ("path", pa.string()), ("votes", pa.int64()), ("part", pa.int64()), ("times", pa.int64()), ("seen", pa.int64()),
                    ("low", pa.int64()), ("high", pa.int64()), ("minor", pa.bool_()), ("links", pa.bool_())])


def host(url: Column) -> Column:
    """The host name of a URL, in lower case, or null."""
    return F.lower(F.nullif(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "html", BATCH_BYTES):
        votes: Counter[tuple[str, str]] = Counter()
        parts: dict[tuple[str, int], tuple] = {}
        for name, source in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            page = read_page(source or "")
            if page.blocks:
                best = best_container(page)
                votes[name, page.path(best)] += 1
                for part, seen, text, minor, links in page_parts(page, best):
                    times, seen_before, low, high, minor_before, links_before = parts.get((name, part), (0, 0, text, text, True, True))
                    parts[name, part] = (times + 1, seen | seen_before, min(low, text), max(high, text), minor and minor_before, links and links_before)
        rows = [{"host": name, "path": path, "votes": count} for (name, path), count in votes.items()]
        rows += [dict(zip(_VOTES.names, (name, None, None, part, *found), strict=True)) for (name, part), found in parts.items()]
        yield pa.RecordBatch.from_pylist(rows, schema=_VOTES)


def host_layouts(pages: DataFrame) -> DataFrame:
    """``host``, the ``path`` that most of its pages propose (of equal ones, the first by name) and its recurring ``parts``."""
    found = kept(pages.where("host is not null").select("host", "html").mapInArrow(
        _vote, "host string, path string, votes long, part long, times long, seen long, low long, high long, minor boolean, links boolean"))
    winners = found.where("part is null").groupBy("host", "path").agg(F.sum("votes").alias("votes")).groupBy("host").agg(
        F.min(F.struct(-F.col("votes"), "path"))["path"].alias("path"), F.sum("votes").alias("pages"))
    parts = recurring_parts(found.where("part is not null"), winners.select("host", "pages"))
    return winners.join(parts, "host", "left").select("host", "path", "parts")


def article_text(page: Page, path: str | None, parts: list[int] | None = None) -> str:
    """Text from the first to the last container at the path, or from the page's own best one if none matches, without recurring parts."""
    label = (path or "").rpartition(">")[2]
    found = [i for i, node in enumerate(page.nodes) if label and node.label == label and node.chars and not node.aside and page.path(i) == path]
    found = found or [best_container(page)]
    if parts:
        set_parts_aside(page, parts, found)
    return text_within(page, found)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "html", BATCH_BYTES):
        texts = [article_text(read_page(source or ""), path, parts) for source, path, parts in zip(
            *(batch.column(name).to_pylist() for name in ("html", "path", "parts")), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    ``text`` holds the article's blocks in page order, one a line, without menus, headers, footers, sidebars, notices,
    adverts, forms, scripts and comments. Parts that say the same, or hold only links, beside five or more different articles
    of a host are left out whatever their name. Null and empty pages give an empty text; pages without a host in their URL are
    read on their own; repeated rows are repeated, and each of them votes. Other columns are ignored.
    """
    rows = pages.select("page_id", "url", "html", host(F.col("url")).alias("host"))
    winners = broadcast_if_small(kept(host_layouts(rows)), 48 + F.length("host") + F.length("path") + 8 * F.coalesce(F.size("parts"), F.lit(0)))
    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.join(winners, "host", "left").select("page_id", "url", "html", "path", "parts").mapInArrow(
        _extract, f"page_id {kind}, url string, text string")


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored page and its number of characters."""
    return extract_articles(spark.read.parquet(f"{root}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
