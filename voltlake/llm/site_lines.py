"""Dropping lines that a site repeats on many of its pages.

Menus, notices and footers stand on a fair part of a site's pages, and what a
page is about doesn't.  So each line is judged within its own site, by the
share of the site's pages that have it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.llm.common import stored
from voltlake.llm.link_trust import url_parts
from voltlake.operators.relate import bounded_broadcast

#: HTML that shows no text, and tags that begin or end a line.
_UNSEEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->"
_BREAK = (
    r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|html|li|main|nav"
    r"|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>|[\r\n]+"
)
#: Frequent lines that may be broadcast to the pages, 8 bytes each.
_BROADCAST_LINES = 2_000_000


def html_lines(html: Column) -> Column:
    """The lines of text that a page shows, in order, without tags; none for a missing page."""
    parts = F.split(F.regexp_replace(F.coalesce(html, F.lit("")), _UNSEEN, " "), _BREAK)
    return F.filter(F.transform(parts, lambda x: F.trim(F.regexp_replace(x, "<[^>]*>", ""))), lambda x: x != "")


def drop_site_lines(lines: DataFrame, most: float = 0.1) -> DataFrame:
    """``lines`` without those that more than ``most`` of their site's pages have.

    ``lines`` holds ``page_id``, ``site`` and ``lines`` (array of string).  A line
    counts once for each page, and pages of a site that show the same lines count as one,
    since a page served under several urls repeats nothing.  The share decides on sites of any size; a line that
    only one page has is repeated nowhere and stays.  Pages with a missing or empty
    site belong to none and keep all lines.  Returns ``page_id``, ``site``, ``n_lines``,
    ``n_dropped`` and the remaining ``text``, one row for each row of ``lines``.

    A site has at most 1 / ``most`` times as many frequent lines as its pages have
    lines on average, so the list that goes back to each page stays short.
    """
    hashes = F.transform("lines", lambda x: F.xxhash64(x))
    content = F.xxhash64(F.size("lines"), "lines").alias("content")
    pages = lines.where("site != ''").select("site", content, F.array_distinct(hashes).alias("hashes"))
    pages = stored(pages.dropDuplicates(["site", "content"]))
    seen = pages.select("site", F.explode("hashes").alias("line"))
    often = seen.groupBy("site", "line").agg(F.count("*").alias("pages")).where("pages > 1")
    sites = pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    frequent = often.join(sites, "site").where(F.col("pages") > most * F.col("site_pages"))
    lists = stored(frequent.groupBy("site").agg(F.collect_set("line").alias("frequent")))
    total = lists.agg(F.sum(F.size("frequent"))).first()[0] or 0

    known = lines.join(bounded_broadcast(lists, total, _BROADCAST_LINES), "site", "left")
    keep = F.filter("lines", lambda x: ~F.array_contains("frequent", F.xxhash64(x)))
    kept = F.when(F.col("frequent").isNull(), F.col("lines")).otherwise(keep)
    return known.select("page_id", "site", "lines", kept.alias("kept")).select(
        "page_id",
        "site",
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size("kept")).alias("n_dropped"),
        F.array_join("kept", "\n").alias("text"),
    )


def clean_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", most: float = 0.1) -> DataFrame:
    """The text of HTML pages without their hosts' boilerplate: see :func:`drop_site_lines`."""
    site, _ = url_parts(F.col(url_col))
    return drop_site_lines(
        pages.select(F.col(id_col).alias("page_id"), site.alias("site"), html_lines(F.col(html_col)).alias("lines")), most
    )
