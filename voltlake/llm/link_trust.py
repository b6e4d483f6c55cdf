"""Filtering URLs by rules and by trust that spreads over links between hosts.

Rules decide the urls they fit.  For the rest, trust starts at hosts with allowed
pages and follows links, since good sites tend to link to good ones; distrust
starts at hosts with blocked pages and follows links backwards, since whoever
links to a bad site is suspect.  Both are personalised PageRank on one graph of
hosts.  A host is blocked when distrust makes up more than a given part of the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.llm.common import ascii_lower, stored
from voltlake.operators.relate import bounded_broadcast

#: A link or other reference in HTML that names its host.
_LINK = r"""(?i)\b(?:href|src|action)\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>\\]+)"""
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Hosts whose scores may be broadcast to the pages, about 100 bytes each.
_BROADCAST_HOSTS = 200_000


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty if it is missing or has no ``://``."""
    text = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(text, _URL, 1)), F.regexp_extract(text, _URL, 2)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``length``, ``rule`` and ``verdict``; null if none does.

    ``rules`` are pairs of a verdict and ``host/path``.  A rule fits its host and
    all subdomains, on paths that start with its own.
    """
    fits = []
    for verdict, rule in rules:
        name, slash, rest = rule.partition("/")
        on_host = (host == name) | F.endswith(host, F.lit("." + name))
        found = F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(on_host & F.startswith(path, F.lit(slash + rest)), found))
    return F.array_max(F.array(*fits))


def host_links(pages: DataFrame) -> DataFrame:
    """``src``, ``dst`` and ``links``: how many pages of one host link to another.

    ``pages`` holds ``host`` and ``html``.  A domain with pages of its own also counts as
    linking once to each host right below it (``example.org`` to ``blog.example.org``), since it
    answers for them.  The hosts don't answer for the domain or for each other, so
    distrust in one of them never reaches the next.
    """
    named = F.array_distinct(F.transform(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(_LINK), F.lit(1)), ascii_lower))
    linked = pages.select(F.col("host").alias("src"), F.explode(named).alias("dst"))
    counted = stored(linked.where("src != '' and src != dst").groupBy("src", "dst").agg(F.count("*").alias("links")))
    own = pages.where("host != ''").select("host").distinct()
    hosts = own.unionByName(counted.select(F.col("dst").alias("host"))).distinct()
    above = hosts.select(F.regexp_extract("host", r"^[^.]+\.(.+)$", 1).alias("src"), F.col("host").alias("dst"))
    family = above.join(own.select(F.col("host").alias("src")), "src").select("src", "dst", F.lit(1).cast("long").alias("links"))
    return counted.unionByName(family).groupBy("src", "dst").agg(F.sum("links").alias("links"))


def spread(links: DataFrame, seeds: DataFrame, rounds: int = 12, damping: float = 0.85) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` after spreading both from the ``seeds``.

    ``seeds`` holds ``host``, ``trust`` and ``distrust``, each column of any scale.
    Trust moves from ``src`` to ``dst`` in proportion to ``links``, distrust from
    ``dst`` to ``src``; both in the same join.  A host without onward links passes
    nothing on.
    """
    flow = F.lit("trust").alias("kind"), F.lit("distrust").alias("kind")
    moves = links.select(flow[0], F.col("src").alias("host"), F.col("dst").alias("to"), "links").unionByName(
        links.select(flow[1], F.col("dst").alias("host"), F.col("src").alias("to"), "links")
    )
    sums = moves.groupBy("kind", "host").agg(F.sum("links").alias("all_links"))
    moves = stored(moves.join(sums, ["kind", "host"]).select("kind", "host", "to", (F.col("links") / F.col("all_links")).alias("part")))

    trust, distrust = seeds.agg(F.sum("trust"), F.sum("distrust")).first()
    each = F.explode(F.array(
        F.struct(flow[0], (F.col("trust") / F.lit(trust or 1.0)).alias("seed")),
        F.struct(flow[1], (F.col("distrust") / F.lit(distrust or 1.0)).alias("seed")),
    ))
    start = stored(seeds.select("host", each.alias("s")).select("s.kind", "host", "s.seed").where("seed > 0"))
    score = start.select("kind", "host", F.col("seed").alias("score"))
    fresh = start.select("kind", "host", ((1 - damping) * F.col("seed")).alias("score"))
    for n in range(1, rounds + 1):
        moved = score.join(moves, ["kind", "host"]).select("kind", F.col("to").alias("host"), (damping * F.col("score") * F.col("part")).alias("score"))
        score = moved.unionByName(fresh).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if n % 4 == 0 or n == rounds:
            score = stored(score)
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return score.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], most_distrust: float = 0.5, least_distrust: float = 0.01, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Allow or block every page by its url.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and
    ``distrust``, one row for each row of ``pages``; other columns are left out.
    The longest fitting rule decides; ``rule`` is null where none fits.  Such a page
    is blocked if distrust is more than ``most_distrust`` of its host's trust and
    distrust together, and is more than a trace: at least ``least_distrust`` of what a host with
    blocked pages starts with on average.  A missing url or
    one without ``://`` has an empty host and is allowed.
    """
    host, path = url_parts(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    judged = urls.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))

    share = lambda verdict: F.avg((F.coalesce("fit.verdict", F.lit("")) == verdict).cast("double"))
    seeds = stored(judged.where("host != ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust")))
    links = host_links(pages.select(host.alias("host"), F.col(html_col).alias("html")))
    scores = stored(spread(links, seeds))

    both = F.col("trust") + F.col("distrust")
    trace = least_distrust / max(1, seeds.where("distrust > 0").count())
    distrusted = (F.col("distrust") > most_distrust * both) & (F.col("distrust") >= trace)
    by_host = F.when(distrusted, "block").otherwise("allow")
    return judged.join(bounded_broadcast(scores, scores.count(), _BROADCAST_HOSTS), "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", by_host).alias("verdict"), "trust", "distrust"
    )
