"""Operators on pages, vectors, labelled texts and token files, against plain versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltlake.llm import inner_product, link_trust, rule_ensemble, site_lines, token_files

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"))
PAGES = "page_id long, url string, html string, host string, rule string, trust double"


def pages(spark, rows):
    """Pages with columns named like the operator's own."""
    return spark.createDataFrame([(*r, "h", "r", 9.0) for r in rows], PAGES)


def test_urls_are_split_and_the_longest_rule_decides(spark):
    urls = {
        "http://WWW.Example.org/es/3?x=/en/1#y": ("www.example.org", "/es/3", "example.org/es/", "block"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://a.notexample.org/es/": ("a.notexample.org", "/es/", "org/", "allow"),
        "x://É.com/fr/": ("É.com", "/fr/", "com/fr/", "allow"),
        "http://example.org": ("example.org", "", None, None),
        "http://example.org?a=://b.com/fr/": ("example.org", "", None, None),
        "http://telecom/fr/": ("telecom", "/fr/", None, None),
        "//example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    listed = list(urls)
    got = link_trust.judge_urls(pages(spark, [(i, u, None) for i, u in enumerate(listed)] + [(0, listed[0], "")]), RULES).collect()
    assert len(got) == len(urls) + 1
    for r in got:
        host, path, rule, verdict = urls[listed[r.page_id]]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict or verdict is None and r.verdict in ("allow", "block")


def test_distrust_follows_links_backwards_and_trust_forwards(spark):
    link = '<a href="{}">x</a>'.format
    rows = [
        (1, "http://good.org/a", link("https://FRIEND.net/x")),
        (2, "http://friend.net/a", link("//pal.net")),
        (3, "http://pal.net/a", None),
        (4, "http://bad.com/de/", None),
        (5, "http://farm.net/a", link("http://bad.com/de/") + link("/own")),
        (6, "http://feeder.net/a", link("http://farm.net/a")),
        (7, "http://island.net/a", ""),
    ]
    rules = (("allow", "org/"), ("block", "com/de/"))
    got = {r.page_id: r for r in link_trust.judge_urls(pages(spark, rows), rules).collect()}
    assert [got[i].verdict for i in range(1, 8)] == ["allow", "allow", "allow", "block", "block", "block", "allow"]
    assert got[1].trust > got[2].trust > got[3].trust > 0 == got[3].distrust
    assert got[5].distrust > got[6].distrust > 0 and got[7].trust is None


def test_neighbours_of_a_blocked_subdomain_stay_allowed(spark):
    link = '<a href="{}">x</a>'.format
    rows = [
        (1, "http://bad.blogs.net/x/", None),
        (2, "http://calm.blogs.net/a", None),
        (3, "http://bad.city.uk/x/", None),
        (4, "http://other.city.uk/a", None),
        (5, "http://fan.net/a", link("http://bad.blogs.net/")),
        (6, "http://blogs.net/good/", None),
    ]
    rules = (("block", "bad.blogs.net/x"), ("block", "bad.city.uk/x"), ("allow", "blogs.net/good"))
    got = {r.page_id: r for r in link_trust.judge_urls(pages(spark, rows), rules).collect()}
    assert [got[i].verdict for i in range(1, 7)] == ["block", "allow", "block", "allow", "block", "allow"]
    assert got[2].trust > 0 == got[2].distrust and got[4].distrust is None
    assert link_trust.judge_urls(pages(spark, []), rules).count() == 0


def test_spread_equals_power_iteration(spark):
    rng = random.Random(3)
    links = {(f"h{rng.randrange(12)}", f"h{rng.randrange(12)}"): rng.randint(1, 5) for _ in range(40)}
    seeds = {"h0": (1.0, 0.0), "h1": (0.5, 0.5), "h2": (0.0, 1.0)}
    frame = spark.createDataFrame([(*k, v) for k, v in links.items()], "src string, dst string, links long")
    seeded = spark.createDataFrame([(h, *s) for h, s in seeds.items()], "host string, trust double, distrust double")
    got = {r.host: (r.trust, r.distrust) for r in link_trust.spread(frame, seeded, rounds=7).collect()}
    for kind in (0, 1):
        start = {h: s[kind] / 1.5 for h, s in seeds.items()}
        onward = defaultdict(Counter)
        for (a, b), n in links.items():
            onward[b if kind else a][a if kind else b] += n
        score = dict(start)
        for _ in range(7):
            new = defaultdict(float, {h: 0.15 * s for h, s in start.items()})
            for a, s in score.items():
                for b, n in onward[a].items():
                    new[b] += 0.85 * s * n / sum(onward[a].values())
            score = new
        assert {h: pytest.approx(s) for h, s in score.items() if s} == {h: g[kind] for h, g in got.items() if g[kind]}


def test_site_lines(spark):
    html = '<title>Top</title><style>p{}</style><script>x="</p>"</script><p>one <b>two</b><br>n%d<!-- no --></p>\n<div> </div>Top'
    rows = [(i, f"http://A.org/{i}", html % i) for i in range(20)]
    rows += [(100, "http://b.org/", html % 0), (101, None, html % 0), (102, "http://a.org/", None), (103, "http://a.org/", "")]
    got = {r.page_id: (r.site, r.n_lines, r.n_dropped, r.text) for r in site_lines.clean_pages(pages(spark, rows), most=0.1).collect()}
    assert [got[i] for i in range(20)] == [("a.org", 4, 3, f"n{i}") for i in range(20)]
    whole = "Top\none two\nn0\nTop"
    assert got[100] == ("b.org", 4, 0, whole) and got[101] == ("", 4, 0, whole)
    assert got[102] == got[103] == ("a.org", 0, 0, "")


@pytest.mark.parametrize("size", [2, 4, 30, 300])
def test_the_share_of_pages_decides_on_sites_of_any_size(spark, size):
    lines = lambda i: ["menu", f"own {i}"] + ["notice"] * (i < size * 0.14) + ["rare"] * (i < size * 0.07)
    rows = [(i, f"http://a.org/{i}", "<br>".join(lines(i))) for i in range(size)] + [(size, "http://b.org/", "menu")]
    got = {r.page_id: r.text.split("\n") for r in site_lines.clean_pages(pages(spark, rows)).collect()}
    # On the smallest sites only one page has the notice, so it isn't repeated.
    gone = {"menu", "notice"} if size > 4 else {"menu"}
    assert got == {i: [x for x in lines(i) if x not in gone] for i in range(size)} | {size: ["menu"]}


def test_site_lines_equal_a_plain_count(spark):
    """Invented pages, some served under several urls, one very long."""
    rng = random.Random(6)
    rows = []
    for i in range(300):
        lines = [f"line {min(rng.randrange(60), rng.randrange(60))}" for _ in range(rng.randint(0, 9))]
        rows += [(1000 * n + i, f"http://s{i % 7}.org/{n}/{i}", "<p>".join(lines)) for n in range(rng.choice([1, 1, 1, 3]))]
    rows += [(9000, "http://s0.org/long", "<br>".join(f"part {i}" for i in range(50_000))), (9001, "http://two.org/a", "same"), (9002, "http://two.org/b", "same")]
    sites = defaultdict(set)
    cut = lambda html: tuple(x for x in html.replace("<br>", "<p>").split("<p>") if x)
    for _, url, html in rows:
        sites[url.split("/")[2]].add(cut(html))
    expected = {}
    for page_id, url, html in rows:
        site = sites[url.split("/")[2]]
        count = Counter(x for lines in site for x in set(lines))
        expected[page_id] = "\n".join(x for x in cut(html) if count[x] < 2 or count[x] <= 0.1 * len(site))
    got = {r.page_id: r.text for r in site_lines.clean_pages(pages(spark, rows)).collect()}
    assert got == expected and got[9001] == "same"
    assert site_lines.clean_pages(pages(spark, [])).count() == 0


def plain_top(rows, queries, k):
    found = []
    for q, v in rows:
        if q in queries and v is not None:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q and w is not None)
            found += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(found)


@pytest.mark.parametrize("block", [40, 8192])
def test_top_products_equal_all_products(spark, monkeypatch, block):
    monkeypatch.setattr(inner_product, "BLOCK", block)
    monkeypatch.setattr(inner_product, "QUERIES", 7)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 8)) * 300
    rows = [(int(i), [int(x) for x in (centres[i % 5] + rng.normal(size=8) * 40) * (1 + i % 3)]) for i in range(1500)]
    rows += [(2000 + i, rows[0][1]) for i in range(30)] + [(3000, [0] * 8), (3100, None), (3200, [-x for x in rows[0][1]])]
    frame = spark.createDataFrame([(*r, 1) for r in rows] + [(3300, [None] * 8, 1)], "vec_id long, vector array<long>, block int")
    got = inner_product.top_products(frame, F.col("vec_id") % 100 == 0, 10)
    assert sorted(map(tuple, got.collect())) == plain_top(rows, set(range(0, 4000, 100)), 10)


def test_scores_are_exact_beyond_the_precision_of_doubles(spark):
    rng = random.Random(9)
    rows = [(i, [10**8 + rng.randrange(1000) for _ in range(9)]) for i in range(700)] + [(100, [1] * 9)]
    rows = [r for i, r in enumerate(rows) if r[0] != 100 or i == 700]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = inner_product.top_products(frame, F.col("vec_id") % 100 == 0, 10)
    assert sorted(map(tuple, got.collect())) == plain_top(rows, set(range(0, 700, 100)), 10)
    with pytest.raises(Exception, match="64-bit"):
        inner_product.top_products(frame.selectExpr("vec_id", "transform(vector, x -> 100 * x) as vector"), F.lit(True)).collect()


def test_pruning_keeps_every_vector_that_scores_enough():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4000, 6)) * rng.uniform(1, 3, size=(4000, 1))
    lengths = np.sqrt((vectors**2).sum(axis=1))
    order = np.argsort(-lengths)
    vectors, lengths = vectors[order], lengths[order]
    columns = (vectors / lengths[:, None]).T
    for query in rng.normal(size=(30, 6)):
        for least in np.quantile(vectors @ query, [0.3, 0.9, 0.99, 0.9995, 1]):
            left = inner_product._candidates(query, least, columns, lengths)
            assert set(np.flatnonzero(vectors @ query >= least)) <= set(left)


def test_buckets_out_of_reach_are_skipped(spark):
    queries = spark.createDataFrame([(1, 4.0, 10.0), (2, 4.0, 3.9), (3, 4.0, -5.0), (4, 4.0, float("-inf"))], "vec_id long, length double, floor double")
    met = inner_product.within_reach(queries, [(0, 1, 4.0), (1, 2, 30.0)])
    assert sorted((r.vec_id, r.bucket.first) for r in met.collect()) == [(1, 1), (2, 0), (2, 1), (3, 0), (3, 1), (4, 0), (4, 1)]


def test_few_or_no_vectors(spark):
    schema = "vec_id long, vector array<long>"
    assert inner_product.top_products(spark.createDataFrame([], schema), F.col("vec_id") == 0).count() == 0
    few = spark.createDataFrame([(0, [1, 2]), (1, [3, 4]), (2, [3, 4])], schema)
    assert [tuple(r) for r in inner_product.top_products(few, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1, 1, 11), (0, 2, 2, 11)]
    odd = spark.createDataFrame([([1.5, -0.001],), ([None, 1.0],), ([float("nan")],), ([float("inf")],), (None,)], "v array<float>")
    assert [r[0] for r in odd.select(inner_product.whole_numbers(F.col("v"))).collect()] == [[1536, -2], None, None, None, None]


def test_scores_of_held_out_texts(spark):
    """Invented texts: prose is good, rows of symbols and of one word are bad."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 9)))
    kinds = (lambda: " ".join(word() for _ in range(80)), lambda: " | ".join(word() for _ in range(40)) + " #", lambda: (word() + " ") * 60)
    texts = [(i, kinds[i % 4 % 3](), i % 4 % 3 == 0) for i in range(800)]
    docs = spark.createDataFrame([(i, t, 0.0, "x") for i, t, _ in texts] + [(9000, None, 0.0, None), (9001, "", 0.0, "")], "doc_id long, text string, score double, label string")
    labels = spark.createDataFrame([(i, int(good)) for i, _, good in texts] + [(9000, None)], "doc_id long, quality int")
    held_out = F.col("doc_id") % 5 == 0
    got = {r.doc_id: r for r in rule_ensemble.score_quality(docs, labels, held_out).collect()}
    assert len(got) == 802 and all(0 <= r.score <= 1 for r in got.values())
    tested = [(got[i].score >= 0.7) == good for i, _, good in texts if got[i].held_out]
    assert len(tested) == 160 and np.mean(tested) > 0.97
    # Labels of held-out rows have no influence.
    other = labels.withColumn("quality", F.when(held_out, 1 - F.col("quality")).otherwise(F.col("quality")))
    again = {r.doc_id: r.score for r in rule_ensemble.score_quality(docs, other, held_out).collect()}
    assert all(again[i] == pytest.approx(r.score) for i, r in got.items())


def test_scores_without_labels(spark, nothing):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert {r.score for r in rule_ensemble.score_quality(docs, labels.limit(0), F.lit(False)).collect()} == {0.5}
    assert min(r.score for r in rule_ensemble.score_quality(docs, labels, F.lit(False)).collect()) > 0.9
    assert rule_ensemble.score_quality(nothing, labels, F.lit(False)).count() == 0


def test_tree_paths_become_rules():
    printed = """RandomForestClassificationModel: numTrees=1
  Tree 0 (weight 1.0):
    If (feature 0 <= 0.5)
     If (feature 1 <= 2.0E-4)
      Predict: 0.0
     Else (feature 1 > 2.0E-4)
      Predict: 1.0
    Else (feature 0 > 0.5)
     Predict: 1.0
"""
    a, b = ("x", False, 0.5), ("y", False, 0.0002)
    found = {r.tests for r in rule_ensemble.tree_rules(printed, ["x", "y"])}
    assert found == {(a,), (a, b), (a, ("y", True, 0.0002)), (("x", True, 0.5),)}


@pytest.mark.parametrize("block", [1, 3, 7, 1000])
@pytest.mark.parametrize("width, shared", [(2, "^file:"), (4, "^file:"), (2, "^none:")])
def test_token_counts_across_blocks(spark, workdir, monkeypatch, block, width, shared):
    monkeypatch.setattr(token_files, "SHARED", shared)
    rng = random.Random(block)
    documents = {"a": [5, 0, 0, 17, 1, 40, 2], "b": [0], "c": [30], "e": [rng.randrange(4) for _ in range(50)], "open": [3, 4, 9]}
    for name, sizes in documents.items():
        ids = [x for n in sizes for x in [*rng.choices(range(50), k=n), 99]]
        ids = ids[:-1] if name == "open" else ids
        with open(f"{workdir}/{name}", "wb") as f:
            f.write(np.array(ids, dtype=f"<u{width}").tobytes())
    open(f"{workdir}/none", "wb").close()
    got = sorted((r.path.rsplit("/", 1)[1], r.position, r.first_token, r.n_tokens) for r in token_files.count_tokens(spark, workdir, 99, width, block).collect())
    expected = [(k, i, sum(v[:i]) + i, n) for k, v in documents.items() for i, n in enumerate(v)]
    assert got == expected


def test_windows_over_a_file_hold_no_lengths(spark, workdir):
    np.array([1, 2, 99, 3, 99], dtype="<u2").tofile(f"{workdir}/a.bin")
    plans = [token_files.count_tokens(spark, workdir, 99)._jdf.queryExecution().optimizedPlan()]
    windows = []
    while plans:
        plan = plans.pop()
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
        if plan.nodeName() == "Window":
            windows.append(plan.output().mkString(" "))
    assert windows and not any("lengths#" in w for w in windows)


def test_files_cut_within_a_token_are_an_error(spark, workdir):
    with open(f"{workdir}/cut", "wb") as f:
        f.write(b"123")
    with pytest.raises(ValueError, match="cut: 3 bytes"):
        token_files.count_tokens(spark, workdir, 99)
