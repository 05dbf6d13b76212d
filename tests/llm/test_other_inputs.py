"""Suffix sorting, vectors, URLs and conversations against plain Python versions."""

import random

import numpy as np
from pyspark.sql import functions as F

from leadflow.llm import nearest, preferences, urls
from leadflow.llm.suffix_array import suffix_array


def test_suffix_array_equals_sorting():
    draw = random.Random(1)
    for _ in range(1500):
        text = [draw.randint(0, draw.choice([1, 2, 20])) for _ in range(draw.randint(0, 30))]
        assert suffix_array(np.array(text, np.int64)) == sorted(range(len(text)), key=lambda k: text[k:])


def test_nearest_vectors_against_all(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:160] = vectors[100]  # one vector many times
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16)]
    got = nearest.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0).collect()
    hits, exact = 0, vectors.astype(np.float64)
    assert {r.query_id for r in got} == set(range(0, 3000, 20))
    for query in range(0, 3000, 20):
        score = exact @ exact[query]
        want = [k for k in np.lexsort((np.arange(3000), -score)) if k != query][:20]
        mine = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 21)) and all(abs(r.score - score[r.vec_id]) < 1e-9 for r in mine)
        hits += len({r.vec_id for r in mine} & set(want))
    assert hits >= 0.95 * 20 * 150


def test_url_rules_and_reputation(spark):
    pages = [(1, "https://WWW.Example.ORG/es/5"), (2, "http://a.example.org/en/17?x"), (3, "http://example.org/en/27#y"),
             (4, "http://b.com/de/3"), (5, "http://notexample.org/es/1"), (6, None), (7, "no scheme"), (8, "http://b.net")]
    pages = [(*page, None) for page in pages]
    pages += [(100 + k, f"http://bad.net/{k}", True) for k in range(60)]
    pages += [(200 + k, f"http://good.net/{k}", False) for k in range(60)]
    got = {r.page_id: r for r in urls.judge_pages(
        spark.createDataFrame(pages, "page_id long, url string, bad boolean")).collect()}
    assert len(got) == len(pages)
    assert [(got[k].host, got[k].path, got[k].rule, got[k].verdict) for k in (1, 2, 3, 4, 5)] == [
        ("www.example.org", "/es/5", "example.org/es/", "block"), ("a.example.org", "/en/17", "example.org/en/1", "block"),
        ("example.org", "/en/27", "org/", "allow"), ("b.com", "/de/3", "com/de/", "block"),
        ("notexample.org", "/es/1", "org/", "allow")]
    assert {(got[k].host, got[k].path, got[k].rule) for k in (6, 7)} == {("", "", None)}
    assert got[130].verdict == "block" and got[230].verdict == "allow"
    assert got[130].bad_share_low < got[130].bad_share < 1


def test_sites_are_grouped_without_ports_and_users(spark):
    hosts = ["a.b.co.uk", "me@a.b.co.uk:80", "co.uk", "x.example.org.", "10.0.0.7:8080", "localhost", "", "[::1]:80"]
    got = (spark.createDataFrame([(h,) for h in hosts], "host string")
           .select(*urls.site_levels(F.col("host"))).collect())
    assert [tuple(r) for r in got] == [
        ("a.b.co.uk", "b.co.uk", "co.uk"), ("a.b.co.uk", "b.co.uk", "co.uk"), ("co.uk", "co.uk", "co.uk"),
        ("x.example.org", "example.org", "org"), ("10.0.0.7",) * 3, ("localhost",) * 3, ("",) * 3, ("[::1]",) * 3]


def test_reputation_equals_a_plain_calculation(spark):
    # site: (good pages, bad pages)
    sites = {"a.x.com": (30, 2), "b.x.com": (5, 20), "y.com": (50, 1), "z.net": (1, 9), "w.net": (0, 0), "v.org": (3, 0)}
    rows = [(site, ".".join(site.split(".")[-2:]), site.split(".")[-1], bad)
            for site, (good, worse) in sites.items() for bad in [False] * good + [True] * worse + [None]]
    got = {r.site: r for r in urls.site_reputation(
        spark.createDataFrame(rows, "site string, domain string, suffix string, bad boolean")).collect()}

    def shrink(groups, prior):
        """Posterior share and weight of groups {name: (n, bad)} with a prior share for each name."""
        known = {g: (n, bad) for g, (n, bad) in groups.items() if n}
        total = sum(n for n, _ in known.values())
        noise = {g: prior[g] * (1 - prior[g]) for g in known}
        squares = sum(n * (bad / n - prior[g]) ** 2 for g, (n, bad) in known.items())
        between = max(1e-6, (squares - sum(noise.values())) / total)
        s = min(1000, max(1, sum(n * noise[g] for g, (n, _) in known.items()) / total / between - 1))
        return {g: ((bad + s * prior[g]) / (n + s), n + s) for g, (n, bad) in groups.items()}

    def level(name):
        sums = {}
        for site, (good, bad) in sites.items():
            n, b = sums.get(name(site), (0, 0))
            sums[name(site)] = n + good + bad, b + bad
        return sums

    top = level(lambda site: "")[""]
    by_suffix = shrink(level(lambda s: s.split(".")[-1]), dict.fromkeys(("com", "net", "org"), (top[1] + .5) / (top[0] + 1)))
    domains = level(lambda s: ".".join(s.split(".")[-2:]))
    by_domain = shrink(domains, {d: by_suffix[d.split(".")[-1]][0] for d in domains})
    want = shrink(level(str), {s: by_domain[".".join(s.split(".")[-2:])][0] for s in sites})
    assert set(got) == set(sites)
    for site, (share, weight) in want.items():
        assert got[site].n == sum(sites[site]) and abs(got[site].bad_share - share) < 1e-5
        assert abs(got[site].bad_share_low - max(0, share - 1.645 * (share * (1 - share) / (weight + 1)) ** .5)) < 1e-5


def test_no_pages_give_no_verdicts(spark):
    assert urls.judge_pages(spark.createDataFrame([], "page_id long, url string, bad boolean")).collect() == []


def test_preferences_split_at_the_first_difference(spark):
    # Made-up chats for the test.
    turns = [(1, True, 0, "user", "hi"), (1, True, 1, "assistant", "good"), (1, False, 0, "user", "hi"),
             (1, False, 1, "assistant", "bad"), (1, False, 2, "user", "why"), (2, True, 0, None, None),
             (2, False, 0, "user", ""), (3, True, 0, "user", "alone"), (None, True, 0, "user", "x")]
    got = {r.pair_id: r for r in preferences.format_preferences(
        spark.createDataFrame(turns, "pair_id long, chosen boolean, turn long, role string, text string")).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1].prompt == "<|im_start|>user\nhi<|im_end|>\n" and got[1].shared_turns == 1
    assert [tuple(x) for x in got[1].chosen] == [("<|im_start|>assistant\ngood<|im_end|>\n", True)]
    assert [x.train for x in got[1].rejected] == [True, False]
    assert (got[2].shared_turns, got[2].chosen, got[2].rejected) == (1, [], [])
    assert (got[3].shared_turns, got[3].prompt, len(got[3].chosen), got[3].rejected) == (0, "", 1, [])
