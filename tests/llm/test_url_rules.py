"""URL parsing, listed rules and mined rules on made-up URLs."""

import itertools
import random

from ledgerflow.llm import url_rules
from ledgerflow.llm.url_rules import RULES, judge_urls


def by_hand(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    for mark in "?#":
        rest = rest.split(mark)[0]
    host, slash, path = rest.partition("/")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [h + p for _, h, p in RULES if (host == h or host.endswith("." + h)) and (slash + path).startswith(p)]
    return host, slash + path, max(fits, key=len, default=None)


def test_listed_rules_and_odd_urls(spark):
    urls = [None, "", "x", "http://", "http://a.ORG", "http://ÉA.org/", "https://example.org/es/1", "https://m.example.org/en/12?x=/", "https://notexample.org/es/",
            "ftp://b.com/de/#a://c.org/", "http://c.com/fr/x", "http://d.net/de/1", "http://org/", "http://e.com?u=/de/", "http://e.com/a b\n?q", "http://d.net/de/1"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rows = {r.page_id: r for r in judge_urls(pages).collect()}
    assert {i: (r.host, r.path, r.rule) for i, r in rows.items()} == {i: by_hand(u) for i, u in enumerate(urls)}
    verdict = {h + p: v for v, h, p in RULES}
    assert all(r.verdict == verdict[r.rule] for r in rows.values() if r.rule) and {r.verdict for r in rows.values()} <= {"allow", "block"}
    assert judge_urls(pages.limit(0)).collect() == []


def test_mined_rules_judge_the_rest(spark):
    rules = (("block", "bad.example", "/"), ("allow", "good.example", "/"))
    urls = [f"http://bad.example/casino/{i}" for i in range(50)] + [f"http://good.example/news/{i}" for i in range(50)]
    urls += ["http://other.test/casino/7?page=1", "http://other.test/news/7", "http://other.test/else"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.url: r.verdict for r in judge_urls(pages, rules).where("rule is null").collect()}
    assert found == {urls[-3]: "block", urls[-2]: "allow", urls[-1]: "allow"}


def test_mined_rules_equal_brute_force(spark):
    """Every combination of tokens is tried on made-up URLs; some tokens always occur together."""
    rng = random.Random(4)
    listed = (("block", "bad.test", "/"), ("allow", "good.test", "/"))
    words = ["a", "b", "c", "d", "e/f"]
    urls = [f"http://{rng.choice(['bad', 'good', 'other'])}.test/" + "/".join(rng.sample(words, rng.randint(1, 3))) for _ in range(120)]
    urls += ["http://other.test/f", "http://other.test/e/a"]
    tokens = [{f"host {part}" for part in u.split("/")[2].split(".")} | {f"path {word}" for word in u.split("/")[3:]} for u in urls]
    labelled = [(t, "block" if "bad" in u else "allow") for u, t in zip(urls, tokens) if "other" not in u]
    rules = []
    names = sorted(set().union(*(t for t, _ in labelled)))
    for size in range(1, 7):
        for chosen in itertools.combinations(names, size):
            found = [verdict for t, verdict in labelled if t.issuperset(chosen)]
            for verdict in set(found):
                share = found.count(verdict) / len(found)
                if share >= url_rules.MIN_CONFIDENCE and found.count(verdict) >= url_rules.MIN_SUPPORT * len(labelled):
                    rules.append((share, found.count(verdict), verdict, chosen))
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in judge_urls(pages, listed).where("rule is null").collect():
        fitting = [rule[:3] for rule in rules if tokens[r.page_id].issuperset(rule[3])]
        assert r.verdict == max(fitting, default=(0, 0, "allow"))[2]


def test_tokens_that_always_occur_together(spark):
    """Made-up URLs with 25 query names each: few rules, and any one of the names is enough to judge by."""
    query = "&".join(f"name{chr(97 + i)}=1" for i in range(25))
    listed = (("block", "bad.test", "/"), ("allow", "good.test", "/"))
    urls = [f"http://bad.test/{i}?{query}" for i in range(30)] + [f"http://good.test/{i}" for i in range(30)] + ["http://other.net/1?nameq=2", "http://other.net/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert [r.verdict for r in judge_urls(pages, listed).where("rule is null").orderBy("page_id").collect()] == ["block", "allow"]
    labelled = spark.createDataFrame([(["a", "b"], "x"), (["a", "b", "c"], "x"), (["c"], "y")], "tokens array<string>, verdict string")
    assert spark.range(1).select(url_rules.alike_tokens(labelled, 0.1)).first()[0] == {"a": "a", "b": "a"}
