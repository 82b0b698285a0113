"""URL verdicts against a plain search of the rules.  All hosts are invented for the tests."""

from __future__ import annotations

import random

from runlake.llm.url_filter import judge_urls

_PAGES = "page_id bigint, url string, host string, verdict int"


def _expected(host: str, path: str, rules: dict[str, str]) -> tuple[str | None, str]:
    fitting = []
    for rule, verdict in rules.items():
        end, slash, start = rule.partition("/")
        if ("." + host).endswith("." + end) and path.startswith(slash + start):
            fitting.append((len(rule), rule, verdict))
    return max(fitting)[1:] if fitting else (None, "allow")


def _table(spark, rules: dict[str, str]):
    parts = [(r[:r.find("/") % (len(r) + 1)], r[r.find("/") % (len(r) + 1):], v) for r, v in rules.items()]
    return spark.createDataFrame(parts, "host string, path string, verdict string")


def test_equals_a_plain_search(spark):
    rng = random.Random(3)
    hosts = [".".join(rng.choices("abcdef", k=rng.randint(1, 4))) for _ in range(400)]
    paths = ["", "/", "/x", "/x/", "/x/y", "/xy/z", "/q/r/s"]
    rules = {rng.choice(hosts) + rng.choice(paths): rng.choice(["allow", "block"]) for _ in range(300)}
    urls = [(rng.choice(hosts), rng.choice(paths)) for _ in range(3000)]
    pages = spark.createDataFrame([(i, f"HTTP://{h.upper()}{p}{rng.choice(['', '?u=http://a/', '#/x'])}", "x", i) for i, (h, p) in enumerate(urls)], _PAGES)
    for at_once in (1000, 100):  # in one part, and in several
        found = {r.page_id: r for r in judge_urls(pages, _table(spark, rules), keys_at_once=at_once).collect()}
        for i, (host, path) in enumerate(urls):
            assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == (host, path, *_expected(host, path, rules))


def test_odd_urls_and_rules(spark):
    urls = [None, "", "no scheme/a", "x://", "http://É.A/b\nc?d", "http://" + "a." * 50_000 + "net/x", "http://b.net", "http://b.net", "a://b://c/"]
    pages = spark.createDataFrame([(i, u, "x", i) for i, u in enumerate(urls)], _PAGES)
    rules = _table(spark, {"net/": "block", "a/b": "allow"}).union(spark.createDataFrame([("a", "/b", "block"), (None, "/", "block")], "host string, path string, verdict string"))
    found = [(r.host[:5], r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).orderBy("page_id").collect()]
    assert found == [("", "", None, "allow")] * 4 + [("É.a", "/b\nc", "a/b", "block"), ("a.a.a", "/x", "net/", "block"),
                                                     ("b.net", "", None, "allow"), ("b.net", "", None, "allow"), ("b:", "//c/", None, "allow")]
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
