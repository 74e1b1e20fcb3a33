"""URL parts, rules and host reputation."""

import random

import pytest

from paylake.llm.jobs import URL_RULES
from paylake.llm.url_filter import Rule, host_reputation, judge_urls, reputations

PARTS = {
    "http://A.Example.ORG/en/1?x=/": ("a.example.org", "/en/1", "example.org/en/1", "block"),
    "https://example.org/es/": ("example.org", "/es/", "example.org/es/", "block"),
    "https://example.org/de/9#/es/": ("example.org", "/de/9", "org/", "allow"),
    "https://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
    "https://example.org": ("example.org", "", None, "allow"),
    "x://y.com/fr/a://b.org/": ("y.com", "/fr/a://b.org/", "com/fr/", "allow"),
    "//www.com/de/": ("", "", None, "allow"),
    "http://ÉX.com/de/\n?": ("Éx.com", "/de/\n", "com/de/", "block"),
    "http://?q": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, u, "x", True) for i, u in enumerate(PARTS)], "page_id long, url string, host string, bad boolean")
    found = judge_urls(pages, spark.createDataFrame([], "id long, bad boolean"), URL_RULES).collect()
    assert {r["page_id"]: tuple(r)[1:] for r in found} == dict(enumerate(PARTS.values()))
    assert judge_urls(pages.limit(0), spark.createDataFrame([(1, True)], "id long, bad boolean"), URL_RULES).collect() == []


def test_reputation_needs_evidence_and_borrows_it(spark):
    rows = [("spam.bad.com", True)] * 60 + [("new.bad.com", True)] * 2 + [("good.net", False)] * 300 + [("good.net", True)] * 3
    rows += [("one.good.net", True), ("other.com", False), (None, True), ("good.net", None)] + [(f"h{i}.fine.org", i % 9 == 0) for i in range(90)]
    found = {r["host"]: r for r in host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert found["good.net"]["pages"] == 303
    assert found["spam.bad.com"]["bad_at_least"] > 0.8
    assert found["good.net"]["bad_share"] < 0.05
    assert found["one.good.net"]["bad_at_least"] < 0.5
    assert found["new.bad.com"]["bad_share"] > found["one.good.net"]["bad_share"]


def test_pages_of_a_bad_host_are_blocked(spark):
    pages = spark.createDataFrame([(i, f"http://{'bad' if i < 80 else 'good'}.example.net/{i}") for i in range(200)], "page_id long, url string")
    outcomes = spark.createDataFrame([(i, i < 80) for i in range(0, 200, 2)], "id long, bad boolean")
    found = {r["page_id"]: r["verdict"] for r in judge_urls(pages, outcomes).collect()}
    assert found == {i: "block" if i < 80 else "allow" for i in range(200)}


@pytest.mark.parametrize("rows", [[], [("a.b", True)], [("a.b", None)]])
def test_little_evidence(spark, rows):
    assert all(0 <= r["bad_at_least"] <= 1 for r in host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect())


def plain_reputations(rows, bound=1.645):
    """The same posteriors in plain Python; hosts here have names like ``a.b.c``."""
    counts = {}
    for host, bad in rows:
        for level, name in (("host", host), ("domain", host.split(".", 1)[1]), ("suffix", host.rsplit(".", 1)[1]), ("all", "")):
            n, k = counts.setdefault(level, {}).get(name, (0, 0))
            counts[level][name] = n + 1, k + bad
    n, k = counts["all"][""]
    share, out = {"": k / n}, {}
    for level, parent in (("suffix", lambda x: ""), ("domain", lambda x: x.rsplit(".", 1)[1]), ("host", lambda x: x.split(".", 1)[1])):
        groups = [(x, n, k, share[parent(x)]) for x, (n, k) in counts[level].items()]
        spread = sum((k - n * p) ** 2 / max(p * (1 - p), 1e-9) for _, n, k, p in groups)
        pairs = sum(n * (n - 1) for _, n, _, _ in groups)
        strength = 1 / min(0.99, max(0.001, (spread - sum(n for _, n, _, _ in groups)) / pairs)) - 1
        share = {x: (k + p * strength) / (n + strength) for x, n, k, p in groups}
        out[level] = {x: (n, share[x], max(0, share[x] - bound * (share[x] * (1 - share[x]) / (n + strength + 1)) ** 0.5)) for x, n, _, _ in groups}
    return out


def test_posteriors_equal_plain_python(spark):
    rng = random.Random(5)
    names = [f"{a}.{b}.{c}" for a in "pqr" for b in ("m", "n", "o") for c in ("com", "net")]
    rows = [(h, rng.random() < rng.choice([0.1, 0.5, 0.9]) * (0.3 + names.index(h) / 20)) for h in rng.choices(names, k=900)]
    want, found = plain_reputations(rows), reputations(spark.createDataFrame(rows, "host string, bad boolean"))
    for level, groups in want.items():
        got = {r[level]: tuple(r)[1:] for r in found[level].collect()}
        assert got.keys() == groups.keys() and all(got[x] == pytest.approx(groups[x]) for x in got)


def test_new_hosts_are_judged_by_their_domain_and_suffix(spark):
    rules = (Rule("block", "farm.com", "/x"), Rule("allow", "good.com", "/"), Rule("block", "bad", "/x"), Rule("block", "a.co.uk", "/x"), Rule("allow", "b.co.uk", "/x"))
    urls = [f"http://h{i % 40}.farm.com/x{i}" for i in range(400)] + [f"http://w.good.com/{i}" for i in range(400)] + [f"http://s{i}.q{i}.bad/x" for i in range(200)]
    urls += [f"http://www.{c}.co.uk/x{i}" for c in "ab" for i in range(200)]
    asked = {"http://new.farm.com/y": "block", "http://w.good.com": "allow", "http://new.org/y": "allow", "http://other.bad/y": "block", "http://new.a.co.uk/y": "block", "http://new.b.co.uk/y": "allow"}
    pages = spark.createDataFrame([(str(u), u) for u in [*urls, *asked]], "page_id string, url string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in judge_urls(pages, rules=rules).collect()}
    assert {u: found[u] for u in asked} == {u: (None, v) for u, v in asked.items()}
