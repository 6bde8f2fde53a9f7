import random
import re

from logtally.llm.urlfilter import GlobAutomaton, SiteRule, judge_urls


def plain_match(pattern, text):
    parts = re.split(r"(\*\*|\*|\?)", pattern)
    kinds = {"**": "(?s:.*)", "*": "[^/]*", "?": "[^/]"}
    return re.fullmatch("".join(kinds.get(p, re.escape(p)) for p in parts), text) is not None


def test_automaton_matches_regular_expressions():
    rng = random.Random(1)
    patterns = ["", "*", "**", "a*b", "*ab/**"] + ["".join(rng.choices(["a", "b", "/", "*", "**", "?"], k=rng.randint(1, 12))) for _ in range(60)]
    patterns = [p.replace("***", "**").replace("***", "**") for p in patterns if "***" not in p]
    texts = ["", "a", "é"] + ["".join(rng.choices("aab/", k=rng.randint(0, 14))) for _ in range(300)]
    got = GlobAutomaton(patterns).match([t.encode() for t in texts])
    for t, row in zip(texts, got):
        if t.isascii():
            assert row.tolist() == [plain_match(p, t) for p in patterns], t


RULES = [SiteRule("block", "net", "/"), SiteRule("allow", "example.net", "/en/"), SiteRule("block", "example.com", "/de/"), SiteRule("allow", "org", "/fr/")]


def test_rules_and_odd_urls(spark):
    cases = {
        "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/en": ("example.net", "/en", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://x.net": ("x.net", "", None, "allow"),
        "http://x.com/y.net/": ("x.com", "/y.net/", None, "allow"),
        "http://b.example.com/de/?://c.net/": ("b.example.com", "/de/", "example.com/de/", "block"),
        "http://b.org/FR/#/fr/": ("b.org", "/FR/", None, "allow"),
        "http://www.cheap-pills.org/fr/1": ("www.cheap-pills.org", "/fr/1", "org/fr/", "allow"),
        "http://www.cheap-pills.org/en/1": ("www.cheap-pills.org", "/en/1", None, "block"),
        "no scheme.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "x://" + "a" * 5000 + ".net/": ("a" * 5000 + ".net", "/", "net/", "block"),
    }
    pages = spark.createDataFrame([(u, "x") for u in cases], "url string, host string")
    got = judge_urls(pages, RULES)
    assert {r.url: tuple(r["filter"]) for r in got.collect()} == cases
    assert judge_urls(pages.limit(0), RULES).count() == 0
