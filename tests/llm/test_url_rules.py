"""URL verdicts against a plain reading of the rules, and globs against regular expressions."""

from __future__ import annotations

import random
import re
from collections import Counter

from sylvan.llm.url_rules import RULES, GlobAutomaton, judge_urls


def expected(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = re.split("[?#]", url.split("://", 1)[1])[0]
    host, slash, path = rest.partition("/")
    host, path = re.sub("[A-Z]", lambda m: m[0].lower(), host), slash + path
    fits = [r for r in RULES for h, p in [r.place.split("/", 1)]
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    best = max(fits, key=lambda r: len(r.place), default=None)
    return host, path, best and best.place, best.verdict if best else "allow"


def test_verdicts(spark, sf01):
    urls = [r.url for r in spark.read.parquet(f"{sf01}/pages.parquet").select("url").collect()]
    urls += [None, "", "no scheme.com/", "http://", "http://EXAMPLE.com", "http://Example.COM/en/?a=/b", "http://www.example.com/en/x",
             "http://a.www.example.com/en/", "http://notexample.com/en/", "http://example.com/EN/", "http://org/x.com/", "ftp://a.net/es/#q",
             "http://example.com:80/en/", "x://net/fr/://com/", "http://é.net/fr/ü", "http://a.net?/es/", "http://a.com/" + "y" * 70_000, "http://a\nb.com/\n"]
    pages = spark.createDataFrame([(i, u, "clash", 1) for i, u in enumerate(urls)] * 2, "page_id long, url string, host string, rule int")
    got = Counter(map(tuple, judge_urls(pages).collect()))
    assert got == Counter((i, *expected(u)) for i, u in enumerate(urls)) + Counter((i, *expected(u)) for i, u in enumerate(urls))
    assert judge_urls(pages.limit(0)).count() == 0


def test_automaton_equals_regular_expressions():
    draw = random.Random(1)
    globs = ["".join(draw.choice(["a", "b", "/", "*", "**", "ab"]) for _ in range(draw.randrange(1, 40))) for _ in range(60)]
    globs = [re.sub(r"\*{3,}", "**", g) for g in globs]
    texts = ["".join(draw.choice("ab/") for _ in range(draw.randrange(0, 60))) for _ in range(400)]
    found = GlobAutomaton(globs).matches([t.encode() for t in texts])
    for column, glob in enumerate(globs):
        pattern = re.compile("".join({"**": ".*", "*": "[^/]*"}.get(p, re.escape(p)) for p in re.findall(r"\*\*|\*|[^*]", glob)))
        assert found[:, column].tolist() == [bool(pattern.fullmatch(t)) for t in texts]
