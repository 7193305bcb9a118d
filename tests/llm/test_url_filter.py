"""Address rules against a plain search through the list."""

from __future__ import annotations

import random

from pollfacts.llm.url_filter import RULES, judge_addresses


def judged(url: str | None, rules: dict[str, str]) -> tuple:
    rest = (url or "").partition("://")[2]
    cut = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:].partition("?")[0].partition("#")[0]
    fits = []
    for rule in rules:
        rule_host, _, rule_path = rule.partition("/")
        if f".{host}".endswith(f".{rule_host}") and path.startswith("/" + rule_path):
            fits.append(rule)
    rule = max(fits, key=len, default=None)
    return host, path, rule, rules.get(rule, "allow")


def test_rules(spark):
    rng = random.Random(4)
    hosts = ["example.net", "a.example.net", "Example.COM", "x.org", "fr.x.org", "badnet", "net", "", "é.ÉX.net", "a..b:80"]
    paths = ["", "/", "/en/1", "/en", "/de/x?y=/en/", "/fr/#top", "?q://net/", "#/", "/de/\n/fr/"]
    urls = [None, "", "no scheme/net/", "://", *(f"{s}://{h}{p}" for s in ("http", "") for h in hosts for p in paths)]
    urls += [f"http://h{rng.randrange(3000)}.net/p{i}" for i in range(2000)] + urls[:50]
    pages = spark.createDataFrame([(i, u, "x", "x") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    many = RULES | {f"h{i}.net/": rng.choice(["allow", "block"]) for i in range(0, 3000, 3)}
    for rules in (RULES, many):
        found = {r.page_id: tuple(r)[1:] for r in judge_addresses(pages, rules).collect()}
        assert found == {i: judged(u, rules) for i, u in enumerate(urls)}
    assert judge_addresses(pages.limit(0)).count() == 0


def test_ids_beside_a_null(spark):
    pages = spark.createDataFrame([((1 << 60) + 1, "http://a.net/"), (None, None)], "page_id long, url string")
    assert {r.page_id for r in judge_addresses(pages).collect()} == {(1 << 60) + 1, None}
