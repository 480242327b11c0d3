"""Rules and reputation for web addresses."""

from __future__ import annotations

import re

from starling.llm.hosts import judge_pages

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "bad.test/ads/"), ("allow", "bad.test/ok/")]


def by_rule(url: str | None) -> tuple[str, str, str | None, str | None]:
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(rule), rule, verdict) for verdict, rule in RULES
            if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/"):])]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules_decide_first(spark):
    urls = [None, "", "no address", "http://a.ORG/x?y", "http://EXAMPLE.org/es/1#z", "ftp://www.example.org/es/", "x://notexample.org/es/",
            "http://a.org", "http://org/", "http://Ünder.org/a://b/c", "://", "http://example.org?q=/es/", "http://bad.test/ads/\n1"]
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(None, None, "y")], "page_id long, url string, host string")
    rows = judge_pages(table, RULES).collect()
    assert len(rows) == len(urls) + 1
    for row in rows:
        host, path, rule, verdict = by_rule(urls[row.page_id] if row.page_id is not None else None)
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict or verdict is None and row.verdict in ("allow", "block")


def test_reputation_decides_the_rest(spark):
    urls = [f"http://spam{i}.bad.test/ads/{j}" for i in range(30) for j in range(20)]
    urls += [f"http://fine.bad.test/ok/{j}" for j in range(200)] + [f"http://site{i}.org/{j}" for i in range(40) for j in range(20)]
    asked = {"http://spam3.bad.test/x": "block", "http://fine.bad.test/x": "allow", "http://other.example/x": "allow"}
    table = spark.createDataFrame(list(enumerate([*asked, *urls])), "page_id long, url string")
    found = {r.page_id: r.verdict for r in judge_pages(table, RULES).where("rule is null").collect()}
    assert found == dict(enumerate(asked.values()))


def test_no_pages(spark):
    assert judge_pages(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
