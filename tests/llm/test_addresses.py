"""Address rules against a comparison of every page with every rule. All addresses are made up for the tests."""

import re
from itertools import product

from tarmac.llm import addresses

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def parts(url):
    found = re.search("://([^/?#]*)([^?#]*)", url or "")
    return (found[1].translate(LOWER), found[2]) if found else ("", "")


def verdict(url, rules, otherwise="allow"):
    host, path = parts(url)
    fitting = []
    for rule, says in rules.items():
        of, start = re.fullmatch("([^/]*)(.*)", rule).groups()
        if (host == of or host.endswith("." + of)) and path.startswith(start):
            fitting.append((len(rule), len(of), says, rule))
    best = max(fitting, default=(0, 0, otherwise, None))
    return host, path, best[3], best[2]


def test_every_page_gets_its_longest_rule(spark):
    rules = {**addresses.SITE_RULES, "org": "block", "a.org/x": "allow", "a.org/x/y/zeta": "block", "b.a.org/x": "block", "a.org/xy": "allow"}
    hosts = ["com", "example.com", "www.EXAMPLE.com", "notexample.com", "a.org", "b.a.org", "c.b.a.org", "evil.net", "net", "com.", "", "user@a.org:80", "É.org"]
    paths = ["", "/", "/en", "/en/", "/en/1?q=/es/", "/es/#/fr/", "/x", "/xyz", "/x/y/zeta/1", "/x/y/z", "//", "?a", "#b", "/" * 3000, "/x" * 2000]
    urls = [f"https://{h}{p}" for h, p in product(hosts, paths)] + [None, "", "com/", "mailto:a@example.com", "x://a://example.com/en/", "https://a.org/x"]
    pages = spark.createDataFrame([(i, u, "mine", "h") for i, u in enumerate(urls)], "page_id long, url string, rule string, `my.host` string")
    got = addresses.judged(pages, addresses.rule_table(spark, rules))
    assert got.columns == ["page_id", "url", "rule", "my.host", "host", "path", "verdict"]
    rows = got.collect()
    assert len(rows) == len(urls)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == verdict(r.url, rules), r.url


def test_without_rules_without_pages_and_with_rules_given_twice(spark):
    pages = spark.createDataFrame([("http://a.com/",), ("http://a.com/",), (None,)], "url string")
    none = addresses.rule_table(spark, {})
    assert [r.verdict for r in addresses.judged(pages, none, otherwise="block").collect()] == ["block"] * 3
    assert addresses.judged(pages.limit(0), addresses.rule_table(spark, addresses.SITE_RULES)).count() == 0
    twice = none.union(addresses.rule_table(spark, {"com": "allow"})).union(addresses.rule_table(spark, {"com": "block"}))
    assert sorted(r.verdict for r in addresses.judged(pages, twice).collect()) == ["allow", "block", "block"]


def test_pages_don_t_reach_python(spark):
    pages = spark.range(3).selectExpr("concat('http://a.com/', id) as url")
    plan = addresses.judged(pages, addresses.rule_table(spark, addresses.SITE_RULES))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Cartesian" not in plan and "NestedLoop" not in plan
