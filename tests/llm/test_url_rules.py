import re

from eventide.llm.url_rules import SITE_RULES, judge_urls, page_verdicts


def judged(url, rules=SITE_RULES):
    rest = (url or "").partition("://")[2]
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    found = []
    for verdict, rule in rules:
        rule_host, _, rule_path = rule.partition("/")
        if ("." + host).endswith("." + rule_host) and path.startswith("/" + rule_path):
            found.append((len(rule), rule, verdict))
    best = max(found, default=(0, None, "allow"))
    return host, path, best[1], best[2]


# Addresses made up for the test.
URLS = [
    None, "", "nothing", "http://", "http://net/", "http://a.NET/x", "http://a.net", "http://b.net?q=/", "https://m.example.net/en/1", "https://example.net/en",
    "https://notexample.net/en/2", "http://x.example.com/de/1#t", "http://example.com/den/", "http://x.org/fr/a/b/c?d", "ftp://a/://b.net/", "http://a.org/fr/\nnew", "http://ÀB.net/",
]


def test_urls(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS * 2)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(SITE_RULES, "verdict string, rule string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert got == {i: judged(u) for i, u in enumerate(URLS * 2)}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_pages(spark, data_root):
    for part in ("sf0.01", "odd"):
        pages = spark.read.parquet(f"{data_root}/{part}/pages.parquet")
        assert sorted(map(str, page_verdicts(spark, f"{data_root}/{part}").collect())) == sorted(
            str(r) for r in spark.createDataFrame([(p.page_id, *judged(p.url)) for p in pages.collect()], "page_id long, host string, path string, rule string, verdict string").collect()
        )


def test_plan_has_no_python(spark, data_root):
    plan = page_verdicts(spark, f"{data_root}/sf0.01")._jdf.queryExecution().toString()
    assert "Python" not in plan and "Cartesian" not in plan and "html" not in plan.partition("Physical Plan")[2]
