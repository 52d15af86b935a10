import pytest

from flatreg.llm import queries, url_filter

CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("no scheme/casino", "", "", None, "block"),
    ("http://Shop.Example.NET/en/a?b#c", "shop.example.net", "/en/a", "example.net/en/", "allow"),
    ("http://example.net/de", "example.net", "/de", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net?x=/en/", "example.net", "", None, "allow"),
    ("https://notexample.com/de/x", "notexample.com", "/de/x", None, "allow"),
    ("https://a.b.example.com/de/x", "a.b.example.com", "/de/x", "example.com/de/", "block"),
    ("https://x.org/fr/casino", "x.org", "/fr/casino", "org/fr/", "allow"),
    ("https://x.org/FR/casino", "x.org", "/FR/casino", None, "block"),
    ("http://essex.com/bet", "essex.com", "/bet", None, "allow"),
    ("http://x.com/bet/bet-bet", "x.com", "/bet/bet-bet", None, "allow"),
    ("http://x.com/bet?poker", "x.com", "/bet", None, "block"),
    ("http://x.com/" + "a/" * 50_000 + "XXX", "x.com", "/" + "a/" * 50_000 + "XXX", None, "block"),
]


@pytest.mark.parametrize("times", [1, 3])
def test_verdicts(spark, times):
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(CASES)] * times, "page_id long, url string, host string")
    got = url_filter.filter_urls(pages, queries.SITE_RULES).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule or "", r.verdict) for r in got) == sorted((i, c[1], c[2], c[3] or "", c[4]) for i, c in enumerate(CASES) for _ in range(times))


def test_no_rows_and_no_terms(spark):
    pages = spark.createDataFrame([(1, "http://x.com/casino")], "page_id long, url string")
    assert url_filter.filter_urls(pages.where("page_id > 1"), {}).count() == 0
    assert url_filter.filter_urls(pages, {}, strict=(), soft=()).first().verdict == "allow"
