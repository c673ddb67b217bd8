"""URL verdicts against a plain loop over all rules, on invented addresses."""
import itertools

from strata.llm import url_filter

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]


def expected(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([i for i, c in enumerate(rest) if c in "?#"] or [len(rest)])
        rest = rest[:cut]
        slash = rest.find("/") if "/" in rest else len(rest)
        host, path = rest[:slash], rest[slash:]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    rule, verdict = max(fits, key=lambda x: len(x[0]), default=(None, None))
    return host, path, rule, verdict or ("block" if "//ads." in (url or "") else "allow")


def test_verdicts_equal_a_loop_over_all_rules(spark):
    hosts = ["com", "example.com", "WWW.Example.com", "a.www.example.com", "badexample.com", "x.net", "net", "ads.org", "b.org", "ÀB.com", ""]
    paths = ["", "/", "/en/", "/en", "/en/1", "/EN/1", "/es/a/b", "/fr/", "/fr\n/x", "?q=/en/", "#/en/", "/x://y/"]
    urls = [f"http://{h}{p}" for h, p in itertools.product(hosts, paths)] + [None, "", "example.com/en/", "://", "a://b://c"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "1 as host", "2 as token")
    got = {r[0]: tuple(r)[1:] for r in url_filter.judge_urls(pages, url_filter.SITE_RULES + url_filter.TRACKING_RULES).collect()}
    assert got == {i: expected(u) for i, u in enumerate(urls)}


def test_path_prefix_may_end_inside_a_token_and_rules_may_lack_tokens(spark):
    rules = (url_filter.site_rule("a.org", "/en", "block"), url_filter.Rule("long", ".{30}", (), "block"))
    pages = spark.createDataFrame([(1, "http://a.org/english"), (2, "http://a.org/x"), (3, "http://b.org/" + "x" * 40), (3, None)],
                                  "page_id long, url string")
    got = sorted((r.page_id, r.verdict) for r in url_filter.judge_urls(pages, rules).collect())
    assert got == [(1, "block"), (2, "allow"), (3, "allow"), (3, "block")]
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
