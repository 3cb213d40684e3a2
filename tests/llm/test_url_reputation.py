from pyspark.sql import functions as F

from orgscope.llm.url_reputation import host_reputation, judge_urls, junk_page

RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"))


def judge(spark, urls, bad="cast(null as boolean)"):
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    return {r.page_id: r for r in judge_urls(df, RULES, F.expr(bad)).collect()}


def test_parts_and_longest_rule(spark):
    want = [("HTTP://WWW.Example.COM/en/x?q#f", "www.example.com", "/en/x", "www.example.com/en/", "allow"),
            ("http://a.example.com/en/", "a.example.com", "/en/", "example.com/en/", "block"),
            ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
            ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
            ("http://example.com?x=/en/", "example.com", "", None, "allow"),
            ("http://x.net/es/1#/a", "x.net", "/es/1", "net/es/", "block"),
            ("http://É.net\n/es/", "É.net\n", "/es/", None, "allow"),
            ("x http://a.com/b://c", "a.com", "/b://c", "com/", "allow"),
            ("example.com/en/", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow")]
    got = judge(spark, [w[0] for w in want])
    for i, (_, host, path, rule, verdict) in enumerate(want):
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, rule, verdict), want[i]
    assert judge(spark, []) == {}


def test_hosts_shrink_towards_their_domain(spark):
    rows = [("a.bad.org", True)] * 200 + [("new.bad.org", None)] + [("once.good.org", True)] + [("w.good.org", False)] * 300 + [("x.fine.org", False)] * 300
    got = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert got["a.bad.org"].at_least > 0.9
    assert got["new.bad.org"].bad_share > 0.5 > got["once.good.org"].at_least
    assert got["w.good.org"].at_most < 0.1
    assert all(0 <= r.at_least <= r.bad_share <= r.at_most <= 1 for r in got.values())


def test_blocked_only_with_enough_evidence(spark):
    got = judge(spark, ["http://bad.org/1"] * 60 + ["http://ok.org/0"] * 60 + ["http://few.org/1"] , "url like '%/1'")
    assert got[0].verdict == "block" and got[60].verdict == "allow" and got[120].verdict == "allow"


def test_junk_pages(spark):
    df = spark.createDataFrame([("<p>a### b*** c</p><script>x%%% y</script>",), ("<p class='x'>plain words, here.</p>",), ("<br>",), (None,)], "html string")
    assert [r[0] for r in df.select(junk_page(F.col("html"))).collect()] == [True, False, None, None]
