import pytest

from ledgerflow.llm import url_rules

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


@pytest.mark.parametrize(
    ("url", "host", "path", "rule", "verdict"),
    [
        ("http://A.Example.NET/en/1?q=/x", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://a.example.net/fr/1#x", "a.example.net", "/fr/1", "net/", "block"),
        ("https://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("https://myexample.com/de/", "myexample.com", "/de/", None, "allow"),
        ("x://y.org?z://w", "y.org", "", None, "allow"),
        ("//y.org/fr/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_given_rules(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "extra")], "page_id long, url string, host string")
    none = spark.createDataFrame([], "url string, bad boolean")
    (row,) = url_rules.judge_urls(pages, none, RULES).collect()
    assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)


def test_mined_combinations_block_only_where_all_tokens_meet(spark):
    # Made-up sites: "win" is bad only together with "casino".
    urls = [(f"http://casino-win.s{i}.example/en/{i}", True) for i in range(30)]
    urls += [(f"http://casino-art.s{i}.example/en/{i}", False) for i in range(30)]
    urls += [(f"http://win.s{i}.example/en/{i}", False) for i in range(30)] + [(None, True), ("http://x.example/", None)]
    labelled = spark.createDataFrame(urls, "url string, bad boolean")
    pages = spark.createDataFrame(
        [(1, "http://win.casino.new.test/a"), (2, "http://win.new.test/a"), (3, "http://casino.test/"), (3, "http://casino.test/"), (4, None)],
        "page_id long, url string",
    )
    found = [(r.page_id, r.verdict, r.mined_rule) for r in url_rules.judge_urls(pages, labelled, []).orderBy("page_id").collect()]
    assert found == [(1, "block", "host:casino host:win"), (2, "allow", None), (3, "allow", None), (3, "allow", None), (4, "allow", None)]
