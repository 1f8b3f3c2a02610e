import re

from roadstar.llm.url_filter import HOST_RULES, judge_pages


def expected(url):
    """Host, path and rule in plain Python."""
    if url is None or "://" not in url:
        return "", "", None
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.DOTALL).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for _, r in HOST_RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


# Addresses made up for the test.
ODD = [None, "", "nothing", "http://", "http://COM/", "x://a.com", "https://WWW.Example.COM/en/1?a=http://b.net/es/", "http://xexample.com/en/", "http://é.net/es/#x", "http://a.net?x/es/", "http://a.org/b://c", "http://.com/", "a\n://b.net/fr/\nx"]


LABELS = "doc_id long, quality int, toxic int"


def test_rules_and_mined_combinations(spark):
    urls = ODD + [f"https://{'bad' if i % 3 else 'good'}.site{i % 7}.{'net' if i % 3 else 'com'}/{'es' if i % 3 else 'fr'}/{i}" for i in range(300)] + ["http://bad.new.org/de/1", "http://good.new.org/de/1"]
    df = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, tokens string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0), 0) for i in range(300)], LABELS)
    found = {r.page_id: r for r in judge_pages(df, labels).collect()}
    assert len(found) == len(urls)
    verdicts = {rule: verdict for verdict, rule in HOST_RULES}
    for i, url in enumerate(urls):
        assert (found[i].host, found[i].path, found[i].rule) == expected(url), url
        assert found[i].verdict == verdicts.get(found[i].rule, found[i].verdict) and found[i].verdict in ("allow", "block")
    assert found[len(urls) - 2].verdict == "block" and found[len(urls) - 1].verdict == "allow" and found[0].verdict == "allow"


def test_empty_table(spark):
    assert judge_pages(spark.createDataFrame([], "page_id long, url string"), spark.createDataFrame([], LABELS)).collect() == []


def test_combinations_come_from_labels_not_from_host_rules(spark):
    """Addresses and labels are made up for the test."""
    hosts = ["a.example.com/en", "b.example.net/es", "c.example.net/en", "d.example.org/en", "spam.example.org/de"]
    pages = [(i, f"http://{hosts[i % 5]}/{i}{['', '/', '.html', '?page=2', '#top'][i // 5 % 5]}") for i in range(200)]
    labels = [(i, int(i % 5 != 4), 0) if i % 2 else (i, 1, int(i % 5 == 4)) for i in range(100)] + [(101, None, None)]
    found = judge_pages(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(labels, LABELS)).collect()
    assert {r.page_id for r in found if r.rule is None and r.verdict == "block"} == set(range(4, 200, 5))


def test_few_labelled_pages_block_no_others(spark):
    """Addresses and labels are made up for the test."""
    pages = spark.createDataFrame([(i, f"http://h{i % 10}.example.org/en/{i}") for i in range(40)], "page_id long, url string")
    labels = spark.createDataFrame([(i, int(i != 3), 0) for i in range(20)], LABELS)
    assert {r.verdict for r in judge_pages(pages, labels).collect()} == {"allow"}
