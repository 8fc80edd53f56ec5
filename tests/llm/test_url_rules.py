from erario.llm.jobs import URL_LIST
from erario.llm.url_rules import judge_urls

URLS = [("http://A.Example.com/en/1?x=/y", "a.example.com", "/en/1", "example.com/en/"), ("https://www.example.com/en/2#top", "www.example.com", "/en/2", "www.example.com/en/"),
        ("x://m.www.example.com/en/", "m.www.example.com", "/en/", "www.example.com/en/"), ("x://notexample.com/en/", "notexample.com", "/en/", "com/"),
        ("http://b.net/es/1", "b.net", "/es/1", "net/es/"), ("http://com", "com", "", None), ("http://h.org?a://b", "h.org", "", None),
        ("no scheme", "", "", None), (None, "", "", None), ("", "", "", None)]


def test_the_longest_list_rule_decides(spark):
    table = spark.createDataFrame([(i, u[0], "x") for i, u in enumerate(URLS)], "page_id int, url string, rule string")
    found = {r.page_id: r for r in judge_urls(table, URL_LIST).collect()}
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(len(URLS))] == [u[1:] for u in URLS]
    assert found[4].verdict == "block" and found[3].verdict == "allow"


def test_mined_combinations_decide_the_rest(spark):
    urls = [f"http://shop{i}.net/fr/{i}" for i in range(30)] + [f"http://shop{i}.com/de/{i}" for i in range(30)]
    table = spark.createDataFrame([(u,) for u in [*urls, "http://new.org/fr/1", "http://new.org/de/1"]], "url string")
    found = {r.url: r.verdict for r in judge_urls(table, URL_LIST).collect()}
    assert (found["http://new.org/fr/1"], found["http://new.org/de/1"]) == ("block", "allow")
    assert judge_urls(table.limit(0), URL_LIST).count() == 0


def test_long_urls_take_no_more_combinations(spark):
    """A long path that many URLs share, one of 1000 segments, and rules that hold for either word of a pair."""
    deep = "/".join(f"level{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(60))
    long = "/".join(f"part{chr(97 + i // 676)}{chr(97 + i // 26 % 26)}{chr(97 + i % 26)}" for i in range(1000))
    urls = [f"http://a{i}.net/es/casa/{i}" for i in range(40)] + [f"http://b{i}.com/{deep}/{i}" for i in range(10)] + [f"http://c.com/{long}"]
    asked = {"http://new.org/es/1": "block", "http://new.org/casa/1": "block", f"http://new.org/{deep}": "allow", f"http://new.org/{long}": "allow"}
    found = {r.url: r.verdict for r in judge_urls(spark.createDataFrame([(u,) for u in [*urls, *asked]], "url string"), URL_LIST).collect()}
    assert {u: found[u] for u in asked} == asked


def test_a_rule_needs_several_urls(spark):
    urls = ["http://a.net/es/rare"] * 2 + [f"http://b{i}.com/de" for i in range(9)] + ["http://new.org/rare"]
    found = {r.url: r.verdict for r in judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), URL_LIST).collect()}
    assert found["http://new.org/rare"] == "allow"
