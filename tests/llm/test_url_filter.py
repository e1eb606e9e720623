"""URL parts and rules against plain Python, and trees on URLs they were not fitted on."""

import random
import re

from marquee.llm.url_filter import FEATURES, PAGE_RULES, UrlJudge, UrlRule, example_urls, judge_urls, judged_pages, url_parts


def plain(url):
    if not url or "://" not in url:
        return "", "", None, None
    host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", url.split("://", 1)[1], re.S).groups()
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    best = None
    for r in PAGE_RULES:
        h, p = r.text.split("/", 1)
        if (host == h or host.endswith("." + h)) and path.startswith("/" + p) and (best is None or len(r.text) > len(best.text)):
            best = r
    return host, path, best and best.text, best and best.verdict


def test_parts_and_rules(spark):
    urls = ["http://A.Example.NET/en/1?x=http://y/", "https://example.net/en", "http://b.net", "http://net/x", "HTTP://X.example.com/de/#a", "http://example.com/den/",
            "http://w.org/fr/?q", "//no.scheme.net/", "", None, "http://ünet/", "http://a.net?x/", "x://notexample.net/en/5", "http://é.net/\nline", "http://long.net/" + "a1" * 50_000]
    frame = spark.createDataFrame(list(enumerate(urls)) + [(0, urls[0]), (None, "http://n.net/")], "page_id long, url string").selectExpr("*", "1 as host", "2 as id", "3 as bucket")
    got = judge_urls(frame, PAGE_RULES).collect()
    assert len(got) == len(urls) + 2
    for r in got:
        if r.page_id is not None:
            host, path, rule, verdict = plain(urls[r.page_id])
            assert (r.host, r.path, r.rule) == (host, path, rule)
            assert r.verdict in ("allow", "block") and (verdict is None or r.verdict == verdict)
    assert judge_urls(frame.limit(0), PAGE_RULES).collect() == []
    assert {r.verdict for r in judge_urls(frame, (UrlRule("nowhere/", "block"),)).collect()} == {"allow"}


def test_trees_generalise(spark):
    rng = random.Random(1)
    letters = lambda n: "".join(rng.choices("abcdefghij", k=n))
    # Invented URLs: blocked ones have many digits and parameters.
    rows = [(f"http://{letters(6)}.com/{letters(5)}", 0) if i % 2 else (f"http://{letters(6)}{rng.randrange(10**8)}.com/{rng.randrange(10**9)}?a=1&b=2&c=3", 1) for i in range(600)]
    frame = url_parts(spark.createDataFrame(rows, "url string, blocked int")).cache()
    out = UrlJudge(frame.limit(400)).judge(frame).select("blocked", "prediction").collect()
    assert sum(r.blocked == r.prediction for r in out) > 0.97 * len(out)


def test_verdicts_follow_from_the_form(spark, medium):
    # Made-up URLs with names that no example holds; each form occurs under every suffix.
    allowed = ("thonder.example.{}/en/12", "m.chess.example.{}/", "www.quilts.example.{}/de/881?page=2&ref=x", "zoology.example.{}/fr/4.html")
    blocked = ("quick-win-now.example.{}/en/12", "m.xyz8842719.example.{}/", "www.quilts.example.{}/a?q=Zx81kQ&w=77ab2&e=kk19Za&r=0aXd&t=9911", "zoology.example.{}/aX81kkQz0/Zm1n2b3V4/81jjKq0/zz0Qk1M8")
    urls = [("http://" + u.format(s), v) for v, forms in (("allow", allowed), ("block", blocked)) for u in forms for s in ("com", "net", "org")]
    examples = example_urls(spark)
    assert not {url_host(u) for u, _ in urls} & {url_host(r.url) for r in examples.collect()}
    got = judge_urls(spark.createDataFrame(urls, "url string, page_id string"), (), labelled=examples).collect()
    assert [r for r in got if r.verdict != r.page_id] == [] and len(got) == len(urls)
    weights = dict(zip(FEATURES, UrlJudge(url_parts(examples)).model.featureImportances.toArray(), strict=True))
    assert sum(w > 0.02 for w in weights.values()) >= 5 and max(weights.values()) < 0.7
    by_suffix = {(r.host.rsplit(".")[-1], r.verdict) for r in judged_pages(spark, medium).filter("rule is null").collect()}
    assert {("com", "allow"), ("com", "block"), ("org", "allow")} <= by_suffix


def url_host(url):
    return url.split("/")[2]
