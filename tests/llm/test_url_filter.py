"""Url rules against a plain version, and template verdicts on made-up hosts."""

import random

from searchscope.llm import url_filter

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))


def plain(url):
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(p), p, v) for v, p in RULES
            if (host == p.split("/")[0] or host.endswith("." + p.split("/")[0]))
            and path.startswith("/" + p.split("/", 1)[1])]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules(spark):
    pick = random.Random(6)
    parts = ["http://", "a.", "EXAMPLE.org", "org", "example.com", "/", "es/", "en/1", "fr/", "de/",
             "?q=1", "#x", "://", "\n", "7", "É"]
    urls = [None, "", "no scheme.org/"] + ["http://" * pick.randrange(2) + "".join(
        pick.choices(parts, k=pick.randrange(1, 7))) for _ in range(2000)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(None, None, "x")],
                                  "page_id long, url string, host string")
    found = url_filter.judge_urls(pages, RULES).collect()
    assert len(found) == len(urls) + 1
    for r in found:
        host, path, rule, verdict = plain(urls[r.page_id] if r.page_id is not None else None)
        assert (r.host, r.path, r.rule) == (host, path, rule), urls[r.page_id]
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def test_templates(spark):
    rules = [("block", "spam.net/ads"), ("block", "mixed.net/junk"), ("allow", "good.net/a"),
             ("allow", "mixed.net/news")]
    urls = [f"http://spam.net/ads/{i}" for i in range(60)] + ["http://spam.net/other/5"]
    urls += [f"http://mixed.net/{k}/{i}" for i in range(60) for k in ("junk", "news")]
    urls += ["http://mixed.net/blog/1", "http://new.net/x", "http://good.net/b/2"]
    urls += [f"http://good.net/a/{i}" for i in range(90)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {urls[r.page_id]: r.verdict for r in url_filter.judge_urls(pages, rules).collect()}
    assert found["http://spam.net/other/5"] == "block"  # the host's other pages are bad
    assert found["http://mixed.net/blog/1"] == "allow"
    assert found["http://new.net/x"] == "allow" and found["http://good.net/b/2"] == "allow"


def test_templates_without_labels_follow_the_same_path_on_other_hosts(spark):
    rules = [("block", "a.com/ads"), ("allow", "a.com/news"), ("block", "b.com/ads"),
             ("block", "bad.com/x")]
    urls = [f"http://{host}.com/{kind}/{i}" for i in range(30) for host in "ab"
            for kind in ("ads", "news")] + [f"http://bad.com/x/{i}" for i in range(9)]
    asked = {"http://new.net/ads/1": "block", "http://new.net/news/1": "allow",
             "http://bad.com/news/1": "allow", "http://bad.com/other/1": "block"}
    pages = spark.createDataFrame(list(enumerate([*urls, *asked])), "page_id long, url string")
    found = url_filter.judge_urls(pages, rules).where(f"page_id >= {len(urls)}").collect()
    assert {[*asked][r.page_id - len(urls)]: r.verdict for r in found} == asked
