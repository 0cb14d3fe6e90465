from agora.llm import urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def plain(url):
    """Host, path and rule by string search."""
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] + [len(rest)])
    host, rest = rest[:end], rest[end:]
    path = rest[: min([rest.find(c) for c in "?#" if c in rest] + [len(rest)])]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


def test_rules_match_string_search(spark):
    addresses = [
        None, "", "no scheme.net/", "http://a.net/x", "http://a.net", "http://A.EXAMPLE.net/en/1?x=/de/", "http://example.net/en",
        "https://badexample.com/de/", "https://x.example.com/de/a#b", "ftp://org/fr/", "http://é.org/fr/É/", "http://a.org?u=http://b.net/",
        "x\ny://b.net/\nz", "://", ":///net/", "http://a.net/" + "long/" * 20_000, "HTTP://ÀB.Net//", "http://a.net/x",
    ]
    pages = spark.createDataFrame([(i, u, "", "") for i, u in enumerate(addresses)], "page_id long, url string, host string, rule string")
    model = urls.train(urls.example_addresses(spark))
    got = {r.page_id: r for r in urls.judge(pages, RULES, model).collect()}
    assert len(got) == len(addresses)
    for i, url in enumerate(addresses):
        assert (got[i].host, got[i].path, got[i].rule) == plain(url), url
        assert got[i].verdict == RULES[got[i].rule] if got[i].rule else got[i].verdict in ("allow", "block")
    assert got[0].verdict == got[2].verdict == "allow"
    assert urls.judge(pages.limit(0), RULES, model).count() == 0


def test_unseen_addresses_are_judged(spark):
    # Addresses made up for this test; none is in the training table.
    wanted = ["https://www.town-museum.org/history", "https://blog.cooking-notes.net/soup", "https://docs.library.org/tutorial",
              "https://news.morning-post.com/world", "https://forum.garden-club.org/threads/roses", "https://www.college.edu/lectures/algebra"]
    unwanted = ["http://casino-win.com/slots", "http://www.free-casino.net/bonus", "http://cheap-pills-shop.com/order",
                "http://adult-x.com/xxx", "http://ads-track.net/click", "http://spam-farm.com/links"]
    pages = spark.createDataFrame(list(enumerate(wanted + unwanted)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in urls.judge(pages, {}, urls.train(urls.example_addresses(spark))).collect()}
    right = sum(got[i] == ("allow" if i < len(wanted) else "block") for i in got)
    assert right >= 11
