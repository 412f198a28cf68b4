from loadwright.llm import url_filters

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def by_hand(url):
    if url is None or "://" not in url:
        host = path = ""
    else:
        rest = url.split("://", 1)[1]
        cut = min((rest.index(c) for c in "/?#" if c in rest), default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
        path = rest[cut:]
        path = path[:min((path.index(c) for c in "?#" if c in path), default=len(path))]
    fits = [r for r in RULES for d, _, p in [r.partition("/")] if (host == d or host.endswith("." + d)) and path.startswith("/" + p)]
    return host, path, max(fits, key=len, default=None)


def test_urls_are_split_and_ruled_by_the_longest_fit(spark):
    urls = [
        None, "", "no scheme", "http://", "http://A.Example.NET/en/1?x#y", "http://a.example.net/EN/", "x://net", "x://net/", "http://bignet/", "http://É.net/a",
        "http://b.org/fr/#a?b", "http://b.org?/fr/", "http://c.example.com/de/a://b/c", "http://example.com/deep", "a://b://c.org/fr/", "http://d.net\n/x", "http://casino.example.com/en/1",
    ]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    labels = spark.createDataFrame([], "page_id long, blocked boolean")
    for r in url_filters.judge_urls(pages, labels, RULES).collect():
        host, path, rule = by_hand(urls[r.page_id])
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, RULES.get(rule, "allow")), urls[r.page_id]
    assert url_filters.judge_urls(pages.limit(0), labels, RULES).count() == 0


def test_mined_token_pairs_block_unlabelled_urls(spark):
    # Made-up pages: only "win" together with "play" is labelled bad.
    kinds = [("win", "play", True), ("win", "news", False), ("home", "play", False), ("home", "news", False)]
    rows = [(4 * i + k, f"http://{h}.h{i % 7}.com/{p}/{i}", bad if i < 60 else None) for i in range(100) for k, (h, p, bad) in enumerate(kinds)]
    pages = spark.createDataFrame([r[:2] for r in rows], "page_id long, url string")
    labels = spark.createDataFrame([(i, b) for i, _, b in rows if b is not None], "page_id long, blocked boolean")
    got = {r.page_id: r.verdict for r in url_filters.judge_urls(pages, labels, {}).collect()}
    assert got == {i: "block" if i % 4 == 0 else "allow" for i, _, _ in rows}
