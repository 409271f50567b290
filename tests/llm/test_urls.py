"""URL rules against a plain version; the models on addresses that they did not see."""

from __future__ import annotations

from sensorflow.llm import urls

MADE_UP = [None, "", "no scheme", "http://", "HTTPS://WWW.Example.COM/en/1?x=/fr/", "http://a.example.com/en/2#top",
           "http://example.com/EN/", "http://net/es/", "https://b.net/fr/x", "http://xnet/fr/", "ftp://c.com", "http://c.com/",
           "x://a.org?u=http://d.com/", "http://a.org#/x", "http://a.net\n/es/", "http://com/é"]


def plain(url: str | None) -> tuple:
    _, found, rest = (url or "").partition("://")
    cut = min([i for c in "/?#" if (i := rest.find(c)) >= 0], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for v, h, p in urls.RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_rules_equal_a_plain_version(spark):
    rows = [(i, u, "clash") for i, u in enumerate(MADE_UP)] + [(None, MADE_UP[4], None), (5, MADE_UP[5], None)]
    got = urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string, host string")).collect()
    key = lambda r: str(r[0])
    assert len(got) == len(rows)
    for r, (i, url, _) in zip(sorted(got, key=key), sorted(rows, key=key)):
        host, path, rule, verdict = plain(url)
        assert (r.page_id, r.host, r.path, r.rule) == (i, host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    assert urls.filter_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_models_tell_unseen_addresses_apart(spark):
    words = [a + b + c for a in ("ri", "lo", "ma") for b in ("ver", "ten", "sol") for c in ("a", "e", "ist")]
    good = [f"http://{w}.com/library/{v}" for w in words for v in words[::4]]
    bad = [f"http://{w}.net/es/casino-win-{i}" for w in words for i in range(7)]
    new = [f"http://new{w}.org/library/{w}" for w in words] + [f"http://new{w}.org/casino-win-{i}" for i, w in enumerate(words)]
    frame = spark.createDataFrame(list(enumerate(new + good + bad)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in urls.filter_urls(frame).collect()}
    expected = ["allow"] * len(words) + ["block"] * len(words)
    assert sum(got[i] == v for i, v in enumerate(expected)) >= 0.95 * len(expected)


def test_without_one_kind_all_else_is_allowed(spark):
    got = urls.filter_urls(spark.createDataFrame([(1, "http://a.com/"), (2, "http://a.org/")], "page_id long, url string"))
    assert {(r.page_id, r.verdict) for r in got.collect()} == {(1, "allow"), (2, "allow")}
