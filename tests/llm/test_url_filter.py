from wayfare.llm.url_filter import judged_urls


def test_rules_and_model(spark):
    urls = {
        "https://WWW.Ab.example.org/es/1?x": ("www.ab.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://badexample.org/es/1": ("badexample.org", "/es/1", "org/", "allow"),
        "http://x.com/de/1#a": ("x.com", "/de/1", "com/de/", "block"),
        "http://m.poker-win.example.net/en/9": ("m.poker-win.example.net", "/en/9", None, "block"),
        "http://m.thandon.example.net/en/9": ("m.thandon.example.net", "/en/9", None, "allow"),
        "no-scheme.org/es/": ("", "", None, None),
        None: ("", "", None, None),
        "://org?/x": ("org", "", None, None),
    }
    rows = [(i, u, "x") for i, u in enumerate(urls)]
    got = {r.page_id: tuple(r)[1:] for r in judged_urls(spark.createDataFrame(rows, "page_id bigint, url string, host string")).collect()}
    for i, expected in enumerate(urls.values()):
        assert got[i][:3] == expected[:3] and got[i][3] in ([expected[3]] if expected[3] else ["allow", "block"])
