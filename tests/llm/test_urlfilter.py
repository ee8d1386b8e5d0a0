"""Rules, and verdicts that pass along redirects and canonical links."""

from tesoro.llm import urlfilter as u

# Made-up pages for the test.
PAGES = [
    (1, "https://m.Example.ORG/en/15?x=1", None), (2, "http://example.org/es/", ""), (3, "http://example.org/de/2", ""),
    (4, "http://shop.example.com/de/x#top", ""), (5, "http://shop.example.com/fr/de/", ""), (6, None, "<p>"), (7, "no address", ""),
    (8, "http://mirror.example.net/copy", '<LINK href="http://b.example.com/de/1" rel="canonical">'),
    (9, "http://old.example.net/a/b", '<meta http-equiv=refresh content="0; url=/jump">'),
    (10, "https://old.example.net/jump/?utm_source=feed", '<link rel=canonical href=//mirror.example.net/copy/>'),
    (11, "http://free.example.org/y", '<link rel="canonical" href="http://mirror.example.net/copy">'),
    (12, "http://alone.example.net/", '<a href="http://b.example.com/de/1">'), (12, "http://alone.example.net/", None),
]


def test_verdicts(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    rules = spark.createDataFrame(u.RULES, "host string, path string, verdict string")
    got = sorted((r["page_id"], r["host"], r["path"], r["rule"], r["verdict"]) for r in u.judge(pages, rules).collect())
    assert [g[:3] for g in got[:7]] == [
        (1, "m.example.org", "/en/15"), (2, "example.org", "/es/"), (3, "example.org", "/de/2"), (4, "shop.example.com", "/de/x"),
        (5, "shop.example.com", "/fr/de/"), (6, "", ""), (7, "", "")]
    assert [g[3:] for g in got] == [
        ("example.org/en/1", "block"), ("example.org/es/", "block"), ("org/", "allow"), ("com/de/", "block"), ("com/fr/", "allow"),
        (None, "allow"), (None, "allow"), (None, "block"), (None, "block"), (None, "block"), ("org/", "allow"), (None, "allow"),
        (None, "allow")]
    assert u.judge(pages.limit(0), rules).count() == 0


def test_known_redirects_count_too(spark):
    pages = spark.createDataFrame([(1, "http://x.example.net/a", None)], "page_id long, url string, html string")
    rules = spark.createDataFrame(u.RULES, "host string, path string, verdict string")
    jumps = spark.createDataFrame([("http://x.example.net/a", "http://y.example.com/de/")], "source string, target string")
    assert u.judge(pages, rules, jumps).first()["verdict"] == "block"


def test_verdicts_equal_a_plain_search_along_links(spark):
    """Made-up pages that link at random; a blocked page takes all pages with it that a search from it reaches."""
    import random
    draw = random.Random(5)
    names = [f"http://h{i}.example.{'com' if i % 3 else 'net'}/{'de' if i % 10 == 1 else 'x'}/{i}" for i in range(120)]
    noise = ["<link rel=stylesheet href=/s.css>", "<meta charset=utf-8>", "<link rel=canonical>", "<p>", '<a href="/de/">', "<link <meta"]
    pages, near = [], {n: {n} for n in names}
    for i, name in enumerate(names):
        to = draw.choice(names) if draw.random() < 0.6 else None
        tag = f'<link data-n="1" href="{to}" rel="canonical">' if i % 2 else f"<META http-equiv='refresh' content='3;url={to}'>"
        pages.append((i, name, "".join(draw.choices(noise, k=30)) + (tag if to else "") + "".join(draw.choices(noise, k=5))))
        if to:
            near[name].add(to)
            near[to].add(name)
    blocked, open_ = set(), [n for i, n in enumerate(names) if i % 3 and i % 10 == 1]
    while open_:
        if (name := open_.pop()) not in blocked:
            blocked.add(name)
            open_ += near[name]
    rules = spark.createDataFrame(u.RULES, "host string, path string, verdict string")
    out = u.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {names[r["page_id"]] for r in out if r["verdict"] == "block"} == blocked and len(out) == len(names)


def test_long_pages_of_open_tags_are_read_in_one_pass(spark):
    """A made-up page of 10 MB: at quadratic cost this would take days."""
    html = "<link rel=canonical " * 500_000 + '<link rel="canonical" href="/there">'
    links = u.page_links(spark.createDataFrame([("http://a.example/x", html)], "url string, html string")).collect()
    assert [tuple(r) for r in links] == [("http://a.example/x", "http://a.example/there")]
