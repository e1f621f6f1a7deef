"""Page text and URL verdicts on small made-up pages."""

from __future__ import annotations

import random

from sluice.llm.html_text import extract_main_text, main_text
from sluice.llm.queries import URL_RULES
from sluice.llm.url_filter import UrlRule, judge_urls, page_links
from sluice.scratch import Scratch

LONG = "This is a sentence, with commas, that an article would hold, and it goes on for a while so that it counts."


def test_article_without_clutter():
    page = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>"<p>no</p>"</script></head>
    <body class="with-sidebar"><header><h1>Site</h1></header><nav><a href="/">Home</a></nav>
    <div class="cookie-notice">We use cookies.</div>
    <div id="content"><h2>Title &amp;  more</h2><p>{LONG}<br>Next&nbsp;line <b>bold<p>{LONG} <a href=x>link</a></p>
    <ul><li>One</li><li>Two</li></ul><form><p>{LONG}</p></form><!-- <p>hidden</p> --></div>
    <div class="sidebar"><p>{LONG}</p></div><section id="comments"><p>{LONG}</p></section>
    <footer>&copy; us</footer>"""
    assert main_text(page).split("\n") == ["Title & more", f"{LONG} Next line bold", f"{LONG} link", "One", "Two"]


def test_sections_of_an_article_stay_together():
    page = f"<article><header><h1>T</h1></header><section><p>{LONG}</p></section><section><p>End.</p></section></article>"
    assert main_text(page) == f"T\n{LONG}\nEnd."


def test_a_name_alone_does_not_remove_the_article():
    aside = f'<div class="sidebar"><p>{LONG}</p></div>'
    for name in ("layout with-sidebar", "elementor-widget", "right-sidebar", "site-widget", "post comments-open"):
        assert main_text(f'<div class="{name}"><article><p>{LONG}</p><p>End.</p></article>{aside}</div>') == f"{LONG}\nEnd."
        assert main_text(f'<div class="{name}"><div><p>{LONG}</p><p>{LONG}</p></div>{aside}</div>') == f"{LONG}\n{LONG}"


def test_ids_made_from_headings_lose_no_text():
    for name in ("market-share", "related-work", "social-impact", "footer-notes", "navigation", "login", "comment-on-results"):
        page = f'<article><p>{LONG}</p><h2 id="{name}">Title</h2><section id="{name}"><p>{LONG}</p></section></article>'
        assert main_text(page) == f"{LONG}\nTitle\n{LONG}"
    for name in ("sidebar", "ad-1", "comments-section", "cookie-banner", "newsletter-signup-box"):
        assert main_text(f'<article><p>{LONG}</p><div id="{name}"><p>Gone.</p></div></article>') == LONG


def test_an_advert_longer_than_the_article_is_left_out():
    assert main_text(f'<div class="ad">{LONG}</div><article><h1>Title</h1><p>Short.</p></article>') == "Title\nShort."


def test_comments_longer_than_the_article_are_left_out():
    # readers' comments made up for this test
    comments = f'<div id="comments">{f"<article class=comment><p>{LONG}</p></article>" * 9}</div>'
    assert main_text(f'<div class="widget"><p>{LONG}</p><p>End.</p></div>{comments}') == f"{LONG}\nEnd."
    assert main_text(f"<article><p>{LONG}</p></article>{comments}") == LONG


def test_short_sections_beside_the_longest_stay():
    closing = "A closing paragraph that is short beside the others."
    links = "<div><a href=1>One page.</a> <a href=2>Another page.</a></div>"
    for page in ("{}", "<section>{}</section>"):
        long = page.format(f"<div>{f'<p>{LONG}</p>' * 5}</div>")
        text = main_text(f"<body>{long}<div><p>{closing}</p></div>{links}</body>")
        assert text.split("\n") == [LONG] * 5 + [closing]


def test_odd_pages():
    assert [main_text(p) for p in (None, "", "<p", "<p>", "plain &lt;text", "<script>x")] == [
        "", "", "<p", "", "plain <text", "",
    ]


def test_extraction_replaces_a_column_of_the_same_name(spark):
    pages = spark.createDataFrame([(1, "<p>a</p>", "old"), (2, None, "old")], "page_id long, html string, text string")
    assert {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()} == {1: "a", 2: ""}


def judged(spark, rows, rules):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = judge_urls(pages.drop("html"), rules, page_links(pages), Scratch(spark, "test"))
    return {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found.collect()}


def test_longest_rule_wins(spark):
    urls = [
        "http://WWW.Example.com/en/1?q#f", "http://example.com/en/1", "http://example.com", "http://a.net/es/x",
        "http://a.net/en/x", "no address", None, "http://notcom/", "x://é.com/a://b",
    ]
    got = judged(spark, [(i, u, None) for i, u in enumerate(urls)], URL_RULES)
    assert got == {
        0: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        1: ("example.com", "/en/1", "example.com/en/", "block"), 2: ("example.com", "", None, "allow"),
        3: ("a.net", "/es/x", "net/es/", "block"), 4: ("a.net", "/en/x", None, "allow"), 5: ("", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("notcom", "/", None, "allow"), 8: ("é.com", "/a://b", "com/", "allow"),
    }


def test_aliases_inherit_a_block_unless_one_is_allowed(spark):
    canonical = '<head><LINK href="{}" rel="canonical"></head>'
    refresh = '<meta http-equiv="refresh" content="0; url={}">'
    rows = [
        (1, "http://one.org/a/x", canonical.format("http://two.org/b")), (2, "http://two.org/b", refresh.format("/c")),
        (3, "http://two.org/c#top", refresh.format("http://bad.org/")), (4, "http://two.org/d", None),
        (5, "http://five.org/", canonical.format("http://bad.org/5")), (6, "http://bad.org/5", refresh.format("//good.org/6")),
    ]
    rules = [UrlRule("block", "bad.org"), UrlRule("allow", "good.org")]
    got = {k: v[3] for k, v in judged(spark, rows, rules).items()}
    assert got == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "block"}


def test_every_spelling_of_an_alias_is_found(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [
        (1, "http://one.org/a/b/x", link.format("http://BAD.org")), (2, "http://one.org/a/y", link.format("./../../bad?id=1")),
        (3, "http://One.org/bad?id=1#top", link.format("http://bad.org/")), (4, "HTTP://four.org", link.format("?id=2")),
        (5, "http://four.org/?id=2", link.format("http://bad.org/../")), (6, "http://six.org/", f"<!-- {link.format('http://bad.org')} -->"),
        (7, "http://seven.org/a/..", None), (8, "http://eight.org", link.format("http://seven.org/b/../../")),
        (9, "http://seven.org/", link.format("http://bad.org/x/..")),
    ]
    got = {k: v[3] for k, v in judged(spark, rows, [UrlRule("block", "bad.org")]).items()}
    assert got == {k: "allow" if k == 6 else "block" for k in range(1, 10)}


def test_aliases_follow_a_search_through_all_links(spark):
    rng = random.Random(4)
    hosts = [f"http://h{i}.{rng.choice(['org', 'bad', 'good', 'org'])}/" for i in range(80)]
    links = [(rng.choice(hosts), rng.choice(hosts)) for _ in range(60)]
    near = {h: {h} for h in hosts}
    for a, b in links:
        near[a].add(b), near[b].add(a)
    wanted = {}
    for i, host in enumerate(hosts):
        seen, left = set(), [host]
        while left:
            seen.add(at := left.pop())
            left += near[at] - seen
        ends = {h.rstrip("/").rsplit(".", 1)[1] for h in seen}
        own = host.rstrip("/").rsplit(".", 1)[1]
        wanted[i] = {"good": "allow", "bad": "block"}.get(own) or ("block" if "bad" in ends and "good" not in ends else "allow")
    pages = spark.createDataFrame(list(enumerate(hosts)), "page_id long, url string")
    rules = [UrlRule("block", "bad"), UrlRule("allow", "good")]
    found = judge_urls(pages, rules, spark.createDataFrame(links, "source string, target string"), Scratch(spark, "test"))
    assert {r["page_id"]: r["verdict"] for r in found.collect()} == wanted
