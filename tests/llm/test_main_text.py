"""Main text of pages made up here."""

import random
import time

import pytest

from assaylab.llm.main_text import _CONTAINERS, _Tree, container_scores, extract_pages, main_text

LONG = "This sentence has commas, words, and more words, so that it reads like prose in an article of some length."
MENU = '<nav><ul><li><a href="/a">Menu one</a></li><li><a href="/b">Menu two</a></li></ul></nav>'


def page(body):
    return f'<!DOCTYPE html><html><head><title>T</title><style>p{{a:b}}</style></head><body>{MENU}{body}<footer>&copy; site, with, many, commas</footer></body></html>'


def test_article_without_its_surroundings():
    html = page(f'<!-- ad <p>no</p> --><div class="ad">{LONG}</div><script>var t="</p><p>no</p>";</script><article><h1>Head &amp; line</h1>'
                f'<p><b>First  one<br>goes\n on<p>{LONG}</p><form>no</form><ul><li>a<li>b &lt;i&gt;</ul><div class="comments"><p>{LONG}</p></div></article>'
                f'<aside>{LONG}</aside><div id="cookie-notice">{LONG}</div>')
    assert main_text(html) == f"Head & line\n\nFirst one goes on\n\n{LONG}\n\na\n\nb <i>"


def test_plain_containers_and_siblings():
    html = page(f"<div class='x'><h1>Title</h1><div class='content'><p>{LONG}</p><p>{LONG}</p><p>short</p></div><div><p>{LONG}</p></div>"
                '<div><a href="/1">link one, two, three</a> <a href="/2">link</a></div></div>')
    assert main_text(html) == f"Title\n\n{LONG}\n\n{LONG}\n\nshort\n\n{LONG}"


def test_everything_beside_the_best_container():
    links = '<ul><li><a href="/1">One other page</a></li><li><a href="/2">Two</a></li></ul>'
    beside = "<p>A short lead.</p><h3>Parts</h3><ul><li>first</li><li>second</li></ul><blockquote>Said so.</blockquote><table><tr><td>7</td></tr></table><div>Small box</div>"
    html = page(f"<div>{beside}{links}<div><div>{f'<p>{LONG}</p>' * 9}</div></div>bare end</div>")
    assert main_text(html).split("\n\n") == ["A short lead.", "Parts", "first", "second", "Said so.", "7", "Small box", *[LONG] * 9, "bare end"]


@pytest.mark.parametrize("name", ["post category-commentary", "responding-to-crisis", "story tag-cookies", "commented-code", "no-comments"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_names_of_subjects_leave_nothing_out(tag, name):
    assert main_text(page(f'<{tag} class="{name}"><p>{LONG}</p><p>{LONG}</p></{tag}>')) == f"{LONG}\n\n{LONG}"


@pytest.mark.parametrize("name", ["ad-content", "cookie-notice-text", "newsletter-body", "sidebar-content", "page-footer", "main-navigation",
                                  "comments", "comment-list", "disqus_thread", "x respond"])
def test_surroundings_inside_an_article(name):
    for html in (f'<article><p>{LONG}</p><div class="{name}"><p>Not this, or that, at all.</p></div><p>{LONG}</p></article>',
                 f'<div class="has-sidebar"><p>{LONG}</p><p>{LONG}</p></div><div id="{name}">{LONG}</div>'):
        assert main_text(page(html)) == f"{LONG}\n\n{LONG}"


def test_wrappers_named_after_what_they_hold_beside_the_article():
    for name in ("sidebar-layout", "content-sidebar-wrap", "page-with-banner", "search-page"):
        html = f'<div class="{name}"><div class="entry-header"><h1>Head</h1></div><article><p>{LONG}</p></article><div class="sidebar">{LONG}</div></div>'
        assert main_text(page(html)).split("\n\n")[-1] == LONG and main_text(page(html)).count(LONG) == 1


def test_scores_equal_a_walk_over_all_ancestors():
    rng = random.Random(4)
    for _ in range(60):
        html = "".join(rng.choice(("<div>", "</div>", "<section>", "</section>", "<p>", "<b>", "</b>", "<a href=x>", "</a>", "<ul><li>", "</ul>",
                                   "some, text ", "more words, ")) for _ in range(150))
        tree = _Tree(html)
        points, length, linked = {}, {}, {}
        for e, text, in_links in tree.blocks:
            share = 1 + text.count(",") + len(text) / 100
            while e >= 0:
                if tree.tag[e] in _CONTAINERS:
                    points[e], length[e], linked[e] = points.get(e, 0) + share, length.get(e, 0) + len(text), linked.get(e, 0) + in_links
                    share /= 2
                e = tree.parent[e]
        assert container_scores(tree, tree.blocks)[0] == pytest.approx({e: p * (1 - linked[e] / length[e]) for e, p in points.items()})


def test_time_grows_with_the_page_not_its_depth():
    for part in ("<div>x", "<i>x", "<b><p>x", "<article><div class='ad'>x", "<ul><li>x", "<a>x</b>"):
        begun = time.process_time()
        main_text(part * 20_000)
        assert time.process_time() - begun < 5, part


def test_odd_pages(spark):
    deep = "<div>" * 3000 + "deep" + "</div>" * 3000
    rows = [(1, None, None), (2, "u", ""), (3, "u", "just text"), (4, "u", page("")), (5, "u", "<p>a<p>b</div></p>"), (6, "u", "a < b <p class='x>y"), (None, "u", deep)]
    df = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_pages(df).collect()}
    assert got[1] == got[2] == got[4] == ("", 0)
    assert got[3] == ("just text", 9) and got[5] == ("a\n\nb", 4) and got[None] == ("deep", 4)
    assert got[6][0].startswith("a < b")
    assert extract_pages(df.limit(0)).collect() == []
