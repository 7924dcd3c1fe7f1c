"""Main text of made-up pages: the style tree against a plain version, and awkward wrappers."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from costlens.llm.extraction import Page, extract_text, page_nodes, style_trees

BODY = "The article says something that no other page says, number {n}. It goes on for a while."


def _page(n, wrapper="{}", rest=""):
    article = f"<article><h1>Title {n}</h1><p>{BODY.format(n=n)}</p></article>"
    return f"<html><body><div><p>Welcome to this site</p></div>{wrapper.format(article)}{rest}</body></html>"


@pytest.mark.parametrize(
    "wrapper",
    [
        "<form>{}</form>",
        '<div class="no-sidebar">{}</div>',
        '<div class="sidebar">{}</div>',
        "<aside><div hidden>{}</div></aside>",
        '<div id="page" class="has-sidebar"><span class="ad">{}</span></div>',
    ],
)
def test_no_wrapper_takes_the_article_away(wrapper):
    page = Page(_page(1, wrapper))
    stays = page.kept()
    text = [t for at, t in page.blocks if stays[at]]
    assert text[-2:] == ["Title 1", BODY.format(n=1)]


def test_parts_of_an_article_stay_whatever_they_are_called():
    html = (
        "<article><header><h1>Head</h1></header><h2 id='market-share'>Share</h2><section id='related-work'>Work</section>"
        "<p>Since <math>x + y</math> holds</p><div class='ad-box'>Buy <b>this</b></div><nav>Next</nav>"
        "<p>An <span class='ad'>odd</span> end</p><noscript><div>Turn it on</div></noscript>"
        "<div class='comment-list'><article class='comment'>I disagree with this, and at length, and again.</article></div></article>"
    )
    page = Page(html)
    stays = page.kept()
    assert [t for at, t in page.blocks if stays[at]] == ["Head", "Share", "Work", "Since x + y holds", "An end"]


def test_an_unmarked_article_outweighs_longer_comments():
    html = f"<div class='text'><p>{BODY}</p><p>Second.</p></div><div class='comments'>{'<p>Never! ' * 60}</div><footer>End</footer>"
    page = Page(html)
    stays = page.kept()
    assert [t for at, t in page.blocks if stays[at]] == [BODY, "Second."]


def plain_importance(pages):
    """Every branch's importance by counting, page by page."""
    seen, above = defaultdict(Counter), defaultdict(set)
    for html in set(pages):
        for node, kind, value in page_nodes(Page(html)):
            if kind == "above":
                above[node].add(value)
            else:
                seen[node, kind][value] += 1
    branches = defaultdict(list)
    for (node, _), values in seen.items():
        pages = values.total()
        entropy = -sum(n / pages * math.log(n / pages) for n in values.values())
        for branch in above[node]:
            branches[branch].append((pages, entropy / math.log(pages) if pages > 1 else 1.0))
    return {b: sum(p * i for p, i in found) / sum(p for p, _ in found) for b, found in branches.items()}


def test_importance_equals_a_plain_version(spark):
    pages = [_page(n, rest="<div class='x'><ul><li>a<li>b</ul></div>" * (n % 3)) for n in range(9)] + [_page(1)]
    df = spark.createDataFrame([(html,) for html in pages], "html string").withColumn("host", F.lit("h"))
    found = {r.node: r.importance for r in style_trees(df).collect()}
    expected = plain_importance(pages)
    assert found.keys() == expected.keys() and len(found) > 8
    assert all(found[node] == pytest.approx(expected[node]) for node in found)


def test_templates_go_on_small_and_large_sites_alike(spark):
    # Unnamed parts of the template; a site with two pages, and one that holds most pages.
    latest = "<div class='x1'><p>Latest posts</p><ul><li>One<li>Two</ul></div>"
    rows = [(f"http://small.example/{n}", _page(n, rest=latest)) for n in range(2)]
    rows += [(f"http://large.example/{n}", _page(n, rest=latest)) for n in range(40)]
    rows += [(None, None), ("http://one.example", _page(7)), ("http://one.example", "")]
    # The same article under many addresses is no template.
    rows += [(f"http://copies.example/{n}", _page(1) + f"<!-- {n} -->") for n in range(12)]
    df = spark.createDataFrame(rows, "url string, html string").withColumn("page_id", F.monotonically_increasing_id())
    found = {r.url: r.text for r in extract_text(df).collect()}
    for url, text in found.items():
        if url and ("small" in url or "large" in url):
            n = int(url.rsplit("/", 1)[1])
            assert text == f"Title {n}\n{BODY.format(n=n)}"
        elif url and "copies" in url:
            assert BODY.format(n=1) in text
    assert found[None] == ""
