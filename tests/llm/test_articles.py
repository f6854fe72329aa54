"""Article extraction on small pages. All pages here are made up for the test."""

import html
import os
import re
import time

import pytest

from voltlane.llm import articles
from voltlane.llm.markup import read_page

NOISE = '<nav><ul><li><a href="/x">Menu</a><li><a href=/y>More</a></ul></nav><div class="ad">Buy now</div>'
END = '<aside>Side</aside><div id="comments"><p>First!</p></div><form><p>Mail</p><input></form><footer>&copy; us</footer>'


@pytest.mark.parametrize(("body", "text"), [
    ("<article><h1>A &amp;  b</h1><p>One<br>two <b>th</b>ree<p>four</p></article>", "A & b\nOne two three\nfour"),
    ("<article><p><b>unclosed.<br><p>next &#233;&nbsp;x</article>", "unclosed.\nnext é x"),
    ("<div class='post'><h2>Title</h2><div><p>Long enough text</p><ul><li>a<li>b</ul></div></div>", "Title\nLong enough text\na\nb"),
    ("<main><p>x<!-- <p>no</p> --></p><script>var a='</p>';</script><style>p{}</style><p>y</p></main>", "x\ny"),
    ("<main><section><p>Text here</p><div class='share social'>Tweet</div><table><tr><td>1<td>2</table></section></main>", "Text here\n1 2"),
    ("<article><header><h1>Head</h1></header><p>" + "w " * 50_000 + "</p></article>", "Head\n" + ("w " * 50_000).strip()),
])
def test_articles_without_their_surroundings(body, text):
    source = f"<!DOCTYPE html><html><head><title>T</title></head><body>{NOISE}{body}{END}</body></html>"
    assert articles.article_text(read_page(source), None) == text


LONG = "A sentence of the article. " * 40


@pytest.mark.parametrize("body", [
    "<div class='no-sidebar'><p>{}</p></div>",
    "<div class='page has-sidebar'><div><p>{}</p></div><div class='sidebar'>Side</div></div>",
    "<form id='aspnetForm'><div class='menu'>Menu</div><div><p>{}</p></div></form>",
    "<form><div><article><p>{}</p></article></div></form>",
    "<article><div class='elementor-widget elementor-widget-text'><p>{}</p></div></article>",
    "<article><div class='widget'><p>{}</p></div><div class='share-buttons'>Tweet</div></article>",
    "<div class='search'><p>{}</p></div><div id='comments'><p>" + "I disagree. " * 200 + "</p></div>",
    "<main><article><p>{}</p></article><div class='related-posts'>" + "Another story. " * 200 + "</div></main>",
])
def test_names_and_forms_do_not_hide_an_article(body):
    source = f"<html><body>{NOISE}{body.format(LONG)}{END}</body></html>"
    assert articles.article_text(read_page(source), None) == LONG.strip()


def test_article_in_several_blocks_with_a_listed_name():
    parts = [f"Part {i} of the article." for i in range(9)]
    body = "".join(f"<div class='widget'><p>{part}</p></div>" for part in parts)
    assert articles.article_text(read_page(f"<body>{NOISE}<article>{body}</article>{END}</body>"), None) == "\n".join(parts)


def test_odd_markup():
    for source, text in [("", ""), ("plain", "plain"), ("a < b & c", "a < b & c"), ("<p title='>'>x", "x"), ("<p class=\"open>x</p>", "x"),
                         ("</div></p>x<", "x<"), ("<div>" * 3000 + "deep", "deep"), ("<script>never closed", "")]:
        assert articles.article_text(read_page(source), None) == text


def test_host_consensus_overrides_a_misleading_page(table):
    def page(article: str, extra: str) -> str:
        return f"<body><div class='text n{len(extra)}'><p>{article}</p></div><div class='more'><p>{extra}</p></div></body>"

    rows = [(i, f"https://Site.example/{i}", page("the article itself " * 20, "teaser"), "x") for i in range(9)]
    rows += [(9, "https://site.example/9", page("short article", "teaser " * 40), "x"), (10, None, None, "x"), (11, "no url", "<p>own</p>", "x"), (11, "no url", "<p>own</p>", "x")]
    got = articles.extract_articles(table(rows, "page_id long, url string, html string, path string").repartition(3)).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == len(rows)
    assert texts[9] == "short article" and texts[10] == "" and texts[11] == "own"


@pytest.mark.parametrize(("body", "around"), [
    ("<div class=post><h1>Title</h1><div class=body><p>{}</p></div></div>", "Title\n{}"),
    ("<div class=post><div class=title>Title</div><div class=body><p>{}</p></div><div class=end>The end</div></div>", "Title\n{}\nThe end"),
    ("<h1>Title</h1><div class=body><p>{}</p></div>", "Title\n{}"),
    ("<div class=body><p>{}</p></div><div class=more><p>It ends here.</p></div>", "{}\nIt ends here."),
    ("<div class=page><p><a href=/><b>Home</b></a> &raquo; <a href=/n>News</a></p><div class=body><p>{}</p></div></div>", "{}"),
])
def test_short_parts_of_long_articles(table, body, around):
    source = f"<html><body>{NOISE}{body.format(LONG)}{END}</body></html>"
    rows = [(i, f"https://site.example/{i}", source) for i in range(3)]
    texts = {r.text for r in articles.extract_articles(table(rows, "page_id long, url string, html string")).collect()}
    assert texts == {around.format(LONG.strip())}


def test_articles_of_several_sections_are_whole(table):
    def page(*sections: str) -> str:
        return f"<body>{NOISE}<div class='post'>{'<h2>Next</h2>'.join(f'<div class=section><p>{s}</p></div>' for s in sections)}</div>{END}</body>"

    rows = [(i, f"https://site.example/{i}", page(LONG)) for i in range(5)]
    rows += [(5, "https://site.example/5", page("First part.", LONG, "Last part."))]
    rows += [(6, "https://site.example/6", f"<body><div class=post><div class=section>One</div></div>{NOISE}<div class=post><div class=section>Two</div></div>{END}")]
    texts = {r.page_id: r.text for r in articles.extract_articles(table(rows, "page_id long, url string, html string")).collect()}
    assert texts[0] == LONG.strip()
    assert texts[5] == f"First part.\nNext\n{LONG.strip()}\nNext\nLast part."
    assert texts[6] == "One\nTwo"


def test_stored_pages_equal_their_article_elements(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    texts = {r.page_id: r for r in articles.page_articles(spark, root).collect()}
    for row in spark.read.parquet(f"{root}/pages.parquet").collect():
        inside = re.sub(r"<(p|/p|h1|/h1|br)>", "\n", row.html.split("<article>")[1].split("</article>")[0])
        lines = [" ".join(html.unescape(re.sub("<[^>]*>", "", line)).split()) for line in inside.split("\n")]
        assert texts[row.page_id].text == "\n".join(line for line in lines if line)
        assert texts[row.page_id].n_chars == len(texts[row.page_id].text)


def test_unfinished_markup_takes_linear_time():
    start = time.monotonic()
    assert [b[1] for b in read_page("<p>one < two</p> tail <a ").blocks] == ["one < two", "tail <a"]
    assert [b[1] for b in read_page("<p>x</p> y <!-- z < q").blocks] == ["x", "y"]
    assert len(read_page("<p>x</p>" + "<a " * 300_000).blocks) == 2
    assert time.monotonic() - start < 30


BESIDE = ["right-sidebar", "blog-sidebar", "sidebar-right"]
WITHIN = """post-comments comment-body entry-comments user-comments comment-thread fb-comments ad-slot ad-unit google-ad
    banner-ad-728x90 top-banner gdpr-notice cookie-policy page-footer newsletter-block""".split()


@pytest.mark.parametrize("name", BESIDE + WITHIN)
@pytest.mark.parametrize("holder", ["article", "div"])
def test_names_that_say_what_a_part_is(name, holder):
    part = f"<div class='{name}'><p>Nothing of the article.</p></div>"
    for body in (f"<{holder}><p>{LONG}</p>{part}</{holder}>", f"<{holder}><p>{LONG}</p></{holder}>{part}", f"{part}<{holder}><p>{LONG}</p></{holder}>"):
        assert articles.article_text(read_page(f"<body>{NOISE}{body}{END}</body>"), None) == LONG.strip()


def _host_pages(table, bodies: list[str]) -> list[str]:
    rows = [(i, f"https://site.example/{i}", f"<body>{NOISE}{body}{END}</body>") for i, body in enumerate(bodies)]
    found = articles.extract_articles(table(rows, "page_id long, url string, html string").repartition(3)).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


@pytest.mark.parametrize("holder", ["article", "div"])
def test_parts_that_recur_beside_changing_articles_are_left_out(table, holder):
    texts = [f"{i} and {i * i} make article number {i}. " * 9 for i in range(12)]
    same, links = "<div class=q7><p>We sell boats.</p></div>", "<ul class=z>" + "<li><a href=/{0}>Story {0}</a>" * 3 + "</ul>"
    bodies = [f"<{holder} class=k>{same}<p>{text}</p><div class=n>Note {i}</div>{links.format(i)}</{holder}><section>Call us.</section>" for i, text in enumerate(texts)]
    assert _host_pages(table, bodies) == [f"{text.strip()}\nNote {i}" for i, text in enumerate(texts)]
    # Too few different articles to tell: copies of one page prove nothing, not even with a counter that changes.
    few = [f"<article><div class=a><p>{texts[0]}</p></div><div class=b><p>The end.</p></div><p>Read {i} times</p></article>" for i in range(12)]
    assert _host_pages(table, few) == [f"{texts[0].strip()}\nThe end.\nRead {i} times" for i in range(12)]


def test_no_pages(table):
    assert articles.extract_articles(table([], "page_id long, url string, html string")).collect() == []
