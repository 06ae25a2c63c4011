"""Main texts of made-up pages whose article is known."""

import html
import random

import pytest

from ledgerflow.llm.articles import Page, extract_articles, read_page


def made_up_page(rng, template, paragraphs):
    words = lambda n: " ".join(rng.choices(["menu", "sale", "click", "news"], k=n))
    body = "".join(f"<p>{html.escape(p)}" + rng.choice(["</p>", ""]) for p in paragraphs)
    comments = f'<div class="comments"><h3>{words(2)}</h3><p>{words(60)}</p></div>'
    if template == "article":
        return f'<html><head><title>x</title><script>var a="<p>";</script></head><body><nav><ul><li><a href="/">{words(9)}</a></ul></nav><article>{body}<form>{words(5)}</form>{comments}</article><aside>{words(40)}</aside><footer>&copy; {words(9)}</footer>'
    return (
        f'<body><div id="header">{words(8)}</div><div class="cookie-notice">{words(30)}</div><div class="wrap"><div class="left-sidebar">{words(30)}</div>'
        f'<div class="post-{rng.randint(1, 99)} entry">{body}</div>{comments}</div><div class="ad">{words(20)}</div><style>p {{}}</style></body>'
    )


def test_articles_without_surroundings(spark):
    rng = random.Random(6)
    pages, expected = [], {}
    for i in range(80):
        paragraphs = [" ".join(rng.choices(["Été", "a<b", "x&y", "plain", "\n two", "“q”"], k=rng.randint(3, 60))) for _ in range(rng.randint(1, 6))]
        template = "article" if i % 2 else "divs"
        pages.append((i, f"https://{template}.Example.org/{i}", made_up_page(rng, template, paragraphs), "old"))
        expected[i] = " ".join(" ".join(paragraphs).split())
    df = spark.createDataFrame(pages, "page_id long, url string, html string, text string")
    found = extract_articles(df)
    assert found.columns == ["page_id", "url", "text"]
    assert {r.page_id: r.text for r in found.collect()} == expected


def test_layout_names_and_unseen_text(spark):
    page = (
        '<body class="sidebar"><main class="content sidebar-left"><div class="col with-sidebar no-comments"><p>kept one</p>'
        '<p style="display: none">unseen</p><div class="sidebar">menu</div><p>kept two</p></div></main></body>'
    )
    found = extract_articles(spark.createDataFrame([(1, "http://h/", page)], "page_id long, url string, html string")).collect()
    assert [r.text for r in found] == ["kept one kept two"]


def test_odd_pages(spark):
    rows = [(1, None, None), (2, None, ""), (3, "x", "plain &amp; bare"), (4, "http://h", "<p>one<br>t<b>w</b>o<p>three&nbsp;four"), (4, "http://h", "<p>one"), (5, "http://h", "</div><<p <!-- a"), (6, "http://h", "<div>" * 3000 + "deep")]
    found = extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = sorted((r.page_id, r.text) for r in found if r.page_id != 5)
    assert texts == [(1, ""), (2, ""), (3, "plain & bare"), (4, "one"), (4, "one two three four"), (6, "deep")] and len(found) == 7
    assert extract_articles(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def texts(spark, pages):
    rows = [(i, url, page) for i, (url, page) in enumerate(pages)]
    found = extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_text_beside_the_block(spark):
    """Made-up pages, long and short, with a headline and a last paragraph outside of the main block."""
    links = '<div class="more"><a href="/1">another page</a> <a href="/2">and another</a></div>'
    head, end = "A headline of some sixty characters above the text of a page", "The end."
    for outer, inner in (("div", "div"), ("main", "article")):
        for byline, author in (("", ""), ('<p>By <a href="/jo">Jo</a></p>', " By Jo")):
            bodies = ["long text " * 500, "long text " * 600, "short text"]
            pages = [("http://h/", f'<body>{links}<{outer} class="post"><h1>{head}</h1>{byline}<{inner} class="text">{b}</{inner}><p>{end}</p></{outer}>{links}</body>') for b in bodies]
            assert texts(spark, pages) == [f"{head}{author} {b.strip()} {end}" for b in bodies]


def test_pages_of_another_template(spark):
    """Made-up pages of one host, and of none: where the usual block holds a caption, the article is elsewhere."""
    links = '<p><a href="/1">a list of other pages that is longer than a caption</a></p>'
    usual = f'<body>{links}<div class="text">{"usual text " * 90}</div></body>'
    other = f'<body><div class="text">a caption</div>{links}<div class="story">{"other text " * 90}</div></body>'
    for url in ("http://h/", None):
        assert texts(spark, [(url, usual)] * 5 + [(url, other)]) == [("usual text " * 90).strip()] * 5 + [("other text " * 90).strip()]


def test_two_texts_of_like_size():
    """A made-up page where the usual block is a little shorter than another one: neither is lost."""
    links = '<p><a href="/1">a list of other pages</a></p>' * 50
    page = Page(f'<body><div class="text">{"usual text " * 90}</div>{links}<div class="talk">{"other text " * 110}</div></body>')
    (usual,) = (path for path, _, _ in page.containers if path.endswith("/div.text"))
    assert page.text(usual).split() == ["usual", "text"] * 90 + ["other", "text"] * 110


@pytest.mark.parametrize("html, text", [
    ('<article class="post comments-open"><h1>Title</h1><p>Long text.</p></article>', "Title Long text."),
    ('<article class="post category-social tag-search"><p>Long text of the article.</p></article><aside>Teaser</aside>', "Long text of the article."),
    ('<article><h2 id="related-work">Related work</h2><section id="search"><p>On search.</p></section></article>', "Related work On search."),
    ('<article><p>Text.</p><section id="comments"><p>Me too!</p></section><div class="ad-slot">Buy</div></article>', "Text."),
    ('<div class="social-story"><p>' + "All there is. " * 9 + "</p></div>", " ".join(["All there is."] * 9)),
    ("<div>" * 40 + "<p>One<b>" * 1 + "<i>" * 12 + " two" + "<p>three" + "</div>" * 40, "One two three"),
])
def test_names_that_only_look_like_surroundings(html, text):
    """Made-up pages whose classes and ids name states, labels or subjects; real surroundings still go."""
    page = read_page(f"<html><body>{html}</body></html>")
    assert page.text(page.best()[0]) == text
