"""Article extraction from small invented pages."""

from __future__ import annotations

from rillet.llm.page_text import page_text

PAGE = ('<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></ul></nav>'
        '<div class="cookie-notice">We use cookies</div><div class="ad">Buy</div><article><h1>Title {0}</h1><p><b>First</b>ly &amp;\n so &lt;on&gt;<br>'
        '<p>Second {0}</p><form><input>Send</form></article><aside>Side</aside><section id="comments"><p>Nice!</p></section>'
        '<footer>&copy; x</footer>')
PLAIN = '<body><div id="top" class="menu">Menu</div><div id="text"><h2>Head {0}</h2><div>' + "Long story. " * 40 + "</div></div></body>"


def test_articles_of_hosts(spark):
    rows = [(i, f"https://a.example/{i}", PAGE.format(i)) for i in range(5)] + [(i, f"http://b.example/{i}", PLAIN.format(i)) for i in range(5, 9)]
    rows += [(9, None, None), (10, "http://a.example/x", ""), (11, "http://c.example", "just text < here")]
    found = {r.page_id: r.text for r in page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(5)] == [f"Title {i} Firstly & so <on> Second {i}" for i in range(5)]
    assert [found[i] for i in range(5, 9)] == [f"Head {i} " + ("Long story. " * 40).strip() for i in range(5, 9)]
    assert (found[9], found[10], found[11]) == ("", "", "just text < here")
    assert page_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def texts_of(spark, pages: list[str]) -> list[str]:
    rows = [(i, f"http://d.example/{i}", html) for i, html in enumerate(pages)]
    return [r.text for r in page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_repeated_texts_are_left_out_and_slots_kept_in_order(spark):
    page = "<body><div><p>All our shops</p></div><div><h2>Head {0}</h2><div>{1}</div><p>End {0}</p></div><div>Made by us</div></body>"
    assert texts_of(spark, [page.format(i, f"Story {i}. " * 200) for i in range(4)]) == [
        f"Head {i} " + f"Story {i}. " * 200 + f"End {i}" for i in range(4)]
    long = PLAIN.replace("Long story. " * 40, "Long story {0}. " * 200)
    assert texts_of(spark, [long.format(i) for i in range(4)]) == [f"Head {i} " + (f"Long story {i}. " * 200).strip() for i in range(4)]


def test_names_never_leave_out_most_of_a_page(spark):
    body = "<h1>Head {0}</h1><p>" + "Story {0}. " * 20 + "</p>"
    shapes = ['<body class="single right-sidebar">{}</body>', '<article class="post category-social">{}</article>',
              '<div class="content no-sidebar">{}<div class="sidebar">Side</div></div>', "<form>{}</form>"]
    for shape in shapes:
        assert texts_of(spark, [shape.format(body).format(i) for i in range(4)]) == [f"Head {i} " + (f"Story {i}. " * 20).strip() for i in range(4)]


def test_names_and_headers_within_an_article(spark):
    body = ('<body><header><h1>Site</h1></header><article><header><h1>Head {0}</h1><p>By A. Writer</p></header>{1}<p>' + "Story {0}. " * 40
            + '</p><div class="share">Tell friends {0}</div></article><div class="sidebar">Side {0}</div></body>')
    own = ['<h1 class="page-header">Part</h1>', '<section id="related-work">Works</section>', '<h2 id="search">Search</h2>',
           '<svg viewBox="0 0 1 1"/><p>Drawn</p>', "<svg><text>No</text></svg><p>Drawn</p>"]
    assert texts_of(spark, [body.format(i, part) for i, part in enumerate(own)]) == [
        f"Head {i} {word} " + (f"Story {i}. " * 40).strip() for i, word in enumerate(["Part", "Works", "Search", "Drawn", "Drawn"])]


def test_links_are_told_by_what_they_hold(spark):
    """No name says which part is the menu and which the article."""
    page = ('<body><div class="a1"><ul><li><a href="/1">Goods {0}</a><li><a href="/2">Prices {0}</a></ul></div><div class="a2"><h1>Head {0}</h1><p>'
            + 'Story <a href="/3">{0}</a>. ' * 30 + '</p></div><div class="a3">Weather {0}</div></body>')
    assert texts_of(spark, [page.format(i) for i in range(5)]) == [f"Head {i} " + (f"Story {i}. " * 30).strip() for i in range(5)]
