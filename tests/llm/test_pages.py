"""Main text of made-up pages, and line alignment against plain dynamic programming."""

import random

from pyspark.sql import types as T

from urbangrid.llm.html_text import common_subsequence, extract_main_text, text_lines

PAGES = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()),
                      T.StructField("html", T.StringType()), T.StructField("host", T.StringType())])


def texts(spark, pages):
    return {r.page_id: r.text for r in extract_main_text(spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(pages)], PAGES)).collect()}


def test_marked_article(spark):
    page = """<!DOCTYPE html><head><title>T</title><style>p{}</style><script>var a="</p><article>";</script></head>
    <nav><ul><li>Menu</li></ul></nav><!-- <p>no</p> --><div class="ad">Buy</div><article><h1>A &amp; B</h1><p title="a>b">one
      <b>two</b> three<br>four<p>caf&eacute; &#x1F642;<div class="comments"><div>me too</div>x</div><form>f</form></article><footer>&copy;</footer>"""
    got = texts(spark, [("http://a.example/1", page), ("http://a.example/2", page), (None, None), ("http://b.example", ""), ("x", "<p>a < b</p> & c")])
    assert got == {0: "A & B\none two three four\ncafé 🙂", 1: "A & B\none two three four\ncafé 🙂", 2: "", 3: "", 4: "a < b\n& c"}


def test_shared_lines_of_the_nearest_page_go(spark):
    page = lambda own: f"<div>Site name</div><div>Home</div><p>{own}</p><p>Contact us</p>"
    pages = [(f"https://shop.example/{kind}/{i}.html?x=1#a", page(f"{kind} text {i}")) for kind in ("a", "b") for i in range(30)]
    got = texts(spark, pages + [("http://alone.example/", page("single"))])
    assert [got[i] for i in range(60)] == [f"{kind} text {i}" for kind in ("a", "b") for i in range(30)]
    assert got[60] == "Site name\nHome\nsingle\nContact us"


def test_copies_do_not_delete_each_other(spark):
    assert texts(spark, [("http://c.example/1", "<p>same text</p>"), ("http://c.example/2", "<p>same text</p>")]) == {0: "same text", 1: "same text"}


def test_copies_and_pages_that_differ_in_the_query_meet_another_page(spark):
    page = lambda own: f"<div>Site name</div><p>{own}</p><p>Contact us</p>"
    pages = [(f"http://d.example/a/{i}", page("copied text")) for i in range(4)] + [("http://d.example/b", page("other text")), ("http://d.example/a/1x", "")]
    pages += [(f"http://e.example/index.php?id={i}&utm_source=feed", page(f"text {i}")) for i in range(3)]
    pages += [(f"http://f.example/long.html{q}", page(f"long text</p><p>seen {n} times")) for n, q in enumerate(("", "?utm_source=feed&utm_medium=x", "?"))]
    got = texts(spark, pages)
    assert [got[i] for i in range(9)] == ["copied text"] * 4 + ["other text", "", "text 0", "text 1", "text 2"]
    assert all("long text" in got[i] for i in (9, 10, 11))


def test_empty_table_and_unclosed_markup(spark):
    assert texts(spark, []) == {}
    assert text_lines("<p>a<!-- open") == [(1, "a")] and text_lines("<script>x") == [] and text_lines("<" * 5000) == [(1, "<" * 5000)]


def test_longest_common_subsequence():
    r = random.Random(2)
    for _ in range(300):
        a, b = ([r.randint(0, 4) for _ in range(r.randint(0, 12))] for _ in range(2))
        size = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                size[i + 1][j + 1] = size[i][j] + 1 if x == y else max(size[i][j + 1], size[i + 1][j])
        places = common_subsequence(a, b)
        assert places == sorted(set(places)) and len(places) == size[-1][-1]
        rest = iter(b)
        assert all(a[i] in rest for i in places)


def test_classes_of_the_page_and_left_out_closing_tags():
    own = lambda page: [x for k, x in text_lines(page) if k == 2]
    assert own('<body class="single has-sidebar footer"><article class="post"><header class="post-header"><h1>Title</h1></header>'
               '<p class="related-work">Text<div class="sidebar">no</div></article>') == ["Title", "Text"]
    assert own("<main><ul><li class=menu>A<li class=menu>B</ul><p>Text<table><tr><td class=ad>x<td>y<tr><td>z</table>end</main>") == [
        "Text", "y", "z", "end"]
    lines = text_lines("<head><meta a=b><p>one<span class=ad>two <span>three</span> four</span> five</p></div></li>six")
    assert [x for k, x in lines if k] == ["one", "five", "six"]


def test_changing_entries_of_a_shared_menu_go(spark):
    def page(i):
        menu = "".join(f"<li>{x}" for x in ["Home", "News", "Shop", "Jobs", "Help", "Contact", "Press", f"Offer {i}"])
        return f"<ul>{menu}</ul><div class=text><p>Text {i}<p>More of {i}</div><ul class=tags><li>tag {i}</ul>"

    got = texts(spark, [(f"http://g.example/{i}", page(i)) for i in range(12)])
    assert got == {i: f"Text {i}\nMore of {i}\ntag {i}" for i in range(12)}
