"""Main text of small made-up pages."""

from fieldcast.llm import page_text


def text(page):
    return " ".join(t for _, t in page_text.blocks(page))


def test_roles_and_broken_markup():
    page = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="<p>no</p>";</script></head><body>
      <nav><ul><li><a href="/">no</a></ul></nav><!-- <p>no</p> --><div class="ad">no</div><article class="post">
      <h1>One &amp; two</h1><p><b>bo</b>ld <i title="a > b">three</i><br>four<p>five&nbsp;&#x41;</p><form><p>no</p></form>
      <ul><li>six<li>seven</ul><section id="comments"><p>no</p></section></article><aside>no</aside><footer>&copy; no</footer>"""
    assert text(page) == "One & two bold three four five A six seven"
    assert text("<header>no</header><div>a<table><tr><td>b<td>c</table>d</div> e < f") == "a b c d e < f"
    assert text("just text &lt;b&gt;") == "just text <b>"
    assert text("") == text("<script>never closed <p>x") == text("<p></p>") == text("<!-- open") == ""
    assert text("<a '" * 3000) and text("<div>" * 3000 + "x") == "x"


def test_style_tree_drops_what_all_pages_repeat(spark):
    page = ("<body><div class='top'>Welcome to the site</div><div class='body'><p>Story {0} begins</p><p>Read our terms first</p>"
            "<p>and goes on {1}</p></div></body>")
    rows = [(i, "https://a.example/x", page.format(i, i * i), "clash") for i in range(30)]
    rows += [(100 + i, "https://b.example/", "<div>Copied page</div><p>of few words</p>", "") for i in range(30)]
    rows += [(200, "https://c.example/", page.format(1, 1), ""), (201, None, None, ""), (202, "no url", "", ""), (203, None, "<p>x</p>", "")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, text string")
    got = page_text.add_main_text(pages)
    assert sorted(got.columns) == sorted(pages.columns)
    texts = {r.page_id: r.text for r in got.collect()}
    assert len(texts) == len(rows)
    assert texts[3] == "Story 3 begins and goes on 9" and texts[100] == "Copied page of few words"
    assert texts[200] == "Welcome to the site Story 1 begins Read our terms first and goes on 1"
    assert texts[201] == texts[202] == "" and texts[203] == "x"
    assert page_text.add_main_text(pages.limit(0)).count() == 0


def test_style_tree_removes_a_notice_from_articles_of_a_small_host(spark):
    page = ("<article><h2>Tips</h2><p>Story {0}</p><div class='newsletter-box'>Get our letter</div>{1}<div class='share-price'>Up {0}</div>"
            "<ol class='comment-list'><li>Nice {0}</ol><div class='ad'>Buy {0}</div></article>")
    rows = [("https://a.example/", page.format(i, "<p>More</p>" * i)) for i in range(3)] + [("https://b.example/", page.format(9, ""))]
    got = {r.html: r.text for r in page_text.add_main_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert [got[html] for _, html in rows] == [f"Tips Story {i}{' More' * i} Up {i}" for i in range(3)] + ["Tips Story 9 Get our letter Up 9"]


def test_names_of_classes_do_not_remove_an_article_or_its_heading():
    assert text("<div class='content has-sidebar'>no<article><p>yes</p></article></div>") == "yes"
    assert text("<article><header class='entry-header'><h1>Title</h1></header><div class='share-price'>up</div>"
                "<p class='related-work'>others</p><div id='comments'>no</div></article>") == "Title up others"
    assert text("<div class='login-help'>how to log in</div>") == "how to log in"


def test_a_large_host_keeps_what_a_small_one_keeps(spark):
    page = "<{0}><h2>Kind {1}</h2><p>Story {2} of {3}</p>{4}</{0}>"
    share = "<div class='share'>Tell your friends</div><p>End {0}</p>"
    rows = [(f"https://{tag}{n}.example/", page.format(tag, i % 8, i, n, share.format(i) if tag == "article" else ""))
            for tag in ("div", "article") for n in (100, 4000) for i in range(n)]
    rows += [("https://same.example/", f"<article><h2>Always</h2><p>Story {i}</p></article>") for i in range(50)]
    got = page_text.add_main_text(spark.createDataFrame(rows, "url string, html string")).collect()
    texts = {r.text for r in got}
    assert {f"Kind {i % 8} Story {i} of {n}" for n in (100, 4000) for i in range(n)} <= texts
    assert {f"Kind {i % 8} Story {i} of {n} End {i}" for n in (100, 4000) for i in range(n)} <= texts
    assert {f"Always Story {i}" for i in range(50)} <= texts
