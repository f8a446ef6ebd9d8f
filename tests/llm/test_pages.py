from campus.llm.pages import extract_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header><h1>Site name</h1></header><div id=menu><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></div>
<div class="cookie-notice">We use cookies</div><div class=wrap><div class="sidebar">Popular: <a href=x>one</a></div>
<div class=post><h1>Title &amp; more</h1><p>First   para with <b>bold</b> and <a href=q>a link</a>.
<p>Second&nbsp;para<br>goes on.<script>if (a < b) x("</p>")</script></div><div class="ad"><p>Buy this now!</p></div>
<form>Mail <input></form><div id="comments"><p>Nice article, thanks a lot for writing all of this!</p></div></div>
<footer>&copy; me</footer></body></html>"""


def test_only_the_article_is_left():
    want = "Title & more\nFirst para with bold and a link.\nSecond para goes on."
    assert main_text(PAGE) == want
    assert main_text(PAGE.replace("<div class=post>", "<article>")) == want


def test_names_alone_do_not_remove_the_article():
    want = main_text(PAGE)
    for name in ("content has-sidebar", "with-menu", "search-result", "no-header"):
        assert main_text(PAGE.replace("class=wrap", f'class="{name}"')) == want
        assert main_text(PAGE.replace("class=post", f'class="{name}"')) == want
    policy = "<section id='social-policy'><h2 class='share-prices'>Policy</h2><p>Benefits rise.</p></section>"
    shared = "<section class='share'><p>Send this to friends</p></section>"
    page = f"<article><h1>Title</h1><p>The first paragraph of the text.</p>{policy}{shared}</article>"
    assert main_text(page) == "Title\nThe first paragraph of the text.\nPolicy\nBenefits rise."


def test_broken_and_bare_pages():
    assert main_text("plain text &lt;only&gt;") == "plain text <only>"
    assert main_text("<div>x<div>y</div>z</div></p>") == "x\ny\nz"
    assert main_text("<table><tr><td>1<td>2<tr><td>3</table>") == "1\n2\n3"
    assert main_text("<p>open <b>text<p>more<!-- cut") == "open text\nmore"
    assert main_text("<div>" * 3000 + "deep") == "deep"
    assert main_text("<nav><a href=x>menu</a></nav>") == main_text("") == main_text(None) == ""


def test_every_page_gets_a_row(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, "x"), (2, None, None, "x"), (3, "v", "", "x")],
                                  "page_id long, url string, html string, text string")
    got = extract_text(pages, ["page_id", "url"])
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted((r.page_id, r.n_chars) for r in got.collect()) == [(1, len(main_text(PAGE))), (2, 0), (2, 0), (3, 0)]
    assert extract_text(pages.limit(0), ["page_id"]).count() == 0


def test_comments_never_stand_in_for_a_short_article():
    article = "<p>A short article of one plain sentence.</p>"
    thread = "".join(f"<p>Reader {i} has a great deal to say about this, and then some more.</p>" for i in range(20))
    for name in ("comment-thread", "user-comments", "post-comments-wrapper", "comments"):
        page = f'<body class="has-comments"><div class="post">{article}</div><div class="{name}">{thread}</div></body>'
        assert main_text(page) == "A short article of one plain sentence.", name


def test_link_lists_inside_main_are_left_out():
    article = "".join(f"<p>Sentence {i} of the article is long enough to be dense text.</p>" for i in range(8))
    links = "".join(f'<li><a href="/{i}">Another page {i}</a></li>' for i in range(12))
    for tag in ("main", "div"):
        text = main_text(f"<body><{tag}><div>{article}</div><ul>{links}</ul></{tag}></body>")
        assert text.count("Sentence") == 8 and "Another page" not in text, tag
