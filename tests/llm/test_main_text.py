from erario.llm.main_text import extract_main_text, main_text

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav>
<div class="cookie-notice">We use cookies, and more.</div><article><h1>A &amp; B</h1><p>First  <b>line</b>,<br>still first.<p>Second &lt;tag&gt;.
<div class="comments"><p>A reader, who wrote.</p></div></article><aside>More.</aside><form><p>Your name.</p></form><script>var t="</p>";</script><footer>&copy; X</footer></body>"""


def test_only_the_article_stays():
    assert main_text(PAGE) == "A & B\nFirst line, still first.\nSecond <tag>."


def test_pages_without_marks_keep_their_prose():
    prose = "Long prose, with several clauses, and full stops. It goes on for a while, as articles do. " * 3
    page = f"<body><div><a href=x>One</a> <a href=y>Two</a></div><div><p>{prose}</p><p>{prose}</p></div>"
    assert main_text(page) == "\n".join([prose.strip()] * 2)


def test_lists_and_tables_between_paragraphs_stay():
    prose = ("Long prose, with several clauses, and full stops. It goes on for a while, as articles do. " * 7).strip()
    parts = f"<p>{prose}</p><ul><li>First short item<li>Second short item</ul><table><caption>Sizes</caption><tr><td>Ten<td>Two</table><p>{prose}</p>"
    want = "\n".join([prose, "First short item", "Second short item", "Sizes", "Ten", "Two", prose])
    assert main_text(f"<body><article>{parts}</article>") == want
    assert main_text(f"<body><ul><li><a href=x>Home</a></ul><div>{parts}</div>") == want


def test_names_that_describe_the_layout_drop_nothing():
    for page in ('<body class="right-sidebar"><article class="post comments-open">{}</article>', '<body class="search"><main class="widget">{}</main>',
                 '<body><div class="has-sidebar">{}</div>', '<html class="no-cookies"><body><div class="content-sidebar-wrap"><p>{}</p></div>'):
        assert main_text(page.format("Some text, with a stop.") + '<div class="right-sidebar">More.</div>') == "Some text, with a stop."


def test_paths_of_links_leave_an_article():
    prose = ("Long prose, with several clauses, and full stops. It goes on for a while, as articles do. " * 7).strip()
    links = "".join(f'<div class="x7"><a href={i}>Another story {i}</a></div>' for i in range(5))
    page = f'<article><h1><a href=.>Title</a></h1><div class="k1"><p>Short.</p></div>{links}<section><p>{prose}</p></section></article>'
    assert main_text(page) == f"Title\nShort.\n{prose}"


def test_titles_used_as_ids_drop_nothing():
    parts = ('<h2 id="related-work">Related work</h2><p>Some did this before, others did not.</p><h2 id="form-of-government">Form of government</h2>'
             '<section id="social-history"><p>A history, in short.</p></section>')
    want = "Related work\nSome did this before, others did not.\nForm of government\nA history, in short."
    comments = '<article class="comment"><p>A reader, who wrote.</p></article><section id="comments"><p>Another one, who wrote.</p></section>'
    assert main_text(f"<article>{parts}{comments}</article>") == main_text(f"<body>{parts}{comments}") == want


def test_menus_of_deep_pages_go():
    deep = "<div>" * 5000
    assert main_text(f"{deep}<nav><p>Home, and more.</p></nav><p>Some text, with a stop.</p><footer>End, at last.</footer>") == "Some text, with a stop."
    assert main_text("<div>Some text, with a stop." * 20_000).count("\n") == 19_999


def test_odd_pages(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "<", None), (4, "<p", "x"), (5, "plain, text", "x"), (6, "<div>" * 30_000 + "deep.", "x"), (7, "<a '" * 20_000, "x")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string"))
    assert found.columns == ["page_id", "text"]
    texts = {r.page_id: r.text for r in found.collect()}
    assert (texts[1], texts[2], texts[4], texts[5], texts[6]) == ("", "", "", "plain, text", "deep.")
