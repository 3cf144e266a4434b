from courtside.llm import main_text
from courtside.llm.main_text import main_text as extract

ARTICLE = "<p>First, a long enough sentence; it has marks &amp; words. Then <b>more</b> of it.</p>" * 3
TEXT = " ".join(["First, a long enough sentence; it has marks & words. Then more of it."] * 3)


def test_keeps_the_article_and_drops_the_rest():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>
    <header><h1>Site</h1></header><nav><ul><li><a href="/x">Menu</a></ul></nav><!-- <p>no</p> -->
    <div class="cookie-notice">We use cookies. Accept them, please.</div><div class="ad">Buy now.</div>
    <article><h1>Head&shy;line</h1>{ARTICLE}<ul><li>one<li>two</ul><form>Name: <input></form></article>
    <aside>Side, bar.</aside><section id="comments"><p>{"I agree, fully. " * 9}</p></section>
    <script>var t = "</p><p>text, text.</p>";</script><footer>&copy; 2020</footer></body></html>"""
    assert extract(page) == f"Head­line {TEXT} one two"


def test_without_article_tags_the_ratios_decide():
    page = (f"<body><div><a href=1>Home</a> <a href=2>News</a></div><div><div>{ARTICLE}</div></div>"
            "<div>Short words</div></body>")
    assert extract(page) == TEXT


def test_depth_never_changes_the_result():
    menu = "<ul><li><a href=1>Home</a></li><li><a href=2>News</a></li></ul><div>Short words</div>"
    for page in (f"{menu}<div><div>{ARTICLE}</div></div>", f"{menu}<article><h1>Head</h1>{ARTICLE}</article>{menu}"):
        flat = extract(f"<body>{page}</body>")
        assert flat.endswith(TEXT) and "Home" not in flat and "Short" not in flat
        for depth in (5, 26, 300):
            assert extract(f"<body>{'<div>' * depth}{page}{'</div>' * depth}</body>") == flat


def test_lists_tables_and_headings_stay_without_an_article():
    menu = "<ul><li><a href=1>Home</a></li><li><a href=2>News</a></li></ul>"
    inner = f"<h2>Parts</h2><ul><li>one</li><li>two</li></ul>{ARTICLE}<table><tr><td>a</td><td>b</td></tr></table>{ARTICLE}"
    want = f"Parts one two {TEXT} a b {TEXT}"
    for page in (f"{menu}<div><h1>Title</h1>{ARTICLE}{inner}</div><div>Short words</div>",
                 f"<div>{menu}</div><div><div><h1>Title</h1>{ARTICLE}{inner}</div></div>{menu}",
                 f"{menu}<h1>Title</h1>{ARTICLE}{inner}{menu}"):
        assert extract(f"<body>{page}</body>") == f"Title {TEXT} {want}"


def test_names_alone_do_not_drop_the_article():
    clutter = '<div class="ad">Buy now, please.</div>'
    comments = f'<div id="comments">{"<article class=comment><p>I agree, fully.</p></article>" * 40}</div>'
    for start, end in (("<div class='content has-sidebar'>", "</div>"), ("<article class='post no-comments'>", "</article>"),
                       ("<main class='with-header'>", "</main>"),
                       ("<div class='site has-header'><div class='content has-sidebar'><article class='no-comments'>",
                        "</article></div></div>")):
        assert extract(f"<body>{clutter}{start}{ARTICLE}<div class='share'>Share, like.</div>{end}</body>") == TEXT
    assert extract(f"<body><div class='has-sidebar'><article>{ARTICLE}</article></div>{comments}</body>") == TEXT
    assert extract(f"<body><article>{ARTICLE}</article>{comments}</body>") == TEXT
    posts = f"<article class='post no-comments'>{ARTICLE}</article>" * 3
    assert extract(f"<body>{clutter}{posts}</body>") == " ".join([TEXT] * 3)
    assert extract(f"<body>{clutter}<article><p>Brief, yes.</p></article></body>") == "Brief, yes."
    teaser = "<article class='related'><p>Another story.</p></article>"
    assert extract(f"<body><article>{ARTICLE}</article>{teaser}</body>") == TEXT


def test_blocks_and_broken_markup():
    assert extract("<p>a<i>b</i>c\n\t d<br>e<p>f &lt;g&gt;") == "abc d e f <g>"
    assert extract('<article><p title="a > b">1 < 2, 3 > 2.</p><p>cut <a hre') == "1 < 2, 3 > 2. cut"
    assert extract("<article><p>x, y.<script>never closed <p>z") == "x, y."
    assert extract("") == extract("<p></p>") == extract("<!-- open <p>text") == ""
    assert extract("only text") == "only text"


def test_odd_pages_stay_fast(spark):
    pages = [None, "", "<div>" * 30_000 + "deep", "<a" * 300_000, "<p>x. </p>" * 50_000, "<p>" * 100_000,
             "<div class=ad>" * 30_000 + "deep"]
    rows = spark.createDataFrame([(k, None, p, "clash") for k, p in enumerate(pages)] + [(0, "u", None, "")],
                                 "page_id long, url string, html string, text string")
    got = main_text.extract_pages(rows).collect()
    assert [r.n_chars for r in got] == [0, 0, 4, 0, 149_999, 0, 4, 0]
    assert main_text.extract_pages(rows.limit(0)).count() == 0
