import random

from agora.llm import html_text


def page(title, text, extra=""):
    return (f'<!DOCTYPE html><html><head><title>{title}</title><script>var t="</p><p>no";</script></head><body class="x">'
            f'<nav><ul><li><a href="/a">Menu</a></ul></nav><div class="ad-box">Buy > now</div>{extra}'
            f'<div class="content"><h1>{title}</h1>{text}</div><div id="comments"><p>First!</p></div><footer>&copy; Site</footer></body></html>')


def texts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, slot string")
    found = html_text.extract(pages).collect()
    assert len(found) == len(rows)
    return {r.page_id: r.text for r in found}


def test_article_is_found_without_article_element(spark):
    # Pages of one site, made up for this test; nothing but the template tells where the text is.
    rows = [(i, "http://a.org/%d" % i, page(f"Title {i}", f"<p>Some <b>long</b>\n text&nbsp;number {i} &amp; more<br>words.<p>Second {i}"), "", "")
            for i in range(12)]
    got = texts(spark, rows)
    assert got == {i: f"Title {i}\nSome long text number {i} & more words.\nSecond {i}" for i in range(12)}


def test_odd_pages(spark):
    marked = "<nav>Menu</nav><article><p>One.<aside>Not this</aside><p title='a>b'>Two &lt;b&gt;</p><form>Send</form><p hidden>no</p></article><p>After"
    rows = [
        (1, None, None, "", ""), (2, "", "", "", ""), (3, "http://b.org/", "plain text, no < markup", "", ""), (4, "http://c.org/", marked, "", ""),
        (4, "http://c.org/", marked, "", ""), (5, "no url", "<p>Only text<script>x", "", ""), (6, "http://d.org/", "<article></article>", "", ""),
        (7, "http://e.org/", "<div>" * 5000 + "deep" + "</div>" * 10, "", ""), (8, "http://f.org/", "<article>" + "<p>word " * 50_000, "", ""),
        (9, "http://g.org/", "<!-- <p>gone --><p>kept<!-- open <p>gone", "", ""),
    ]
    got = texts(spark, rows)
    assert got[1] == got[2] == got[6] == ""
    assert got[3] == "plain text, no < markup"
    assert got[4] == "One.\nTwo <b>"
    assert got[5] == "Only text" and got[7] == "deep" and got[9] == "kept"
    assert got[8] == "\n".join(["word"] * 50_000)
    assert texts(spark, []) == {}


def test_pages_that_leave_the_template_use_their_own_article(spark):
    rows = [(i, "http://a.org/", page(f"T{i}", f"<p>Text {i} of some length"), "", "") for i in range(9)]
    rows.append((9, "http://a.org/x", "<body><article><h1>Other</h1>layout</article><p>outside</body>", "", ""))
    assert texts(spark, rows)[9] == "Other\nlayout"


def test_article_below_many_elements(spark):
    # Pages of one site, made up for this test.
    deep, end = "<div>" * 20, "</div>" * 20
    rows = [(i, "http://a.org/", f"<body>{deep}<div class=left><p>Other story {i % 4}</div><div class=text><p>"
             f"{f'Long text number {i}. ' * 9}</div>{end}</body>", "", "") for i in range(12)]
    rows += [(20 + i, "http://b.org/", f"<body>{deep}<p>Teaser {i}<article><p>Text {i}</article>{end}</body>", "", "") for i in range(3)]
    got = texts(spark, rows)
    assert got == {i: (f"Long text number {i}. " * 9).strip() for i in range(12)} | {
        20 + i: f"Text {i}" for i in range(3)}


def test_names_never_drop_the_article(spark):
    # Pages of several sites, made up for this test.
    layouts = [
        '<body class="no-sidebar"><nav>Menu</nav><div class="text"><p>{}</div></body>',
        '<body><nav>Menu</nav><div class="content with-sidebar"><p>{}</div></body>',
        '<body><nav>Menu</nav><article class="post has-comments"><p>{}<div class="comments"><article>First!</article></div></article></body>',
        '<body><div class="widget"><form id="page"><div class="text"><p>{}</div></form></div><footer>Site</footer></body>',
        '<body><div class="sidebar"><article class="banner"><p>{}</article></div><p>Around it</body>',
    ]
    rows = [(10 * k + i, f"http://{k}.org/{i}", layout.format(f"Text {i} of site {k}"), "", "") for k, layout in enumerate(layouts) for i in range(5)]
    assert texts(spark, rows) == {10 * k + i: f"Text {i} of site {k}" for k in range(len(layouts)) for i in range(5)}


def test_texts_repeated_by_the_site_are_left_out(spark):
    # Pages of two sites, made up for this test; the second one is a page stored many times.
    notice = "<div class=box><p>Read us every day!</div>"
    rows = [(i, "http://a.org/", page(f"T{i}", f"<p>Text {i}{notice if i % 4 else ''}<p>More {i}"), "", "") for i in range(12)]
    rows += [(20 + i, "http://b.org/", page("Same", "<p>A text that was copied many times"), "", "") for i in range(9)]
    assert texts(spark, rows) == {i: f"T{i}\nText {i}\nMore {i}" for i in range(12)} | {20 + i: "Same\nA text that was copied many times" for i in range(9)}


def test_versions_of_one_article_keep_their_text(spark):
    # One made-up story on five pages of a site, each with another line about its last change, beside a notice.
    story = "".join(f"<p>Paragraph {k} of the same long story." for k in range(4))
    rows = [(i, "http://a.org/", page("Story", f"<p>Updated at {i} o'clock{story}"), "", "") for i in range(5)]
    body = "\n".join(f"Paragraph {k} of the same long story." for k in range(4))
    assert texts(spark, rows) == {i: f"Story\nUpdated at {i} o'clock\n{body}" for i in range(5)}


def test_heading_of_an_article_stays(spark):
    article = ("<header><h1>Site</h1></header><article><header><h1>Headline {0}</h1><p>Lead {0}</header><div class=header>Place {0}</div>"
               "<p>Text {0}<footer>Tags</footer></article>")
    rows = [(i, "http://a.org/", article.format(i), "", "") for i in range(6)] + [(6, "", article.format(6), "", "")]
    assert texts(spark, rows) == {i: f"Headline {i}\nLead {i}\nPlace {i}\nText {i}" for i in range(7)}


def test_generated_sites(spark):
    """Sites built from random templates and stories, some published in several versions: exactly the stories come out."""
    draw = random.Random(5)
    sentence = lambda: " ".join(draw.choice("plan join table sort merge scan hash tree node page".split()) + str(draw.randrange(99)) for _ in range(9))
    rows, expected = [], {}
    for site in range(6):
        tag = draw.choice(["article", "div class=text", "section id=story"])
        menu, notice, depth = f"<div class=menu>{sentence()}</div>", f"<p>{sentence()}</p>", draw.randint(0, 9)
        shared = [sentence() for _ in range(6)]
        for _ in range(20):
            # On the last two sites most pages are versions of one story.
            story = [sentence() for _ in range(draw.randint(3, 8))]
            if site >= 4 and draw.random() < 0.7:
                story = [sentence(), *shared]
            lines = "".join(f"<p>{line}</p>" for line in story)
            html = f"<body>{menu}{'<div>' * depth}<{tag}>{lines}{notice if site < 4 else ''}</{tag.split()[0]}>{'</div>' * depth}<footer>{sentence()}</footer>"
            expected[len(rows)] = "\n".join(story)
            rows.append((len(rows), f"https://site{site}.org/{len(rows)}", html, "", ""))
    assert texts(spark, rows) == expected
