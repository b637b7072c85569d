"""Main text of made-up pages whose articles are known."""

from casewise.llm import wrappers


def page(i, extra="", article="article"):
    paragraphs = "".join(f"<p>Paragraph {i}.{n} says\n  <b>this</b> &amp; that." for n in range(i % 3 + 1))
    return (f"<!DOCTYPE html><head><title>T{i}</title><style>p{{}}</style></head><body><nav><ul><li><a href='/'>Home {i}</a>"
            f"<li>More</ul></nav><div class='ad-{i}'>Buy {i}</div>{extra}<{article}><h1>Title {i}</h1><script>var a='</p>'"
            f"</script>{paragraphs}<!-- no --><div id=comments><p>Nice {i}!</div></{article}><footer>© {i}</footer>")


def text(i):
    return "\n\n".join([f"Title {i}", *(f"Paragraph {i}.{n} says this & that." for n in range(i % 3 + 1))])


def test_articles_of_two_templates(spark):
    rows = [(i, f"https://One.example/{i}?a=/b", page(i)) for i in range(30)]
    rows += [(i, f"http://two.example/{i}", page(i, "<form>Search</form>" * (i % 2), "div")) for i in range(30, 60)]
    found = {r.page_id: r.text for r in wrappers.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: text(i) for i in range(60)}


def test_odd_pages(spark):
    rows = [(1, None, None), (2, None, ""), (3, "no address", "<p>plain"), (4, "http://x.example", "<article><p>" + "w " * 50_000),
            (5, "http://y.example", '<p title="broken>text</p>'), (None, "http://z.example", "<article>a</article>"),
            (6, "http://z.example", "<article>a</article>")]
    df = spark.createDataFrame([(*r, "other") for r in rows], "page_id long, url string, html string, host string")
    found = {r.page_id: r.text for r in wrappers.main_text(df).collect()}
    assert found[1] == found[2] == "" and found[3] == "plain" and len(found[4]) == 99_999
    assert found[5] == "text" and found[None] == found[6] == "a"
    assert wrappers.main_text(df.limit(0)).collect() == []


def test_expression_has_slots_repeats_and_options():
    pages = [f"<h1>{i}</h1>" + "<div>only here</div>" * (i == 1) + f"<p>a{i}</p><p>Same</p><p>b{i}</p><p>c{i}</p><i>end</i>"
             for i in range(4)]
    streams = [wrappers.tokens(wrappers.blocks(p)) for p in pages]
    whole = wrappers.inferred(streams)
    assert whole.expression() == "h1(#) div(#)? p(#) p(=) p(#)+ (=)"
    assert wrappers.Wrapper.load(whole.dump()) == whole
    assert wrappers.inferred(streams[::-1]) == whole
    twice = wrappers.met([whole, whole])
    assert (twice.pages, twice.expression()) == (8, whole.expression())


def texts(spark, *pages):
    rows = [(i, f"http://one.example/{i}", p) for i, p in enumerate(pages)]
    found = wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_names_of_the_whole_page_and_empty_drawings(spark):
    page = ("<body class='has-sidebar'><main id=search><svg class=logo /><article class='post comments-open'><p>Text {}"
            "<math/><p>More<div class=comments>Nice</div></article></main>")
    assert texts(spark, page.format(1), page.format(2)) == ["Text 1\n\nMore", "Text 2\n\nMore"]


def test_pages_unlike_the_others_of_their_host(spark):
    pages = [f"<article><p>Text {i}</article>" for i in range(4)]
    pages += ["<div><p>No article element</div>", "<div class=content><p>Main part</div>",
              "<div class=has-sidebar><article><p>Enclosed</article></div><i>©</i>"]
    assert texts(spark, *pages) == [*(f"Text {i}" for i in range(4)), "No article element", "Main part", "Enclosed"]


def test_a_block_of_one_page_is_no_template(spark):
    pages = [f"<div>Same</div><p>Text {i}</p>" + "<blockquote>Only here</blockquote>" * (i == 2) for i in range(4)]
    assert texts(spark, *pages) == ["Text 0", "Text 1", "Text 2\n\nOnly here", "Text 3"]


def test_a_story_in_the_main_part_beside_other_articles(spark):
    page = ("<main><h1>Title {0}</h1><p>The story of day {0} is long.</p></main>"
            "<article class=teaser>Another story that is quite a bit longer than the one above, told in short {0}</article>")
    unnamed = "<main><p>The story of day {0} is long.</p><article>Read {0}</article></main>"
    assert texts(spark, page.format(1), unnamed.format(2)) == [
        "Title 1\n\nThe story of day 1 is long.", "The story of day 2 is long."]


def test_reader_comments_in_articles_of_their_own(spark):
    comment = "<article class=comment><p>I do not agree with any of this, and I shall say so at length.</article>"
    inside = "<article><p>Text {0}</p>" + comment.replace(" class=comment", "") + "</article>"
    assert texts(spark, "<article><p>Text 0</p></article>" + comment, inside.format(1)) == ["Text 0", "Text 1"]


def test_a_notice_between_the_paragraphs_of_every_article(spark):
    pages = [f"<article><h1>Title {i}</h1><p>First paragraph of text {i}, long enough.</p><p>Sign up for our newsletter</p>"
             f"<p>Last paragraph of text {i}, as long.</p></article>" for i in range(5)]
    assert texts(spark, *pages) == [
        f"Title {i}\n\nFirst paragraph of text {i}, long enough.\n\nLast paragraph of text {i}, as long." for i in range(5)]


def test_copies_of_an_article_and_lines_that_some_share_stay(spark):
    copies = ["<article><h1>Title</h1><p>The same text on each page</p></article>"] * 5
    assert texts(spark, *copies) == ["Title\n\nThe same text on each page"] * 5
    shared = [f"<article><p>Text {i} of many</p>" + "<p>Indeed.</p>" * (i % 2) + "</article>" for i in range(8)]
    assert texts(spark, *shared) == [f"Text {i} of many" + "\n\nIndeed." * (i % 2) for i in range(8)]


def test_headers_and_sections_of_the_article_stay(spark):
    page = ("<header>Site</header><article>{}<section class='share-price'>Shares fell {}</section>"
            "<div class='share-buttons'>Tell a friend</div><div class=relatedPosts>More</div></article>")
    assert texts(spark, page.format("<header><h1>Title</h1></header>", 1),
                 page.format("<div class=entry-header>Title</div>", 2)) == ["Title\n\nShares fell 1", "Title\n\nShares fell 2"]


def test_several_layouts_on_one_host(spark):
    story = "<div class=top>Daily News</div><div class=text><p>Story {0} begins</p><p>and {0} ends</p></div><div class=low>© News</div>"
    gallery = "<div class=top>Daily News</div><ul><li>Picture {0}</li></ul><div class=low>© News</div>"
    pages = [(gallery if i % 3 else story).format(i) for i in range(9)]
    assert texts(spark, *pages) == [f"Picture {i}" if i % 3 else f"Story {i} begins\n\nand {i} ends" for i in range(9)]


def test_a_large_host_is_aligned_in_groups(spark, monkeypatch):
    monkeypatch.setattr(wrappers, "PAGES_TOGETHER", 20)
    pages = [f"<div>Top</div><p>Text {i}</p><p>Subscribe now</p><p>Rest {i}</p>" for i in range(200)]
    assert texts(spark, *pages) == [f"Text {i}\n\nRest {i}" for i in range(200)]
