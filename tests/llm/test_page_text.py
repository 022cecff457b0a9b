import time

import pytest

from streamfit.llm.page_text import best_path, main_texts, text_at

# Made-up pages. The second layout wraps its article in classes, the third has an article of several sections.
SIMPLE = ('<!DOCTYPE html><html><head><title>T &amp; x</title><style>p{{}}</style><script>var t="</p><article>";</script></head><body><nav><a href="/a">menu</a></nav>'
          '<div class="ad">Buy this long and loud thing now, many words here.</div><article><h1>{0}</h1><p><b>One&nbsp;two &lt;3<br><p>x<i>y</i>z\n  end.</p></article><footer>&copy; foot</footer></body></html>')
CLASSES = ('<body><header class="site"><h2>Site</h2></header><div id="wrap"><div class="post-12 entry"><p>{0} is the story, told in full length here.</p><ul><li>a</li><li>b</li></ul>'
           '<form><label>Mail</label></form></div><div class="sidebar">Popular posts of this week and more</div><section id="comments"><p>Great post! I liked it very very much indeed.</p></section></div></body>')
SECTIONS = '<main><h1>{0}</h1><section><p>First part.</p></section><aside>Note</aside><section><p>Second part.</p></section><div class="cookie-notice">We use cookies</div></main>'


@pytest.mark.parametrize("html,text", [
    (SIMPLE, "Head One two <3 xyz end."), (CLASSES, "Head is the story, told in full length here. a b"), (SECTIONS, "Head First part. Second part."),
    ("plain text {0}", "plain text Head"), ("<p>a < b & c</p><p>{0}", "a < b & c Head"), ("<body><nav><div>{0}</div></nav></body>", ""), ("<!-- never closed {0}", ""),
    ('<article><p class="advert">Buy now<p>{0} text</article>', "Head text"), ('<article><ul><li class="share">Send<li>{0}<ul><li class="ad">x</ul> end</ul></article>', "Head end"),
    ('<article><p class="search-and-rescue">{0} went out.</p><p class="related-posts">More</p></article>', "Head went out."), ("<p class=a <b>{0}</b> it", "Head it")])
def test_layouts(html, text):
    page = html.format("Head")
    assert (text_at(page, best_path(page)) or "") == text


def test_a_host_decides_where_articles_stand(spark):
    # On the last page the text beside the article is longer than the article.
    short = '<body><div class="story"><p>Tiny.</p></div><div class="box"><p>Something else that is a lot longer than the article.</p></div></body>'
    long = '<body><div class="story"><p>' + "An article of some length. " * 9 + '</p></div><div class="box"><p>Short.</p></div></body>'
    rows = [(i, f"http://A.example.com/{i}", long, 1) for i in range(5)] + [(9, "https://a.example.com/x?y", short, 1), (9, "https://a.example.com/x?y", short, 1), (10, None, None, 1), (None, "bad url", "", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, path int")
    got = [(r.page_id, r.text) for r in main_texts(pages).collect()]
    assert got.count((9, "Tiny.")) == 2 and got.count((10, "")) == 1 and got.count((None, "")) == 1 and len(got) == 9
    assert main_texts(pages.limit(0)).count() == 0


# Made-up layouts whose title and lead stand outside the body of the article.
@pytest.mark.parametrize("layout", [
    '<body><div class="post"><h1>{0}</h1><p>Lead {1}.</p><div class="text"><p>{2}</p></div></div></body>',
    '<body><main><div class="top"><h1>{0}</h1></div><div class="intro">Lead {1}.</div><div class="text"><p>{2}</p></div></main></body>',
    '<body><h1>{0}</h1><div class="intro">Lead {1}.</div><div class="text"><p>{2}</p></div></body>',
    '<body><main><h1>{0}</h1><p>Lead {1}.</p><article><p>{2}</p></article></main><div class="box">Made with care</div></body>'])
@pytest.mark.parametrize("n", [1, 4])
def test_title_and_lead_outside_the_body_are_kept(spark, layout, n):
    body = "A sentence of the article. " * 20
    rows = [(i, f"http://b.example.com/{i}", layout.format(f"Title {i}", i, body)) for i in range(n)]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    made = " Made with care" if "box" in layout and n == 1 else ""
    assert got == {i: f"Title {i} Lead {i}. {body.strip()}{made}" for i in range(n)}


@pytest.mark.parametrize("part", ["<a ", "<div>", "<div", '<p class="', "<header>", "<!", "</p", "<li>"])
def test_a_megabyte_of_odd_tags_takes_seconds(part):
    page, start = part * (1_000_000 // len(part)) + "<p>end</p>", time.process_time()
    text_at(page, best_path(page))
    assert time.process_time() - start < 60
