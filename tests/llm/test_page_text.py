"""Main text of web pages: given pages against a plain cut, and made-up sites of other layouts."""

import random
import re
from html import unescape

from tests.conftest import table_folder
from tripmart.llm.page_text import extract_main_text, main_text_of_pages

DRAW = random.Random(3)
WORDS = "river stone lamp winter garden quiet market seven letter open".split()


def _prose(words: int) -> str:
    return " ".join(DRAW.choices(WORDS, k=words)) + "."


def test_given_pages_keep_exactly_their_article(spark):
    folder = table_folder("sf0.01")
    html = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    for row in main_text_of_pages(spark, folder).collect():
        article = re.search("<article>(.*)</article>", html[row.page_id], re.S)[1]
        blocks = [" ".join(unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?(?:p|h1)>", article)]
        assert row.text == "\n".join(b for b in blocks if b)
        assert row.n_chars == len(row.text)


# All sites below are made up for the test.
def _without_names(i: int, body: list[str]) -> str:
    """A site whose elements do not say what they hold."""
    menu = "".join(f"<div class=x7><a href=/{w}>{w}</a></div>" for w in WORDS)
    replies = "".join(f"<div class=q1><div class=q2>{_prose(2)}</div><div class=q3>{_prose(5)}</div></div>" for _ in range(i % 4))
    paragraphs = "".join(f"<p>{text}" for text in body)
    return (f"<body><div class=x1>{menu}</div><div class=x2>{paragraphs}</div><div class=x3>{replies}</div>"
            f"<div class=x4>We store data on your device.</div></body>")


def _named(i: int, body: list[str]) -> str:
    """A site with comments, forms, notices and a broken end, all named by class."""
    paragraphs = "".join(f"<p>{text}</p>" for text in body)
    comments = "".join(f"<article class=comment><p>{_prose(60)}</p></article>" for _ in range(i % 3))
    return (f"<html><body class='has-sidebar'><div id=cookie-notice>Fine?</div><header>Site</header><form><input>Find</form>"
            f"<article>{paragraphs}<aside>More</aside><script>if (a<b) x('<p>no</p>')</script></article>"
            f"<div class='comments'>{comments}</div><div class=sidebar>{_prose(9)}</div><footer>{i}")


def test_sites_of_other_layouts(spark):
    rows, expected = [], {}
    for i in range(60):
        body = [_prose(DRAW.randint(30, 60)) for _ in range(4)]
        for site, build in (("plain.example", _without_names), ("named.example", _named)):
            rows.append((f"{site}/{i}", f"https://{site}/{i}", build(i, body), "clash"))
            expected[f"{site}/{i}"] = "\n".join(body)
    pages = spark.createDataFrame(rows, "page_id string, url string, html string, host string")
    assert {r.page_id: r.text for r in extract_main_text(pages).collect()} == expected


def test_odd_pages(spark):
    cases = [
        (None, ""), ("", ""), ("   \n", ""), ("no markup &amp; none", "no markup & none"), ("<p>a&nbsp;&#233;<br>b</p>tail", "a é b\ntail"),
        ("<p title='a > b'>x</p><p title=\"open>y</p>", "x\ny"), ("<!-- never ends <p>z</p>", ""), ("</div></p>only ends", "only ends"),
        ("<nav>never closed<article><p>text</p></article>", "text"), ("&lt;p&gt; stays &amp;amp;", "<p> stays &amp;"),
        ("<div>" * 3000 + "deep" + "</div>" * 3000, "deep"), ("<p>" + "long " * 100_000 + "</p>", ("long " * 100_000).strip()), ("a < b <", "a < b <"),
    ]
    for same_host in (False, True):
        rows = [(i, None if same_host else f"http://h{i}.example/", html) for i, (html, _) in enumerate(cases)]
        pages = spark.createDataFrame(rows + rows[3:5], "page_id long, url string, html string")
        found = extract_main_text(pages).collect()
        assert len(found) == len(rows) + 2
        if not same_host:
            assert {r.page_id: r.text for r in found} == {i: text for i, (_, text) in enumerate(cases)}
    assert extract_main_text(pages.limit(0)).collect() == []
