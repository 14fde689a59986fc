"""Tests for main-text extraction from HTML. All pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from region_risk.llm.html_extraction import extract_main_text
from region_risk.llm.queries import page_articles
from tests.building import make_table
from tests.comparing import assert_rows_equal
from tests.llm.made_up import make_text

A, B, C, CHATTER = (
    f"{make_text(20, seed)}, {make_text(25, seed + 9)}." for seed in range(4)
)
STORY, TOLD = f"<p>{A}</p><p>{B}</p>", f"{A}\n{B}"
LINKS_HTML = "".join(
    f'<li><a href="/{n}">{make_text(12, n)}, more</a>' for n in range(12)
)
MANY_PARAGRAPHS = [f"Paragraph {n}, of many." for n in range(20_000)]

# Case name -> (input HTML, expected article text).
CASES = {
    "null": (None, ""),
    "empty": ("", ""),
    "bare text": ("just  text", "just text"),
    "only furniture": (
        f"<nav>{LINKS_HTML}</nav><div class=ad>{A}</div><footer>{B}</footer>",
        "",
    ),
    "only links": (f"<div><ul>{LINKS_HTML}</ul></div>", ""),
    "no hint but links and length": (
        f"<div><ul>{LINKS_HTML}</ul></div><div>{STORY}</div><div>All rights reserved</div>",
        TOLD,
    ),
    "a layout table": (
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{STORY}<tr><td>Imprint</table>",
        TOLD,
    ),
    "comments longer than the article": (
        f"<div><p>{A}</div><section id='readerComments'>{f'<article><p>{CHATTER}</article>' * 9}",
        A,
    ),
    "comments known only by their title": (
        f"<div><p>{A}</div><div><h3>Comments (9)</h3>{f'<div><p>{CHATTER}</div>' * 9}</div>",
        A,
    ),
    "comments known only by their boxes": (
        f"<div><h1>Title</h1>{STORY}</div><div>{f'<div><b>Jo</b><p>{CHATTER}</div>' * 6}</div>",
        f"Title\n{TOLD}",
    ),
    "meaningless class names": (
        f"<div class=x1><p>We use cookies, and more, as our policy says.</p></div>"
        f"<div class=q7>{STORY}</div><div class=z3><p>{C}</div>",
        TOLD,
    ),
    "an inline tag that ends inside a later block": (
        f"<b><p>{A}</b> {B}</p>",
        f"{A} {B}",
    ),
    "an inline tag that ends inside furniture": (
        f"<article>{STORY}<span><div class=ad>Buy</span> {C}</div></article>",
        TOLD,
    ),
    "stray end tags that break the text": (
        f"<div>{A}</p>{B}</br>{C}</div>",
        f"{A}\n{B} {C}",
    ),
    "anchors that repeat a heading": (
        f"<article><h2 id=related-work>Related work</h2><p>{A}</p><section id=social-impact>"
        f"<h2><span id=Social_impact>Social impact</span></h2><p>{B}</section>"
        f"<section id=related-posts><h2>Related posts</h2><p>{C}</section></article>",
        f"Related work\n{A}\nSocial impact\n{B}",
    ),
    "the header row of a table": (
        f"<article><p>{A}<table><tr class=header><th>Year<tr><td>1999</table></article>",
        f"{A}\nYear\n1999",
    ),
    "paragraphs as plain boxes": (
        f"<div><div>{A}</div><div>Short.</div></div>",
        f"{A}\nShort.",
    ),
    "a fallback inside a paragraph": (
        f"<p>{A}<noscript><b><div>{C}</div></b></noscript>",
        A,
    ),
    "furniture inside the article": (
        f"<article><p>{A}<aside>{C}</aside><div class='ad-slot'>{C}</div><form>Name</form>"
        f"<p hidden>{C}<p style='display: none'>{C}<p>{B}<span class=share>Share</span>"
        f"<ul>{LINKS_HTML}</ul><footer>{C}</footer></article>",
        TOLD,
    ),
    "the article's own header": (
        f"<header><h1>Site</h1></header><article><header><h1>The <i>title</i></h1><p>By me</p>"
        f"</header>{STORY}</article>",
        f"The title\n{TOLD}",
    ),
    "an article split by an advert": (
        f"<h1>Title</h1><div>{STORY}</div><div class=advert>{CHATTER}</div><div><p>{C}</div>",
        f"Title\n{TOLD}\n{C}",
    ),
    "sections, lists and short lines": (
        f"<article><section><div>{STORY * 4}</div></section><section><h2>End</h2><ol><li>One<li>Two"
        "</ol><blockquote>No</blockquote><p>See <a href=x>this</a></section></article>",
        "\n".join([TOLD] * 4 + ["End", "One", "Two", "No", "See this"]),
    ),
    "a page wrapped in a form": (
        f"<body class=sidebar><form><div class='has-sidebar'><h1>Title</h1>{STORY}</div></form>",
        f"Title\n{TOLD}",
    ),
    "references, breaks and inline tags": (
        "<p> a&amp;b&#233;&#x20AC;&lt;p&gt;&amp;amp;\n\tun<b>bro</b>ken<br>line<br> <br>next </p>",
        "a&bé€<p>&amp; unbroken line\nnext",
    ),
    "code and comments": (
        f"<title>T</title><script>x='</p><p>{C}'</script><style>p{{}}</style><!--<p>{C}-->{STORY}",
        TOLD,
    ),
    "a highlighted listing": (
        f"{STORY}<pre>x = 1\n<span class=comment># one</span></pre>",
        f"{TOLD}\nx = 1 # one",
    ),
    "broken markup": (
        f"</div><![odd]><div><p><b>{A}<p>{B}</i></span><a href='cut",
        TOLD,
    ),
    "an endless reference": (f"<p>&#{'9' * 5000};", "\ufffd"),
    "a tie": (
        f"<main><p>{A}</p></main><div><article><p>{A[::-1]}</p></article></div>",
        A,
    ),
    "deep nesting": (f"{'<div>' * 20_000}{STORY}", TOLD),
    "a very long page": (
        "".join(f"<p>{line}" for line in MANY_PARAGRAPHS),
        "\n".join(MANY_PARAGRAPHS),
    ),
}


@pytest.fixture(scope="module")
def articles(spark):
    rows = [(name, page) for name, (page, _) in CASES.items()]
    pages = make_table(spark, "text string, html string", rows)
    return dict(pages.select("text", extract_main_text(col("html"))).collect())


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text(articles, name):
    assert articles[name] == CASES[name][1]


def test_extracts_article_element_text_from_sample_pages(spark, medium_tables):
    expected = []
    for page in pq.read_table(f"{medium_tables}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            re.sub("<.*?>", "", block) for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(page_articles(spark, medium_tables), expected)
