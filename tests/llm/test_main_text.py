"""The HTML pages and reader comments in these tests are synthetic."""

import html
import re

import pytest

from cellgauge.llm import queries
from cellgauge.llm.main_text import extract_main_text, extract_article_text
from tests.llm.support import make_corpus, load_dataset, sort_nulls_first
from tests.support import get_data_dir, collect_tuples

FIRST = ("The river rose all night. " * 9).strip()
SECOND = ("By noon the bridge was shut. " * 7).strip()
ARTICLE = f"Flood\n{FIRST}\nOh.\n{SECOND}\nEnd."
BODY = f"<p>{FIRST}</p><p>Oh.</p><p>{SECOND}</p><p>End.</p>"
MENU = "<ul>" + "<li><a href='/s'>Section</a>" * 6 + "</ul>"
COOKIE_NOTICE = "This site remembers your choices, and by reading on you agree that it may go on doing so for ever."
READER_COMMENT = "I was there, and it was quite different from what this says. " * 4

LAYOUTS = {
    "semantic": f"""<header><h1>Daily</h1><nav>{MENU}</nav></header><main><article><header><h1>Flood</h1></header>
        {BODY}<footer>Filed under news</footer><article><p>{READER_COMMENT * 9}</article></article>
        <aside>{COOKIE_NOTICE}</aside><form><p>{COOKIE_NOTICE}<input></form></main><footer>{COOKIE_NOTICE}</footer>""",
    "labelled": f"""<div id=cookieBar>{COOKIE_NOTICE}</div><div class="page with-sidebar"><div class=post><h1>Flood</h1>
        <p>{FIRST}<div class="ad-slot">{COOKIE_NOTICE}</div><p>Oh.<p>{SECOND}<p>End.<p class=share>Tell a friend</div>
        <div class=sidebar>{COOKIE_NOTICE}</div></div><div id=comments><p>{READER_COMMENT}</div>""",
    "unlabelled": f"""<div class=a>{MENU}</div><div class=b>{COOKIE_NOTICE}</div><div class=c><h1>Flood</h1>{BODY}</div>
        <div class=d>{f"<div class=e><b>Reader</b><p>{READER_COMMENT}</p></div>" * 8}</div><div class=f>{COOKIE_NOTICE}</div>""",
    "table": f"""<form><table><tr><td>{MENU}{COOKIE_NOTICE}<td><h1>Flood</h1>{FIRST}<br><br>Oh.<br>{SECOND}<br>End.
        <tr><td><a href=a>Home</a> | <a href=b>Help</a> | <a href=c>Jobs</a><br>{COOKIE_NOTICE}</table></form>""",
    "headline apart": f"<div>{COOKIE_NOTICE}</div><div><div class=t><h1>Flood</h1></div><div class=u>{BODY}</div></div>",
    "wrapped paragraphs": f"<div>{COOKIE_NOTICE}</div><div>{''.join(f'<div>{p}</div>' for p in ARTICLE.splitlines())}</div>",
    "interrupted": f"""<div class=t><h1>Flood</h1><p>{FIRST}<p>Oh.</div><div><div>Buy boats</div></div>
        <div class=t><p>{SECOND}<p>End.</div><div><a href=x>{COOKIE_NOTICE}</a></div>""",
    "site name as the headline": f"""<header><h1>Daily</h1></header><div class="page-with-sidebar hasComments">
        <div class="post tag-social category-ads"><h2>Flood</h2>{BODY}</div>
        <div class="sidebar has-border">{COOKIE_NOTICE * 9}</div></div>""",
    "unlabelled beside an article": f"<p>{COOKIE_NOTICE * 20}<article><h1>Flood</h1>{BODY}</article><div>{READER_COMMENT * 20}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<!DOCTYPE html><html><head><title>Daily</title><style>p{}</style><script>x='</p><div>'</script></head>"
    assert (
        extract_article_text(
            f"{head}<body class='nav-open'>{LAYOUTS[layout]}</body></html>"
        )
        == ARTICLE
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a &amp;lt; <b>b</b>c\n\t&#233;&#x1F600;&nbsp;d </p>",
            "a &lt; bc é\U0001f600 d",
        ),
        (
            "<p>1 < 2 <!-- <p>no --> <img alt='>'>ok<span hidden>no</span><![bad[x]]>",
            "1 < 2 ok",
        ),
        (
            "</div></b><p><b>one<br><p>two</i></b><p>see <a href=x>the map</a> here<p",
            "one\ntwo\nsee the map here",
        ),
        ("<p>one<p><a href=x>a lone link</a><p>two", "one\na lone link\ntwo"),
        ("<pre><span class=comment># why</span></pre>", "# why"),
        (f"<nav>{MENU}</nav><div class=ad>Buy</div><footer>{COOKIE_NOTICE}", ""),
        ("<script>never closed <p>text", ""),
        ("no markup", "no markup"),
    ],
)
def test_decodes_entities_and_handles_malformed_html(page, text):
    assert extract_article_text(page) == text


def test_handles_edge_case_rows(spark):
    n = 30_000
    cases = [
        (1, None, ""),
        (2, "", ""),
        (None, "<p>é", "é"),
        (3, "<p>x", "x"),
        (3, "<p>x", "x"),
    ]
    cases += [
        (4, "<div><b>" * n + "deep" + "</i>" * n, "deep"),
        (5, "<p>a line" * n, "\n".join(["a line"] * n)),
    ]
    pages = make_corpus(
        spark, [(page_id, "replaced", page) for page_id, page, _ in cases], "html"
    )
    expected = sort_nulls_first(
        (page_id, text, len(text)) for page_id, _, text in cases
    )
    assert (
        collect_tuples(extract_main_text(pages), "doc_id", "text", "n_chars")
        == expected
    )
    assert extract_main_text(make_corpus(spark, [], "html")).collect() == []


def test_query_returns_full_article_text(spark):
    expected = []
    for page in load_dataset("pages", "sf0.1").to_pylist():
        blocks = re.split(
            r"<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
        assert extract_article_text(page["html"].replace("article>", "div>")) == text
    assert collect_tuples(
        queries.page_articles(spark, get_data_dir("sf0.1"))
    ) == sort_nulls_first(expected)
