import html
import math
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.extraction import composite_density, extract_main_text, main_text
from tallyloom.llm.page_tree import parse_page
from tallyloom.llm.queries import page_main_texts
from tests.llm.corpus import prose
from tests.support.spark import collect_by_key, get_physical_plan, values

# All pages here are synthetic, and some have deliberately malformed markup.
BLOCKS = [
    "The headline",
    prose(80, 1),
    "Short.",
    prose(50, 2),
    prose(60, 3),
    prose(40, 4),
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
FIRST, SECOND = (
    "".join(f"<p>{text}</p>" for text in part) for part in (BLOCKS[1:4], BLOCKS[4:])
)
LINKS = "".join(f'<li><a href="/{n}">{prose(3, n)}</a>' for n in range(8))
BOILERPLATE_TEXT = prose(25, 5)
COMMENTS_HTML = "".join(
    f'<div><a href="/u{n}">reader {n}</a><p>{prose(20, 10 + n)}</p></div>'
    for n in range(4)
)
LONG_PARAGRAPHS_HTML = "".join(f"<p>{prose(150, 20 + n)}</p>" for n in range(6))
HTML_FRAGMENTS = "<p> </p> <li> <td> <a\thref=x> </a> <nav> <h1> <![x[ <!-- < &# <br> <svg> a b".split()

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article>
        <header>{TITLE}</header>{FIRST}<aside>{BOILERPLATE_TEXT}</aside>{SECOND}<footer>Tags</footer></article></main>
        <footer>{BOILERPLATE_TEXT}</footer>""",
    "class names": f"""<div id="cookieBar">{BOILERPLATE_TEXT}</div><div class="page has-sidebar"><div class="post">{TITLE}{FIRST}
        <div class="ad-slot">{BOILERPLATE_TEXT}</div>{SECOND}</div><div class="sidebar">{LONG_PARAGRAPHS_HTML[:600]}</div></div>""",
    "no names": f"""<div><ul>{LINKS}</ul></div><div><p>{BOILERPLATE_TEXT}</p></div><div><div>{TITLE}{FIRST}{SECOND}</div>
        <div>{COMMENTS_HTML}</div></div><div>{BOILERPLATE_TEXT}<a href="/">Home</a></div>""",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{TITLE}{FIRST}{SECOND}<tr><td>{BOILERPLATE_TEXT}</table>",
    "headline beside the body": f"<ul>{LINKS}</ul><div>{TITLE}<div>{FIRST}{SECOND}</div></div><div>{BOILERPLATE_TEXT}</div>",
    "two parts": f"""<div>{TITLE}<div class="t">{FIRST}</div><div><ul>{LINKS}</ul></div>
        <div class="t">{SECOND}</div></div>""",
    "links inside": f"<div>{TITLE}{FIRST}<ul>{LINKS}</ul>{SECOND}</div>",
    "longer comments": f'<div>{TITLE}{FIRST}{SECOND}</div><section id="comments">{LONG_PARAGRAPHS_HTML}</section>',
    "headed comments": f"<div>{TITLE}{FIRST}{SECOND}</div><div><h3>6 Comments</h3>{LONG_PARAGRAPHS_HTML}</div>",
    "unnamed sections": f"<ul>{LINKS}</ul><div>{TITLE}<div>{FIRST}</div><div>{SECOND}</div></div><div>{BOILERPLATE_TEXT}</div>",
    "all in a form": f"<form><div>{TITLE}{FIRST}{SECOND}<button>Send</button></div></form><form>{BOILERPLATE_TEXT}</form>",
    "line breaks": f"<ul>{LINKS}</ul><div>{TITLE}{'<br> <br/>'.join(BLOCKS[1:])}</div>",
    "no end tags": f"<title>Tab</title><DIV><h1>{BLOCKS[0]}{''.join(f'<P><b>{text}' for text in BLOCKS[1:])}",
    "unseen": f"""<div>{TITLE}<script>write("<p>no</p>")</script>{FIRST}<style>p {{}}</style><!-- <p>no</p> -->
        <p hidden>no</p><div style="display: none">{LONG_PARAGRAPHS_HTML}</div>{SECOND}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]).split("\n\n") == BLOCKS


def test_decodes_html_entities_once_and_collapses_whitespace():
    page = (
        "<p> caf&eacute; &amp;lt;\n\t&#x41;<i>b</i>c<br>d <a href=x>link</a>&nbsp;&#"
        + "9" * 5000
        + "; </p>"
    )
    assert main_text(page) == "café &lt; Abc d link �"


def test_composite_density_matches_hand_computed_value():
    body, block, *_ = parse_page(
        '<div><p>0123456789</p><p>012345<a href="/">6789</a></p></div><p>01234</p>'
    )
    assert (block.chars, block.link_chars, block.tags, block.links) == (20, 4, 3, 1)
    log_base = math.log(20 / 16 * 4 + 4 / 25 * 20 + math.e)
    assert composite_density(block, body) == pytest.approx(
        20 / 3 * math.log(20 / 4 * 3 / 1) / math.log(log_base)
    )


def test_long_and_deeply_nested_pages_are_not_truncated():
    blocks = [prose(20, seed) for seed in range(10_000)]
    assert main_text("<p>".join(["<article>", *blocks])).split("\n\n") == blocks
    assert main_text("<div>" * 20_000 + "deep" + "</span>" * 20_000) == "deep"


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(parts):
    text = main_text(" ".join(parts))
    assert text == text.strip()


def test_extraction_preserves_edge_case_rows_and_overwrites_text_column(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}</nav>"),
        (None, "<p>a"),
        (None, "<p>a"),
    ]
    pages_df = spark.createDataFrame(
        [(*row, 7) for row in rows], "page_id long, html string, text int"
    )
    extracted_df = extract_main_text(pages_df)
    assert values(extracted_df, "page_id", "text") == [
        (1, ""),
        (2, ""),
        (3, ""),
        (None, "a"),
        (None, "a"),
    ]
    assert "Exchange" not in get_physical_plan(extracted_df)
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_extracts_articles_from_sample_pages(spark, sample_export):
    def extract_article(page):
        blocks = re.search("<article>(.*)</article>", page, re.DOTALL)[1].split("<p>")
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = pq.read_table(f"{sample_export}/pages.parquet").to_pylist()
    expected = {
        page["page_id"]: (text := extract_article(page["html"]), len(text))
        for page in pages
    }
    assert (
        collect_by_key(
            page_main_texts(spark, sample_export), "page_id", "text", "n_chars"
        )
        == expected
    )
