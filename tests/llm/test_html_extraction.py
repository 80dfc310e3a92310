"""Test that a known article is extracted exactly from a range of page layouts. All pages are synthetic."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotdraw.llm import queries
from slotdraw.llm.html_extraction import extract_main_text, main_text
from slotdraw.sources.tables import create_local_df
from tests.llm.corpus import generate_text, with_extra_columns
from tests.support import assert_same_rows


def make_sentence(seed, num_clauses=3):
    return (
        ", ".join(generate_text(seed * 50 + clause, 8) for clause in range(num_clauses))
        + "."
    )


A = make_sentence(1)
B = make_sentence(2)
C = make_sentence(3)
NOISE = make_sentence(4, 9)
LINKS = "<ul>" + f"<li><a href='/x?a=>'>{make_sentence(5, 2)}</a>" * 6 + "</ul>"
POST = f"<div class=q5><div><a href=/u>reader</a> 3 May</div><p>{NOISE}</p></div>"
ARTICLES = [
    f"<article><h1>Title</h1><p><b>{A}<br><p>Short.</p><p>{B}<p>{C}</article>",
    f"<main><h1>Title</h1><div class=k7><p>{A}</p><p>Short.</p><p>{B}</p><p>{C}</p></div></main>",
    f"<div id=k7><h1 id='the-menu'>Title</h1>{A}<br><br>Short.<br>{B}<blockquote>{C}</blockquote></div>",
    f"<div class=k7><h1>Title</h1><div>{A}</div><div>Short.</div><div>{B}</div><div>{C}</div></div>",
    f"<div class=k7><h1>Title</h1><p>{A}<ul><li>Short.<li>{B}</ul><div class=adSlot>{NOISE}</div>{LINKS}<p>{C}</div>",
    f"<div><h1>Title</h1><div class=p><p>{A}<p>Short.<p>{B}</div><aside>{NOISE}</aside><div class=p><p>{C}</div></div>",
    f"<article><header><h1>Title</h1><p>By line</header><section>{A}<h2>Short.</h2>{B}</section><p>{C}</article>",
    f"<div><h1>Title</h1><section><p>{A}</section><h2>Short.</h2><section><p>{B}<p>{C}</section></div>",
    f"<div><h1>Title</h1><b><div>{A}</b></div><p>Short.<template><p>{NOISE}</template><p>{B}<p>{C}</div>",
    f"<TABLE><TR><TD>{LINKS}<TD><H1>Title</H1><P>{A}<P>Short.<P>{B}<P>{C}</TABLE>",
]
PAGE_TEMPLATES = [
    "{}",
    f"<header><h1>Site</h1></header><nav>{LINKS}</nav>{{}}<aside><p>{NOISE}</aside><footer>{NOISE}</footer>",
    f"<div class='cookie-notice'><p>{NOISE}</div>{{}}<section id=comments>{f'<article><p>{NOISE}</article>' * 9}",
    f"<div class=q1>{LINKS}</div><div class=q2>A brief, unmarked notice.</div>{{}}<div class=q3>{LINKS}</div>",
    f"<body class=sidebar><form><div class='has-sidebar'>{{}}</div></form><form><p>{NOISE}<input></form>",
    f"<div class=layout-sidebar-left><div class=sidebar><p>{NOISE}</div>{{}}</div>",
    f"<div class=page-header><h1>Site</h1><p>Its motto</div>{{}}<div class=main-footer><p>{NOISE}</div>",
    f"<title>{NOISE}</title><script>a = '</p><p>{NOISE}'</script><!-- <p>{NOISE} -->{{}}<p hidden>{NOISE}<a href='",
    f"{{}}<div class=q4><h3>12 Comments</h3>{f'<p>{NOISE}</p>' * 12}</div>",
    f"{{}}<h2>Kommentare (3)</h2><ol>{f'<li>{NOISE}' * 3}</ol>",
    f"<div>{{}}<div class=q4><h3>{generate_text(6, 2)}</h3>{POST * 9}</div></div>",
    f"<div class=q6><p>{make_sentence(7, 5)}<p>{make_sentence(8, 5)}</div>{{}}",
    f"<div class=q7>{NOISE}</div>{{}}<div class=q8>{NOISE}</div>",
]


@pytest.mark.parametrize("surroundings", range(len(PAGE_TEMPLATES)))
@pytest.mark.parametrize("article", range(len(ARTICLES)))
def test_extracts_article_from_page_layout(article, surroundings):
    assert (
        main_text(PAGE_TEMPLATES[surroundings].format(ARTICLES[article]))
        == f"Title {A} Short. {B} {C}"
    )


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p>a&amp;b &lt;p&gt; &#233;&#xE9; &amp;amp;\n\t x&nbsp;y</p>",
            "a&b <p> éé &amp; x y",
        ),
        (
            "<p>un<i>bro</i>ken, 1 < 2, and a <a href=x>link</a><button>Share</button>.",
            "unbroken, 1 < 2, and a link.",
        ),
        (f"<p>a&#{'9' * 5000};b", "a\ufffdb"),
        ("\ufeffno markup", "no markup"),
        (f"<nav>{LINKS}</nav><div class=ad>{NOISE}</div><article></article>", ""),
        (LINKS, ""),
        (
            f"<nav>{LINKS}<article><h1>Inside</h1><p>an unclosed menu",
            "Inside an unclosed menu",
        ),
        ("<article>first</article><article>other</article>", "first"),
    ],
    ids=[
        "references",
        "inline",
        "overlong",
        "plain",
        "no article",
        "only links",
        "unclosed",
        "tie",
    ],
)
def test_markup_edge_cases(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize(
    "html",
    [
        f"<div><h1>Title</h1><p>{A}<h2>Comments</h2><p>{B}<h2>Loops</h2><p>{C}</div>",
        f"<div><h1>Title</h1><p>{A}<section><h2>Comments</h2><p>{B}</section><section><p>{C}</section></div>",
        f"<div><h1>Title</h1><p>{A}</p><div>{POST * 3}</div><p>{C}</div>",
        f"<div>{POST * 3}</div>",
        f"<div><div class=k1><h1>Title</h1></div><div class=k2><p>{A}<p>{B}<p>{C}</div></div>",
    ],
    ids=[
        "chapter on comments",
        "section on comments",
        "linked items",
        "only posts",
        "headline apart",
    ],
)
def test_preserves_content_resembling_boilerplate(html):
    assert main_text(html) == " ".join(re.sub("<[^>]*>", " ", html).split())


@pytest.mark.parametrize(
    "unit",
    ["<div>", "</div>", "<b><p>", "<a ", "<!--", "<script ", "<p a='", "<h1>", "<"],
)
def test_parses_pathological_markup_in_one_pass(unit):
    assert main_text(f"<article><p>{A}</p>" + unit * 30_000).startswith(A)


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            re.findall("<[^>]*>", "".join(ARTICLES + PAGE_TEMPLATES))
            + [" a, b\n", "<", "&"] * 40
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(parts):
    text = main_text("".join(parts))
    assert text == " ".join(text.split())


def test_edge_case_rows(spark):
    schema = "page_id bigint, html string"
    long_page = "<article>" + f"<p>{A}" * 9000
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>é😀"),
        (3, "<p>b"),
        (3, "<p>b"),
        (4, long_page),
    ]
    result = extract_main_text(
        with_extra_columns(create_local_df(spark, rows, schema), "text", "n_chars")
    )
    texts = ["", "", "é😀", "b", "b", " ".join([A] * 9000)]
    expected = [
        (page_id, text, len(text), "extra") for (page_id, _), text in zip(rows, texts)
    ]
    assert_same_rows(result.select("page_id", "text", "n_chars", "row"), expected)
    assert extract_main_text(create_local_df(spark, [], schema)).collect() == []


def test_extracts_article_elements_from_shared_pages(spark, shared):
    expected = []
    for page in shared.rows("pages"):
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        text = " ".join(unescape(re.sub("<[^>]*>?", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, shared.folder), expected)
