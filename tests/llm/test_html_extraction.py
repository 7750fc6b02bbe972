"""Tests for HTML main-text extraction. All pages are synthetic."""

import html
import re

import pytest

from quotemill.functions.sql import create_small_dataframe
from quotemill.llm import queries
from quotemill.llm.html_extraction import (
    BAD,
    GOOD,
    NEAR_GOOD,
    SHORT,
    BlockRules,
    extract_main_text,
    classify_by_neighbours,
)
from quotemill.llm.html_tokens import END, START, TEXT, tokenize_html
from tests.llm import corpus
from tests.llm.corpus import generate_prose

ONE, TWO, OTHER = (generate_prose(seed, 60) for seed in range(3))
MENU_HTML = "<ul>" + "<li><a href=/x>Section</a>" * 4 + "</ul>"
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}<p>Short one<h2>Part</h2><p>{TWO}<p>The end."
EXPECTED = ["Title", ONE, "Short one", "Part", TWO, "The end."]


def blocks(page):
    return BlockRules().main_text(page).split("\n\n")


@pytest.mark.parametrize(
    "page",
    [
        f"<title>Site</title><header><h1>Site</h1>{MENU_HTML}</header><article>{ARTICLE_HTML}</article><footer>{OTHER}</footer>",
        f"<div id=cookieNotice>{OTHER}</div><main>{ARTICLE_HTML}<aside>{OTHER}</aside><form>{OTHER}</form></main>",
        f"<article>{ARTICLE_HTML}<section class=comments><p>{OTHER}</section><article>{OTHER}</article></article>",
        f"<main><article>{ARTICLE_HTML}<h3>See also</h3>{MENU_HTML}</article><article><h2>Next</h2>{OTHER}</article></main>",
        f"<div>Site</div>{MENU_HTML}<div>{ARTICLE_HTML}</div><div>Follow us</div>{MENU_HTML}<div>© Site. All rights reserved.</div>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td class='ad-slot'>{OTHER}</table>",
        f"<body class=sidebar><form><div class='page has-sidebar'>{MENU_HTML}{ARTICLE_HTML}</div></form>",
        f"<p>{OTHER}</p><article class='post tag-social'>{ARTICLE_HTML}<div hidden>{OTHER}</div></article>",
        f"<div class=x1>{OTHER}</div><div class=x2><div>{ARTICLE_HTML}</div><div><div>Ann</div>{OTHER}</div></div>",
        f"<main><div>{ARTICLE_HTML}</div><div><h3>Replies</h3><p>{OTHER}</div></main>",
        f"<div><p class=cookiebar><b>{OTHER}{ARTICLE_HTML}</div>",
        f"<script>let a = '<article>{OTHER}'</script><!-- <p>{OTHER} --><![if x]><![odd]>{ARTICLE_HTML}<style>p {{}}</style>",
    ],
)
def test_extracts_article_from_surrounding_boilerplate(page):
    assert blocks(page) == EXPECTED


def test_preserves_all_content_in_article_element():
    page = """<article><header><h1><a href=/>A &amp; B</a></h1></header><p>un<b>bro</b>ken\n\t caf&#233;<br>line<br>
        <br>next <a href=/>linked</a> text<ul><li>12<li>x &lt; y</ul>
        <pre>$$$   ###</pre>a<script>x</script>b</article>"""
    assert blocks(page) == [
        "A & B",
        "unbroken café line",
        "next linked text",
        "12",
        "x < y",
        "$$$ ###",
        "ab",
    ]


def test_drops_long_blocks_without_stop_words():
    assert blocks(
        f"{MENU_HTML}<p>{'cheap flights hotels deals ' * 20}</p>{MENU_HTML}<p>{ONE}</p>"
    ) == [ONE]


@pytest.mark.parametrize(
    ("labels", "kept"),
    [
        ("gssg", "1111"),
        ("bsnb", "0000"),
        ("gsnsb", "11100"),
        ("bsnsg", "00111"),
        ("sgs", "010"),
        ("gsb", "100"),
    ],
)
def test_classifies_ambiguous_blocks_by_nearest_classified_neighbours(labels, kept):
    classes = {"g": GOOD, "n": NEAR_GOOD, "s": SHORT, "b": BAD}
    assert classify_by_neighbours([classes[letter] for letter in labels], BAD) == [
        flag == "1" for flag in kept
    ]


def test_tokenizer_handles_quotes_comments_and_scripts():
    page = """<A Href=/ title='a > b' hidden>1 < 2<!-- > --><!--><br/><SCRIPT>a<b; "</p>"</Script >&amp;<p id="open>x"""
    assert list(tokenize_html(page)) == [
        (START, "a", {"href": "/", "title": "a > b", "hidden": ""}),
        (TEXT, "1 < 2", {}),
        *((kind, tag, {}) for tag in ("br", "script") for kind in (START, END)),
        (TEXT, "&", {}),
        (START, "p", {"id": '"open'}),
        (TEXT, "x", {}),
    ]


@pytest.mark.parametrize(
    "piece", ["<a ", "<a b='", '<a b="c" ', "</", "<!--", "<![", "<?", "<script>"]
)
def test_large_unterminated_markup_does_not_hang(piece):
    assert blocks(f"<article>{ARTICLE_HTML}{piece * 500_000}") == EXPECTED


def test_decodes_character_references_of_any_length():
    assert blocks(
        f"<article><p>&#{'0' * 5000}65; &#{'9' * 5000}; &#x42;</article>"
    ) == ["A \ufffd B"]


def test_extraction_handles_edge_case_pages(spark):
    pages = [
        None,
        "",
        "<",
        "<div><a href=",
        MENU_HTML,
        "<div>" * 20_000 + ONE,
        "<article>" + f"<p>{ONE}" * 3000,
    ] * 2
    pages_df = corpus.with_conflicting_columns(
        create_small_dataframe(
            spark, [(page, "old") for page in pages], "html string, text string"
        )
    )
    assert [row.text for row in extract_main_text(pages_df).collect()] == (
        [""] * 5 + [ONE, "\n\n".join([ONE] * 3000)]
    ) * 2


def test_query_extracts_articles_from_sample_data(spark, sample_dir):
    actual = corpus.collect_by_id(
        queries.page_texts(spark, sample_dir), "url", "text", "n_chars"
    )
    for page in corpus.stored(sample_dir, "pages"):
        article = "".join(re.findall("(?s)<article>(.*)</article>", page["html"] or ""))
        fragments = (
            " ".join(html.unescape(fragment).split())
            for fragment in re.split("<[^>]*>", article)
        )
        expected_text = "\n\n".join(filter(None, fragments))
        assert actual[page["page_id"]] == (
            page["url"],
            expected_text,
            len(expected_text),
        )
