"""Tests for main text extraction. All pages and sites here are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from creditloom.functions.literals import literal_rows
from creditloom.llm.dom import strip_declared_boilerplate, parse
from creditloom.llm.main_text import extract_main_text, page_texts, site_style_trees
from creditloom.llm.style_tree import pruned_blocks
from tests.llm.corpora import generate_text
from tests.support import assert_same_rows, sample_dir, read_sample_rows


def make_pages_df(spark, rows):
    df = literal_rows(spark, rows, "page_id bigint, url string, html string").coalesce(
        3
    )
    return df.withColumns(
        {name: lit(0) for name in ("host", "noise", "text", "sightings")}
    )


def blocks(markup: str) -> list[str]:
    return pruned_blocks(strip_declared_boilerplate(parse(markup)), noise=())


def generate_paragraphs(seed: int) -> list[str]:
    return [
        " ".join(generate_text(10 * seed + n, 30).split()) for n in range(1 + seed % 4)
    ]


def make_unlabelled_page(seed: int, paragraphs: list[str]) -> str:
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    return (
        "<div><ul><li>Home<li>Contact us</ul></div><div><div><p>"
        + "<p>".join(paragraphs)
        + f"</div><div><div>We have written on all this since 1990.</div><div>{'xyz'[seed % 3]}"
        + f"{chr(97 + seed)}</div></div></div><div>Page {seed}. All rights reserved.</div>"
    )


@pytest.mark.parametrize(
    "markup, expected",
    [
        (
            "<P>a <b>bo</b>ld\n\t move<p>x &amp;lt; y&#33;<br>z",
            ["a bold move", "x &lt; y!", "z"],
        ),
        ('<script>s="</p>"</script><style>p{}</style><!-- <p>no -->1 < 2', ["1 < 2"]),
        (
            '<p title="a>b">text<img alt=\'>\'></p></div></span>tail<a href="',
            ["text", "tail"],
        ),
        ("<nav>m</nav><header>h</header><div class='top-ad'>a</div>t<footer>f", ["t"]),
        (
            "x<article><header><h1>T</h1></header>b<div id=comments>c</div></article>",
            ["T", "b"],
        ),
        (
            "<div class='has-sidebar'>t<aside><article>teaser</article></aside></div>",
            ["t"],
        ),
        ("<form><nav>m</nav><main>t<button>Like</button></main></form>", ["t"]),
        ("<p>a<span hidden>b<span>c</span>d</span>e<p style='display: none'>f", ["ae"]),
        ("<table><tr><td class=menu>m<td>a<tr><td>b</table>", ["a", "b"]),
        ("<nav>only a menu</nav>", []),
        pytest.param("<div>" * 5000 + "deep", ["deep"], id="deep"),
    ],
)
def test_extracts_visible_content_blocks(markup, expected):
    assert blocks(markup) == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from('< > / = " & p div nav script <p> </p> <td> <svg> <!--'.split())
    )
)
def test_arbitrary_markup_yields_non_empty_trimmed_blocks(fragments):
    assert all(
        block and block == block.strip() for block in blocks(" ".join(fragments))
    )
    assert all(blocks("".join(fragments)))


def test_learns_templates_per_host(spark, as_on_a_large_corpus):
    articles = [generate_paragraphs(n) for n in range(20)] + [
        generate_paragraphs(0)
    ] * 40
    rows = [
        (
            n,
            f"https://Site.test:80/{n}",
            make_unlabelled_page(n if n < 20 else 0, paragraphs),
        )
        for n, paragraphs in enumerate(articles)
    ]
    trees = site_style_trees(make_pages_df(spark, rows))
    unseen_page = make_unlabelled_page(21, generate_paragraphs(21))
    unseen_rows = [
        (60, "http://site.test/new", unseen_page),
        (61, "http://other.test/", unseen_page),
    ]
    texts = dict(
        extract_main_text(make_pages_df(spark, rows + unseen_rows), trees)
        .drop("url")
        .collect()
    )
    assert [texts[n] for n in range(61)] == [
        "\n".join(article) for article in [*articles, generate_paragraphs(21)]
    ]
    assert "Contact us" in texts[61]


def test_learns_templates_for_small_site_sections(spark, as_on_a_large_corpus):
    sections = ["news"] * 300 + ["recipes"] * 3 + ["letters"] * 2
    html_pages = [
        f"<div class={section}><div>All {section}</div><div><p>{'<p>'.join(generate_paragraphs(n))}</div></div>"
        for n, section in enumerate(sections)
    ]
    rows = [(n, f"//site.test/{n}", markup) for n, markup in enumerate(html_pages)]
    rows.append((305, "//other.test/", html_pages[300]))
    expected = [generate_paragraphs(n) for n in range(303)]
    expected += [["All letters", *generate_paragraphs(n)] for n in (303, 304)] + [
        ["All recipes", *generate_paragraphs(300)]
    ]
    texts = extract_main_text(make_pages_df(spark, rows)).drop("url")
    assert_same_rows(texts, list(enumerate(map("\n".join, expected))))


def test_repeated_text_is_counted_at_every_nesting_level(spark):
    rows = [
        (n, "//deep.test/", "abc"[n] * 12 + "<div>" * 63 + "same") for n in range(3)
    ]
    trees = site_style_trees(make_pages_df(spark, rows)).select(
        "label", "importance", "is_noise"
    )
    expected = [
        ("body", 0.9 * 12 / 16, False),
        ("#text", 1.0, False),
        ("#text", 0.0, True),
    ]
    assert_same_rows(trees, expected + [("div", 0.0, True)] * 63)


def test_preserves_text_of_edge_case_and_near_duplicate_pages(spark):
    long_text = " ".join(generate_text(1, 50_000).split())
    near_duplicates = [
        (n, "//copies.test/", f"<div>{generate_paragraphs(0)[0]}<p>{'abcde'[n]}</div>")
        for n in range(5)
    ]
    edge_cases = [
        (None, None, None),
        (7, "", ""),
        (8, None, "<p>a"),
        (8, None, "<p>a"),
        (9, "?", long_text),
    ]
    expected = [
        (n, url, f"{generate_paragraphs(0)[0]}\n{'abcde'[n]}")
        for n, url, _ in near_duplicates
    ]
    expected += [
        (None, None, ""),
        (7, "", ""),
        (8, None, "a"),
        (8, None, "a"),
        (9, "?", long_text),
    ]
    assert_same_rows(
        extract_main_text(make_pages_df(spark, near_duplicates + edge_cases)), expected
    )
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()


def test_extracts_article_text_from_sample_pages(spark):
    def build_expected_row(page):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        parts = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, parts))
        return page["page_id"], page["url"], text, len(text)

    expected = [
        build_expected_row(page) for page in read_sample_rows("sf0.01", "pages")
    ]
    assert_same_rows(page_texts(spark, sample_dir("sf0.01")), expected)
