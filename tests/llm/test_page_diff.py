"""Tests for main text extraction. All pages defined here are synthetic."""

import html
import re
from collections import Counter
from functools import cache

import pytest
from hypothesis import given, settings, strategies

from filmstrata.llm import page_diff, queries
from filmstrata.llm.html_lines import extract_text_lines
from tests.llm.support import read_sample_rows, with_conflicting_columns
from tests.support import bag, create_df, sample_dir, collect_tuples


def pages(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id bigint, url string, html string", rows)
    )


def make_page_without_markup_hints(section, main_text):
    """Build a page whose markup does not distinguish boilerplate from the main text."""
    return f"<div><a>Home</a></div><div>{section}</div><div><p>{main_text}</div><p>We bake cookies"


def test_detects_boilerplate_by_diffing_pages_across_blocks(spark):
    cases = [
        (
            (
                n,
                f"https://a.example/{n % 2}/{n}",
                make_page_without_markup_hints(n % 2, f"Story {n}"),
            ),
            f"Story {n}",
        )
        for n in range(20)
    ]
    semantic_html = """<header>Site</header><article><header><h1>{0}</h1></header><p>Quoted by all</p>
        <div>Print this</div><ol class="comment-list"><li>First, {0}!</ol></article><p>Also: {0}"""
    for n in (30, 31):
        cases.append(
            (
                (n, f"http://B.example:80/{n}", semantic_html.format(n)),
                f"{n}\nQuoted by all",
            )
        )
    long_text = "\n".join(map(str, range(20_000)))
    cases += [
        cases[0],
        ((40, "https://a.example/0/0?copy", cases[0][0][2]), "Story 0"),
        (
            (
                41,
                "http://alone.example",
                "<nav>Menu</nav><p>Only<div id='ad'>Buy</div>",
            ),
            "Only",
        ),
        ((None, None, "<p>" + long_text.replace("\n", "<p>")), long_text),
        ((42, "http://c.example/", None), ""),
        (
            (
                43,
                None,
                "<form><main><p>Teaser</p><article><p>Story</article></main></form>",
            ),
            "Story",
        ),
        (
            (44, None, "<div>Slogan</div><div id=content><p>Story<p><a>Next</a></div>"),
            "Story",
        ),
    ]
    result_df = page_diff.extract_main_text(
        pages(spark, [row for row, _ in cases]), block_pages=3
    )
    assert bag(result_df.drop("n_shared_lines")) == Counter(
        (*row[:2], text) for row, text in cases
    )


def test_keeps_wrapped_articles_and_removes_nested_boilerplate(spark):
    wrapped_pages = [
        "<form><nav>Menu</nav><article><p>Story<span class=ad>Buy</span></article></form>",
        "<div class='page sidebar-left'><article>Story</article><p class=sidebar>More</div>",
        "<article class='post comments-open'>Story<form>Reply</form></article>",
        "<article><article>Story</article></article>",
    ]
    boilerplate = [
        "<p hidden>Unseen</p><div style='color: red; display: none'>Unseen</div>",
        "<svg><text>Icon</text></svg><video>Cannot be played</video>",
        "<section><article><p>Nice post!</article></section>",
        "<div class=readerComments>First</div><div id=cookieBanner>Agree</div>",
    ]
    content_pages = wrapped_pages + [
        f"<article>Story{snippet}</article>" for snippet in boilerplate
    ]
    content_pages += [
        "<article><p title='a hidden gem' data-hidden=1>Sto<svg/>ry</article>"
    ]
    no_content_pages = [
        "<aside><article>Teaser</article></aside>",
        "<article class=comment>First</article>",
    ]
    rows = [(n, None, page) for n, page in enumerate(content_pages + no_content_pages)]
    actual = (
        page_diff.extract_main_text(pages(spark, rows)).orderBy("page_id").collect()
    )
    assert [row.text for row in actual] == ["Story"] * len(content_pages) + [""] * len(
        no_content_pages
    )


def test_empty_input_returns_no_rows(spark):
    assert page_diff.extract_main_text(pages(spark, [])).count() == 0


def test_query_extracts_article_text_from_sample_pages(spark):
    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    expected = {
        i: extract_article(page)
        for i, page in read_sample_rows("pages", "page_id", "html")
    }
    result_df = queries.main_text(spark, sample_dir("sf0.01")).select(
        "page_id", "text", "n_chars"
    )
    assert sorted(collect_tuples(result_df)) == sorted(
        (i, text, len(text)) for i, text in expected.items()
    )


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        ("<title>t</title><SCRIPT>'</p>'</script><!-- <p>x -->a<style>p{}", ["a"]),
        ("<p> a\n <b>b</b>c&amp;lt;&#233;&nbsp;<p>1 < 2", ["a bc&lt;é", "1 < 2"]),
        (
            "<a title='x > y' href=/>link</a></div><li>one<li>two<a href=",
            ["link", "one", "two"],
        ),
        ("<p>text <span class=ad>buy</span>more", ["text more"]),
        ("<b>" * 50_000 + "deep" + "</i>" * 50_000, ["deep"]),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"]),
    ],
    ids=["hidden", "references", "broken", "inline advert", "deep", "overlong numbers"],
)
def test_extracts_text_lines(page, lines):
    assert extract_text_lines(page)[0] == lines


@settings(max_examples=200)
@given(*[strategies.lists(strategies.integers(0, 4), max_size=14)] * 2)
def test_alignment_is_longest_common_subsequence(a, b):
    @cache
    def lcs_length(i, j):
        if i == len(a) or j == len(b):
            return 0
        return max(
            lcs_length(i + 1, j),
            lcs_length(i, j + 1),
            (a[i] == b[j]) + lcs_length(i + 1, j + 1),
        )

    indices = page_diff.common_subsequence(a, b)
    b_iter = iter(b)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(0, 0)
    assert all(a[index] in b_iter for index in indices)
