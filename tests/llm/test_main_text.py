"""Tests for main text extraction from web pages. The pages and hosts are synthetic."""

import html
import re

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import main_text, queries
from larder.llm.main_text import extract_main_text
from larder.llm.page_streams import PageStreams, parse_pages
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import generate_text, read_sample_rows

BOILERPLATE_NOTICE = (
    "All our stories are brought to you by the people of this fine town."
)


def generate_article(seed, n_words=40):
    return " ".join(generate_text(seed, n_words, 10**5).split())


def extract_texts(spark, pages, **settings):
    rows = [
        (i, *(page if isinstance(page, tuple) else (f"https://Site.example/{i}", page)))
        for i, page in enumerate(pages)
    ]
    pages_df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    name_collision_df = pages_df.selectExpr(
        "*", "1 AS host", "2 AS slice", "3 AS text", "4 AS n_slices"
    )
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(name_collision_df, **settings), "page_id", "text"
        )
    ]


def make_non_semantic_page(seed, page_number):
    return (
        f"<div>Home</div><div>World news</div><div>{BOILERPLATE_NOTICE} Page {page_number}</div><div>{generate_article(seed)}</div>"
        f"<div>Advertisement</div><div>{generate_article(-seed - 1000)} {BOILERPLATE_NOTICE}</div><div>{generate_article(5000 + page_number % 3, 9)}</div>"
    )


@pytest.mark.parametrize("settings", [{}, {"slice_bytes": 60_000}])
def test_detects_template_from_repetition_alone(spark, as_if_large, settings):
    seeds = [*range(100), *[7] * 30]
    pages = [
        make_non_semantic_page(seed, page_number)
        for page_number, seed in enumerate(seeds)
    ]
    assert extract_texts(spark, pages, **settings) == [
        f"{generate_article(seed)} {generate_article(-seed - 1000)}" for seed in seeds
    ]


def test_removes_rotating_ads_and_keeps_rare_quotation(spark):
    bodies = [
        generate_article(i, 80) + f" {generate_article(99, 12)}" * (i < 3)
        for i in range(60)
    ]
    pages = [
        f"<div class=a>{generate_article(500 + i // 2, 10)}</div><div class=b>{body}</div>"
        for i, body in enumerate(bodies)
    ]
    assert extract_texts(spark, pages) == bodies


@pytest.mark.parametrize("slice_bytes", [2**21, 120_000, 4000])
def test_page_frequency_is_computed_per_host_regardless_of_slice_size(
    spark, slice_bytes
):
    # 60 of 400 distinct pages is exactly the template threshold. The last ad is on 7 pages, the others on 8.
    at_threshold = generate_article(7000, 10)
    below_threshold = generate_article(7001, 10)
    ads = [generate_article(8000 + i // 8, 9) if i < 399 else "" for i in range(400)]
    notes = [
        (
            at_threshold
            if i < 60
            else below_threshold if i < 119 else generate_article(9000 + i, 10)
        )
        for i in range(400)
    ]
    pages = [
        f"<p class=a>{ads[i]}<p class=b>{generate_article(i)}<p class=b>{notes[i]}"
        for i in range(400)
    ]
    expected = [
        f"{generate_article(i)} {notes[i] * (i >= 60)}".strip() for i in range(400)
    ]
    actual = extract_texts(
        spark, pages + [pages[100]] * 200, min_tokens=11, slice_bytes=slice_bytes
    )
    assert actual == expected + [expected[100]] * 200


def test_removes_two_page_ads_and_keeps_reprinted_article_on_large_host(spark):
    # The last page reprints the first. Their ad is on four pages, so it is more frequent than their article.
    bodies = [generate_article(i % 149, 30) for i in range(150)]
    pages = [
        f"<p class=a>Buy item {i // 2 % 74} today<p class=b>{body}"
        for i, body in enumerate(bodies)
    ]
    assert (
        extract_texts(spark, pages + pages[:20], slice_bytes=20_000)
        == bodies + bodies[:20]
    )


def test_each_page_is_parsed_once(spark, monkeypatch):
    n_parsed = spark.sparkContext.accumulator(0)
    original_parse = main_text._parse

    def counting_parse(width, batches):
        for batch in original_parse(width, batches):
            n_parsed.add(len(batch))
            yield batch

    monkeypatch.setattr(main_text, "_parse", counting_parse)
    assert (
        len(
            extract_texts(
                spark,
                [make_non_semantic_page(i, i) for i in range(20)],
                slice_bytes=5000,
            )
        )
        == n_parsed.value
        == 20
    )


def test_template_detection_ignores_other_hosts_and_duplicate_pages(spark):
    pages = [
        (f"http://host{i}.example/", f"<p>{BOILERPLATE_NOTICE}<p>{generate_article(i)}")
        for i in (0, 1, 2, 2, 2)
    ]
    assert extract_texts(spark, pages) == [
        f"{BOILERPLATE_NOTICE} {generate_article(i)}" for i in (0, 1, 2, 2, 2)
    ]


def test_removes_boilerplate_inside_articles_and_keeps_common_quotation(spark):
    bodies = [
        generate_article(i) + (f" {generate_article(99, 20)}" if i % 2 else "")
        for i in range(10)
    ]
    assert (
        extract_texts(
            spark,
            [
                f"<article><p>{body}</p><p>{BOILERPLATE_NOTICE}</p></article>"
                for body in bodies
            ],
        )
        == bodies
    )


MARKUP_CASES = {
    None: "",
    "": "",
    "just text &amp; more": "just text & more",
    "<title>t</title><style>p{}</style><script>a='</p>'</script><!-- c -->x": "x",
    "<p>a<b>b</b>c<br>d\n\t e<p>&lt;f&#x3E;": "abc d e <f>",
    "<header>h</header><nav>n</nav><main><h1>T</h1><form>f</form><p>x</main><aside>s</aside><footer>f": "T x",
    "<p>teaser<article><header><h1>T</h1>by me</header><p><b>x<p>y<div class='share-bar'>s</div>z</article>": "T x y z",
    "<div class='has-sidebar'><p class=cookieNotice>c<p>x</div>": "x",
    "x<section id=comments><article>c</article></section>": "x",
    "<ul><li><a href=/>Home</a><li><a href=/b>News</a></ul><p>Text with <a href=/c>a link</a>.": "Text with a link.",
    "<p hidden>h<p style='display: none'>h<p>x <span class=ad>buy</span>y": "x y",
    "</div></p><![oops]><div><p>x</span></div>y<a href='": "x y",
    "<div>" * 20_000 + "deep": "deep",
}


def test_extracts_text_from_single_page_markup(spark):
    assert extract_texts(
        spark, [(f"http://{i}.example/", page) for i, page in enumerate(MARKUP_CASES)]
    ) == list(MARKUP_CASES.values())


def test_handles_empty_input_invalid_urls_and_null_ids(spark):
    assert extract_texts(spark, []) == []
    assert extract_texts(
        spark,
        [(None, "<p>a"), ("not a url %", "<p>b"), ("", generate_article(1, 80_000))],
    ) == ["a", "b", generate_article(1, 80_000)]
    null_id_df = spark.createDataFrame(
        [(None, None, "x")] * 2, "page_id bigint, url string, html string"
    )
    assert (
        collect_sorted_rows(extract_main_text(null_id_df), "page_id", "text")
        == [(None, "x")] * 2
    )


def test_word_support_matches_brute_force_window_counts():
    pages = [re.findall(r"\w+", generate_text(seed, 60, 3)) for seed in range(12)]
    page_streams = PageStreams(pa.table(parse_pages(map(" ".join, pages), 5)), 5)
    repeats, n_pages = page_streams.repeats(min_pages=2)
    assert page_streams.page_counts(repeats).tolist() == n_pages.tolist()
    supports = np.split(
        page_streams.word_support(repeats, n_pages), page_streams.word_offsets[1:-1]
    )
    streams = [["<", *words, ">"] for words in pages]
    windows = [
        [tuple(stream[i : i + 5]) for i in range(len(stream) - 4)] for stream in streams
    ]
    for page_windows, support in zip(windows, supports):
        counts = [sum(window in other for other in windows) for window in page_windows]
        assert support.tolist() == [
            max(counts[max(i - 4, 0) : i + 1]) for i in range(1, 61)
        ]
    assert len(supports) == 12


def test_extracts_articles_from_sample_pages(spark, medium_dir):
    expected = []
    for page_id, url, page in read_sample_rows(medium_dir, "pages"):
        text = " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )
        expected.append((page_id, url, text, len(text)))
    assert (
        collect_sorted_rows(
            queries.page_texts(spark, medium_dir), "page_id", "url", "text", "n_chars"
        )
        == expected
    )
