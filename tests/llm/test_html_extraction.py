"""Test that extraction keeps articles intact and removes boilerplate. All pages are synthetic."""

import html
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import random_words
from tests.support import to_multiset, create_df
from tidecheck.llm import queries
from tidecheck.llm.html_extraction import RepeatConfig, extract_main_text
from tidecheck.llm.markup import Page
from tidecheck.llm.page_streams import Streams

PAGE_SCHEMA = "page_id bigint, url string, html string"
TOKENS = st.sampled_from([1 << 8 | 1, 2 << 8 | 1, 3 << 8 | 2, 4 << 8 | 9])


def random_sentence(rng: random.Random, num_words: int = 12) -> str:
    return " ".join(random_words(rng, num_words))


def run_extraction(spark, pages: list[tuple], **options) -> list:
    pages_df = create_df(
        spark, [(n, *page) for n, page in enumerate(pages)], PAGE_SCHEMA
    ).repartition(3)
    return sorted(extract_main_text(pages_df, RepeatConfig(**options)).collect())


def generate_non_semantic_pages(
    rng: random.Random, articles: list[list[str]]
) -> list[str]:
    """Generate pages with no semantic markup to distinguish the article from boilerplate."""
    menu = "".join(f"<div><b>{word}</b></div>" for word in random_words(rng, 5))
    notice = random_sentence(rng)
    footer = random_sentence(rng, 20)
    return [
        f"<div>{menu}</div><div><p>{first}</p><div>{notice}</div>{'<p>'.join(['', *rest])}</div>"
        f"<div>{footer}. Page {number}</div>"
        for number, (first, *rest) in enumerate(articles)
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.lists(TOKENS, max_size=12), min_size=1, max_size=6), st.integers(1, 6)
)
def test_suffix_array_counts_pages_per_long_substring(pages, min_length):
    tokens = [token for page in pages for token in page]
    streams = Streams(np.array(tokens, np.uint64), np.array(list(map(len, pages))))
    suffixes, _ = streams.suffix_array(min_length)
    prefixes = [tokens[start : start + min_length] for start in suffixes]
    assert prefixes == sorted(prefixes)

    def find_long_substrings(page: list, max_tokens: int) -> list[tuple[int, tuple]]:
        windows = (
            w
            for size in range(max_tokens)
            for w in enumerate(brute_force.sliding_windows(page, size + 1))
        )
        return [
            (start, run)
            for start, run in windows
            if sum(t & 255 for t in run) >= min_length
        ]

    hashes, page_counts = streams.repeats(min_length, 1)
    expected = Counter(
        run
        for page in pages
        for run in {r for _, r in find_long_substrings(page, min_length)}
    )
    assert sorted(page_counts) == sorted(expected.values())
    assert streams.count(hashes, min_length).tolist() == page_counts.tolist()

    all_counts = Counter(
        run for page in pages for run in {r for _, r in find_long_substrings(page, 12)}
    )
    repeats = np.sort(hashes[page_counts > 1])
    assert streams.cover(repeats, np.ones_like(repeats), min_length).tolist() == [
        any(
            0 <= pos - start < len(run)
            for start, run in find_long_substrings(page, 12)
            if all_counts[run] > 1
        )
        for page in pages
        for pos in range(len(page))
    ]


def test_removes_boilerplate_by_repetition_and_keeps_duplicate_articles(spark):
    rng = random.Random(31)
    articles = [[random_sentence(rng, 30) for _ in range(3)] for _ in range(12)]
    articles += [[*articles[0][:2], random_sentence(rng)] for _ in range(4)]
    pages = [
        ("https://One.example/a", page)
        for page in generate_non_semantic_pages(rng, articles)
    ]
    pages += [("http://user@one.example:80?copy", pages[1][1])] * 30
    pages += [
        ("two.example/b", page)
        for page in generate_non_semantic_pages(rng, articles[:2])
    ]
    rows = run_extraction(spark, pages)
    expected = [*articles, *[articles[1]] * 30, *articles[:2]]
    assert [row.text for row in rows] == list(map(" ".join, expected))
    assert {(row.n_repeated, row.n_marked) for row in rows} == {(7, 0)}


def test_min_share_is_exact_when_host_spans_multiple_partitions(spark):
    rng = random.Random(32)
    shared = [
        (random_sentence(rng), set(rng.sample(range(120), count)))
        for count in range(50, 70)
    ]
    texts = [
        [text for text, page_ids in shared if n in page_ids] + [random_sentence(rng)]
        for n in range(120)
    ]
    pages = [
        ("//one.example", "".join(f"<p>{text}</p>" for text in paragraphs))
        for paragraphs in texts
    ]
    boilerplate = {text for text, page_ids in shared if len(page_ids) >= 60}
    expected = [
        " ".join(text for text in paragraphs if text not in boilerplate)
        for paragraphs in texts
    ]
    assert [
        row.text for row in run_extraction(spark, pages, min_share=0.5, part_bytes=3000)
    ] == expected


def test_tagged_article_drops_only_text_repeated_on_nearly_all_pages(spark):
    rng = random.Random(33)
    boilerplate = random_sentence(rng)
    quote = random_sentence(rng)
    story = random_sentence(rng, 80)
    articles = [random_sentence(rng, 40) + f"<p>{quote}" * (n < 8) for n in range(10)]
    versions = [f"{story}<p>Version {n}" for n in range(10)]
    pages = [
        ("//news.example", f"<article>{text}<div>{boilerplate}</div></article>")
        for text in articles
    ]
    pages += [("//wiki.example", f"<article>{text}</article>") for text in versions]
    expected = [text.replace("<p>", " ") for text in articles + versions]
    assert [row.text for row in run_extraction(spark, pages)] == expected


SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "\ufeff plain \n text": "plain text",
    "<nav>Home</nav><footer>Imprint</footer>": "",
    "<p>a<b>b</b> c<br>d</p><p>e&nbsp;\tf &lt;p&gt; &amp;amp; &#x1F600;": "ab c d e f <p> &amp; 😀",
    "<title>t</title><SCRIPT>x='</p><p>'</SCRIPT ><style>p{}</style><!-- <p> -->a": "a",
    "<p title='a>b' data-x=\"<p>\">1 < 2 <3</p></div></b><p>cut <a href='x": "1 < 2 <3 cut",
    "a<script>never closed<p>b": "a",
    "<ul><li><a href=/>Home</a><li><a href=/b>News</a></ul><p>See <a href=/c>this</a>": "See this",
    "<p class='cookie-notice'>Agree?<p>a<div id=comments><article>Nice!</article></div>": "a",
    "<body class=sidebar><div class='has-sidebar'>a<span hidden>b</span> c<button>d": "a c",
    "<form><label>Find</label>x<article>a<form>Mail</form>b<aside>c</aside></article>": "a b",
    "<div>Site</div><h1>A</h1><article><header><h2>B</h2>By me</header>c</article>d": "A B c",
    "<header><h1>Site</h1></header><div role=main>a<div class=ad_2>Buy</div></div>b": "a",
    "<div class='page sidebar-left'><nav>Home</nav><article>a<aside>b</aside></article>": "a",
    "<div>" * 5000 + "deep" + "</i>" * 5000: "deep",
    "<p>many words " * 50_000: " ".join(["many words"] * 50_000),
}


def test_single_page_host_falls_back_to_markup(spark):
    urls = [
        None,
        "",
        "/no/host",
        *(f"//site{n}.example" for n in range(len(SINGLE_PAGE_CASES))),
    ]
    pages = list(zip(urls, SINGLE_PAGE_CASES)) * 2
    assert [row.text for row in run_extraction(spark, pages)] == list(
        SINGLE_PAGE_CASES.values()
    ) * 2


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' &;!-#", "p", "a", "script", "nav", "li", "<p>", "</"]
        )
    )
)
def test_parses_arbitrary_markup(fragments):
    page = Page("".join(fragments))
    assert len(page.tokens) == len(page.characters)
    assert all(
        block.text == " ".join(block.text.split()) != "" for block in page.blocks
    )


@pytest.mark.parametrize("count", [0, 2])
def test_preserves_extra_columns(spark, count):
    pages = create_df(spark, [(None, "//a.example", "<p>a")] * count, PAGE_SCHEMA)
    input_df = pages.selectExpr(
        "*", "1 AS template", "2 AS host", "3 AS `a.b`", "4 AS text"
    )
    result = extract_main_text(input_df).select("template", "host", "`a.b`", "text")
    assert list(to_multiset(result).elements()) == [(1, 2, 3, "a")] * count


def test_extracts_articles_from_dataset_with_and_without_semantic_markup(
    spark, large_dir
):
    pages = pq.read_table(f"{large_dir}/pages.parquet").sort_by("page_id").to_pylist()
    articles = (
        re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        for page in pages
    )
    expected = [
        " ".join(html.unescape(re.sub("<.*?>", " ", text)).split()) for text in articles
    ]
    actual = sorted(queries.main_texts(spark, large_dir).collect())
    assert [(row.text, row.n_chars) for row in actual] == [
        (text, len(text)) for text in expected
    ]

    # Use a single host: a menu is only detected as repeated if it appears twice on the same host.
    semantic_tag_pattern = r"<(/?)(?:article|nav|footer|a|div)\b[^>]*>"
    single_host_html = (
        re.sub(r"&copy; \S+", "&copy; one.example", page["html"]) for page in pages
    )
    plain_pages = [
        ("//one.example", re.sub(semantic_tag_pattern, r"<\1div>", source))
        for source in single_host_html
    ]
    rows = run_extraction(spark, plain_pages, part_bytes=1 << 18)
    assert np.mean([row.text == text for row, text in zip(rows, expected)]) > 0.99
