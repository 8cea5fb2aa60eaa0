"""Test main text extraction on synthetic pages, with and without semantic markup."""

import html
import random
import re

import pytest
from pyspark.sql import functions as F

from hirelake.llm import queries, wrappers
from hirelake.llm.corpus import PAGE_SCHEMA, Corpus
from hirelake.llm.dom import parse_page
from hirelake.llm.html_extraction import extract_main_text
from hirelake.llm.wrappers import extract_articles
from hirelake.session import overriding
from tests.comparing import assert_rows
from tests.llm.made_up import VERY_LONG_TEXT, generate_text, with_conflicting_columns
from tests.made_up import make_dataframe


def extract_articles_from_html(*pages: str) -> list[str]:
    return extract_articles([parse_page(page) for page in pages])


def make_article_blocks(seed: int) -> list[str]:
    return [
        generate_text(seed, 4),
        *(generate_text((seed, n), 30) for n in range(2 + seed % 3)),
    ]


def bare_page(seed: int) -> str:
    """Build a page with no markup to distinguish the article from long legal text or a rotating ad."""
    title, *paragraphs = make_article_blocks(seed)
    return (
        f"<div><a href=/>Home</a> <a href=/n>{generate_text(-seed, 2)}</a></div>"
        + ("<div><b>Closed on Monday</b></div>" if seed % 2 else "")
        + f"<div><div><h1>{title}</h1><div>{''.join(f'<p>{text}' for text in paragraphs)}</div>"
        + f"<div>Tell your friends</div></div><div>{generate_text(-seed, 6)}</div></div>"
        + f"<div><p>{generate_text('legal', 400)}</p></div>"
    )


def test_learns_template_from_alignment_alone():
    assert extract_articles_from_html(*map(bare_page, range(8))) == [
        " ".join(make_article_blocks(n)) for n in range(8)
    ]
    assert generate_text("legal", 400) in extract_articles_from_html(bare_page(0))[0]


def test_handles_site_with_two_layouts():
    table_pages = [
        f"<table><tr><td>Menu<td class=x>{generate_text(n)}<tr><td>Imprint</table>"
        for n in range(4)
    ]
    actual = extract_articles_from_html(*map(bare_page, range(4)), *table_pages)
    assert actual == [" ".join(make_article_blocks(n)) for n in range(4)] + [
        generate_text(n) for n in range(4)
    ]


def test_removes_long_comments_and_boilerplate_that_vary_by_page():
    def make_page(n: int) -> str:
        return (
            f"<header><h1>{generate_text(n, 3)}</h1></header><div class='with-sidebar'><article>"
            f"<h1>Title {n}</h1><p>First {n}<div class='adSlot'>{generate_text(n)}</div><p>Second {n}"
            f"<form>{generate_text(n)}</form></article><aside>{generate_text(n)}</aside><section id=comments>"
            f"<article><p>{generate_text(n, 900)}</article></section></div><p class=cookie-notice>{n}"
        )

    assert extract_articles_from_html(*map(make_page, range(3))) == [
        f"Title {n} First {n} Second {n}" for n in range(3)
    ]


def test_prefers_article_with_headline_over_longer_unmarked_comments():
    def make_page(n: int) -> str:
        comments = "".join(
            f"<div><b>Reader</b><p>{generate_text((n, -k), 40)}</div>" for k in range(4)
        )
        return f"<div><h1>Title {n}</h1><p>{generate_text(n, 100)}</div><div>{comments}</div>"

    assert extract_articles_from_html(*map(make_page, range(3))) == [
        f"Title {n} {generate_text(n, 100)}" for n in range(3)
    ]


def test_preserves_duplicate_articles_and_shared_paragraphs():
    def make_page(ad_seed: int, *paragraphs: str) -> str:
        return f"<div>{generate_text(ad_seed, 5)}</div><article><h1>News</h1><p>{'<p>'.join(paragraphs)}"

    assert (
        extract_articles_from_html(*(make_page(n, generate_text(1)) for n in range(5)))
        == [f"News {generate_text(1)}"] * 5
    )
    actual = extract_articles_from_html(
        *(make_page(n, generate_text(n), "Said often.") for n in range(5))
    )
    assert actual == [f"News {generate_text(n)} Said often." for n in range(5)]


def make_news_page(n: int, copied: bool, suffix: str = "") -> tuple[str, str]:
    """Return a page's HTML and expected article text. Only copied pages have a list and a table."""
    title, text = (
        ("Recipe", generate_text("recipe", 60) + suffix)
        if copied
        else (f"No. {n}", generate_text(n, 200))
    )
    extra_html = (
        "<ul><li>Flour<li>Salt</ul><table><tr><td>Serves<td>four</table>" * copied
    )
    page = f"<div>{generate_text(-n, 4)}</div><article><h1>{title}</h1><p>{text}</p>{extra_html}"
    article = f"{title} {text.replace('<p>', ' ')}" + " Flour Salt Serves four" * copied
    return f"{page}<div class=legal>All rights reserved</div></article>", article


@pytest.mark.parametrize(
    ("copies", "near"), [(3, False), (8, False), (20, False), (8, True)]
)
def test_list_in_duplicate_articles_is_not_treated_as_boilerplate(copies, near):
    pages, expected = zip(
        *(make_news_page(n, n < copies, f" take {n}" * near) for n in range(24))
    )
    assert extract_articles_from_html(*pages) == list(expected)


def test_preserves_text_when_most_pages_are_near_duplicates():
    pages, expected = zip(
        *(make_news_page(n, n < 16, f"<p>take {n}") for n in range(24))
    )
    actual = extract_articles_from_html(*pages)
    assert all(map(str.startswith, actual, expected)) and actual[16:] == list(
        expected[16:]
    )


def test_template_detection_uses_all_pages_of_each_host(spark):
    """The host has three distinct articles though few cohorts do. Hosts are handled independently."""
    cases = [
        (n, "//news.example/", *make_news_page(n, copied=n >= 20)) for n in range(600)
    ]
    page, article = make_news_page(0, copied=True)
    cases.append((600, "//other.example/", page, f"{article} All rights reserved"))
    actual_df = extract_main_text(
        make_dataframe(spark, [row[:3] for row in cases], PAGE_SCHEMA)
    )
    assert_rows(actual_df, [(n, url, text) for n, url, _, text in cases])


@pytest.mark.parametrize("lengths", [(40, 10, 20), (10, 20, 40), (1000, 3, 700)])
def test_removes_boilerplate_after_any_number_of_siblings(lengths):
    pages, expected = [], []
    for n, length in enumerate(lengths):
        parts = [(f"Text {n}.{k}", f"Picture {n}.{k}") for k in range(length)]
        body = "".join(
            f"<p>{text}</p><figure>{caption}</figure>" for text, caption in parts
        )
        pages.append(
            f"<article><h1>Title {n}</h1>{body}<div class=legal>All rights reserved"
        )
        expected.append(" ".join([f"Title {n}", *map(" ".join, parts)]))
    assert extract_articles_from_html(*pages) == expected


@pytest.mark.parametrize("many_pairs", [0, 10**9])
def test_tree_alignment_matches_full_dynamic_programming(monkeypatch, many_pairs):
    def score_pair(slot, node) -> int:
        if slot.label != node.label:
            return 0
        return (
            1
            + (node.blocks[0].text in slot.pages_with)
            + score_alignment(slot.children, node.rows[0])
        )

    def score_alignment(slots, nodes) -> int:
        curr_row = [0] * (len(nodes) + 1)
        for slot in slots:
            prev_row, curr_row = curr_row, [0]
            for j, node in enumerate(nodes):
                curr_row.append(
                    max(
                        prev_row[j] + score_pair(slot, node),
                        prev_row[j + 1],
                        curr_row[j],
                    )
                )
        return curr_row[-1]

    def make_random_nodes(size: int) -> list:
        fragments = "<p>a <p>b <figure>a</figure> <div>c</div> <div>d<ul><li>a</ul></div>".split()
        fragments += [f"<div>{rng.randrange(9)}<ul><li>b</ul></div>" for _ in range(3)]
        return wrappers._build_nodes(
            [parse_page("".join(rng.choices(fragments, k=size)))]
        )

    monkeypatch.setattr(wrappers, "_MANY_PAIRS", many_pairs, raising=False)
    rng = random.Random(4)
    template = wrappers.Slot(("body", ""))
    for page_index, size in enumerate([120, 5, 90, 1, 40, 130]):
        [root] = make_random_nodes(size)
        slots, nodes = template.children, root.rows[0]
        total_score, pairs = wrappers._match_trees(slots, nodes, {})
        assert total_score == score_alignment(slots, nodes)
        assert total_score == sum(
            score_pair(slots[i], nodes[j]) for j, i in pairs.items()
        )
        wrappers._merge(template, root, page_index, {})


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a&amp;b &lt;i&gt; &#233;&#x41;&copy; &am</p>", "a&b <i> éA© &am"),
        (
            "<p>un<b>broken</b>\n\t word<br>next<p><i>open<p>last",
            "unbroken word next open last",
        ),
        ('<title>t</title><script>"</p>"</script><style>p{}</style><!-- c -->x', "x"),
        (
            "<p>a<span hidden>b</span><span style='display: none'>c</span><![odd]>d",
            "ad",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></article>",
            "a b c d",
        ),
        ("<nav>menu</nav><footer>legal</footer>", ""),
        ("</div></p>plain < text", "plain < text"),
        pytest.param("<div>a" * 3000, " ".join("a" * 3000), id="deep"),
    ],
)
def test_extracts_text_from_valid_and_malformed_markup(page, text):
    assert extract_articles_from_html(page) == [text]


def test_parser_handles_fuzzed_markup():
    fragments = "<p> </p> <div> </div> <li> <td> <a> </a> <h1> <script>".split()
    fragments += "<!-- <![ <? </ < > &# ; x ' =".split()
    rng = random.Random(2)
    for _ in range(100):
        pages = [
            "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(10)
        ]
        assert len(extract_articles_from_html(*pages)) == 10


def test_extraction_preserves_edge_case_rows(spark):
    rows = [(n, f"HTTPS://user@Site.example:8{n}/{n}", bare_page(n)) for n in range(6)]
    expected = [(n, url, " ".join(make_article_blocks(n))) for n, url, _ in rows]
    edge_cases = [
        (None, None, None),
        (7, "", ""),
        *[(8, "::", "text")] * 2,
        (9, "x", VERY_LONG_TEXT),
    ]
    actual_df = extract_main_text(
        with_conflicting_columns(make_dataframe(spark, rows + edge_cases, PAGE_SCHEMA))
    )
    assert_rows(
        actual_df, expected + [(n, url, text or "") for n, url, text in edge_cases]
    )


def test_large_host_is_spread_across_partitions(spark):
    rows = [
        (n, "//big.example/", f"<div>Always</div><div>page {n}</div>")
        for n in range(6000)
    ]
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with overriding(spark, settings):
        actual_df = extract_main_text(make_dataframe(spark, rows, PAGE_SCHEMA))
        correct_df = actual_df.filter(
            F.col("text") == F.concat(F.lit("page "), "page_id")
        )
        partition_sizes = [
            row["count"]
            for row in correct_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 1500


def test_query_extracts_article_from_every_sample_page(spark, medium_data):
    expected = []
    for page in Corpus(spark, medium_data).pages().collect():
        article_html = re.search("(?s)<article>(.*)</article>", page.html)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows(queries.page_texts(spark, medium_data), expected)
