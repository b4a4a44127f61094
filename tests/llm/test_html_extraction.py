import re
from html import unescape
from random import Random

import numpy as np
import pytest

from farelake.llm import html_extraction, queries
from farelake.llm.html_blocks import split_blocks
from farelake.llm.html_examples import generate_synthetic_page
from farelake.llm.lstm import SequenceLabeller
from farelake.sources.tables import literal_table
from tests.helpers import assert_same_rows, read_records, rows
from tests.llm.helpers import assert_extra_columns_preserved, prose, with_extra_columns

ARTICLE_BLOCKS = [
    prose("title", 5),
    prose("first", 70),
    prose("second", 8),
    prose("third", 45),
]
ARTICLE_HTML = "<h1>{}</h1><p>{}</p><p>{}</p><p>{}</p>".format(*ARTICLE_BLOCKS)
LINK_LIST_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{seed}">{prose(seed, 2)}</a></li>' for seed in range(5))
    + "</ul>"
)
OTHER_PARAGRAPH_HTML = f"<p>{prose('other', 40)}</p>"


@pytest.fixture(scope="module")
def labeller(spark, data_root):
    return html_extraction.fit_labeller(
        queries.read_corpus_table(spark, str(data_root / "sf0.001"), "pages")
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a<b>b</b>\n c<br>d &amp; &#233;<p>e", ["ab c d & é", "e"]),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- c --><p hidden>x</p>y',
            ["y"],
        ),
        (
            "<div>a<ul><li>b<li>c</ul>d</span></div></div>1 < 2",
            ["a", "b", "c", "d", "1 < 2"],
        ),
        pytest.param("<div>" * 20_000 + "deep", ["deep"], id="deep"),
        ("", []),
    ],
)
def test_splits_pages_into_visible_blocks(html, texts):
    assert [block.text for block in split_blocks(html)] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = SequenceLabeller.untrained(3, 4, rng).weights
    network = SequenceLabeller(
        {name: weight.astype(float) for name, weight in initial_weights.items()}
    )
    vectors = rng.normal(size=(8, 3))
    lengths = np.array([2, 5, 0, 1])
    labels = rng.integers(2, size=8)

    def compute_loss(name, delta):
        perturbed = SequenceLabeller(
            network.weights | {name: network.weights[name] + delta}
        )
        logits = perturbed.logits(perturbed.embed(vectors), lengths)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(vectors, lengths, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_extracts_articles_from_held_out_pages(labeller, data_root):
    training_pages = {
        record["html"] for record in read_records(data_root / "sf0.001", "pages")
    }
    pages = [
        record["html"]
        for record in read_records(data_root / "sf0.1", "pages")
        if record["html"] not in training_pages
    ]
    articles = (re.search("(?s)<article>(.*)</article>", html)[1] for html in pages)
    expected_texts = [
        " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        for article in articles
    ]
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(labeller.main_texts(pages), expected_texts)
            ]
        )
        >= 0.99
    )


def test_labels_held_out_layouts_correctly_even_without_semantic_markup(labeller):
    rng = Random("held out")
    words = prose("layouts", 3000).split()
    pages, labels = zip(*(generate_synthetic_page(words, rng) for _ in range(300)))
    assert np.mean(labeller.in_article(pages) == np.concatenate(labels)) >= 0.97


@pytest.mark.parametrize(
    "page",
    [
        f"<header>{OTHER_PARAGRAPH_HTML}</header><nav>{LINK_LIST_HTML}</nav><main>{ARTICLE_HTML}</main><aside>{OTHER_PARAGRAPH_HTML}</aside><footer>{OTHER_PARAGRAPH_HTML}",
        f'<div id="cookie-notice">{OTHER_PARAGRAPH_HTML}</div><div class="post">{ARTICLE_HTML}</div><div id="comments">{OTHER_PARAGRAPH_HTML * 4}</div>',
        f'<article>{ARTICLE_HTML}<form>{OTHER_PARAGRAPH_HTML}</form><section class="comments">{OTHER_PARAGRAPH_HTML}</section></article>',
        f"<table><tr><td>{LINK_LIST_HTML}</td><td>{ARTICLE_HTML}</td></tr></table><div>© All rights reserved.</div>",
    ],
    ids=["elements", "names", "inside the article", "table"],
)
def test_extracts_articles_from_handwritten_layouts(labeller, page):
    assert labeller.main_texts([f"<html><body>{page}</body></html>"]) == [
        " ".join(ARTICLE_BLOCKS)
    ]


def test_handles_edge_cases_and_very_long_pages(spark, labeller):
    paragraphs = [prose(seed, 25) for seed in range(6000)]
    long_html = f"<html><body><nav>{LINK_LIST_HTML}</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>{OTHER_PARAGRAPH_HTML}</footer>"
    null_id_case = (
        None,
        f"<article>{ARTICLE_HTML}</article>",
        " ".join(ARTICLE_BLOCKS),
    )
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{LINK_LIST_HTML}</nav>", ""),
        (4, long_html, " ".join(paragraphs)),
        null_id_case,
        null_id_case,
    ]
    pages_df = with_extra_columns(
        literal_table(spark, [case[:2] for case in cases], "page_id long, html string"),
        "text",
        "row",
    )
    result = html_extraction.extract_main_text(pages_df, labeller)
    assert_same_rows(
        result.select("page_id", "text"),
        [(page_id, text) for page_id, _, text in cases],
    )
    assert_extra_columns_preserved(result, "row")


def test_fits_labeller_on_empty_input(spark):
    empty_df = literal_table(spark, [], "html string")
    assert (
        rows(
            html_extraction.extract_main_text(
                empty_df, html_extraction.fit_labeller(empty_df, layouts=20)
            )
        )
        == []
    )
