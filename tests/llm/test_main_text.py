"""Tests for main-text extraction on synthetic pages with known article text and on the sample pages."""

import html
import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastegrid.llm import queries
from tastegrid.llm.boosting import BoostedTrees, GradientBoosting
from tastegrid.llm.dom import parse_html
from tastegrid.llm.main_text import fit_extractor
from tastegrid.llm.page_features import Forest
from tests.llm.support import generate_words, table

SCHEMA = "page_id BIGINT, html STRING"
TAG_SOUP = [
    *"<>/!&[ a",
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<a href>",
    "<svg/>",
    "<![",
    "<!--",
    "&#x",
]
SEMANTIC = {
    "menu": "nav",
    "body": "article",
    "side": "aside",
    "talk": 'section id="comments"',
    "end": "footer",
}
CLASS_NAMES = ["topMenu", "post-body", "sidebar", "replies", "site_footer"]
NAMED = {part: f'div class="{name}"' for part, name in zip(SEMANTIC, CLASS_NAMES)}
UNMARKED = dict.fromkeys(SEMANTIC, "div")


def generate_page(rng: random.Random, markup: dict[str, str]) -> tuple[str, str]:
    """Return a random HTML page and its expected main text."""

    def generate_sentence(min_words: int, max_words: int) -> str:
        return " ".join(generate_words(rng, rng.randint(min_words, max_words))) + "."

    def render_section(name: str, inner_html: str) -> str:
        return f"<{markup[name]}>{inner_html}</{markup[name].split()[0]}>"

    def generate_links() -> str:
        return (
            "<ul>"
            + "".join(
                f'<li><a href="/">{generate_sentence(1, 3)}</a>'
                for _ in range(rng.randint(3, 7))
            )
            + "</ul>"
        )

    blocks = [
        generate_sentence(3, 7),
        *(generate_sentence(2, 70) for _ in range(rng.randint(3, 8))),
    ]
    body = render_section(
        "body", f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}" for block in blocks[1:])
    )
    comments = render_section(
        "talk",
        "".join(
            f"<div><p>{generate_sentence(3, 40)}</p></div>"
            for _ in range(rng.randint(0, 4))
        ),
    )
    trailing_html = render_section(
        "side", generate_sentence(5, 30) + generate_links()
    ) + render_section("end", generate_sentence(4, 9))
    page = f"{render_section('menu', generate_links())}<div>{body}{comments}</div>{trailing_html}"
    return (
        f"<html><head><title>{blocks[0]}</title></head><body>{page}</body></html>",
        "\n\n".join(blocks),
    )


@pytest.fixture(scope="module")
def extract(spark):
    rng = random.Random(16)
    rows = [
        (i, generate_page(rng, markup)[0])
        for i, markup in enumerate([SEMANTIC, NAMED] * 100)
    ]
    extractor = fit_extractor(
        table(
            spark, [*rows, rows[0], (None, "<p>no id"), (900, None), (901, "")], SCHEMA
        )
    )

    def extract_main_texts(pages: list[str | None]) -> list[str]:
        rows = (
            table(spark, enumerate(pages), SCHEMA)
            .select("page_id", extractor.main_text("html"))
            .collect()
        )
        return [text for _, text in sorted(rows)]

    return extract_main_texts


@pytest.mark.parametrize(
    "markup, required", [(SEMANTIC, 1.0), (NAMED, 1.0), (UNMARKED, 0.9)]
)
def test_exact_match_rate_on_unseen_pages(extract, markup, required):
    rng = random.Random(17)
    pages, expected = zip(*(generate_page(rng, markup) for _ in range(100)))
    assert (
        np.mean(
            [
                text == expected_text
                for text, expected_text in zip(extract(pages), expected)
            ]
        )
        >= required
    )


def test_handles_edge_case_pages(extract):
    expected = {
        None: "",
        "": "",
        "<nav><a href=/>Home</a></nav><footer>Bye": "",
        "<article>A&amp;B &#x263A;\n <b>bo</b>ld<br>on": "A&B ☺ bold on",
        "<article>First<script>'</p>'</script><p hidden>no</p><p>next": "First\n\nnext",
        "<article><header><h1>Title</h1></header><p>Text<div class=ad>Buy</div><form>Name</form>": "Title\n\nText",
        "<form><div class=has-sidebar><main><h1>Title</h1><p>Wrapped</main></div></form>": "Title\n\nWrapped",
        "<div class='content with-sidebar'><p>No headline</p><aside>X</aside></div>": "No headline",
        "<main><article><p>The story</p></article><div><p>A teaser</div></main>": "The story",
        "<main><p>Text<section class=comments><article><p>First!": "Text",
        "<main>" + "<div>" * 3000 + "deep": "deep",
        "<main>" + "<p>many words" * 20_000: "\n\n".join(["many words"] * 20_000),
    }
    assert extract(list(expected)) == list(expected.values())


def test_removes_boilerplate_inside_and_next_to_article(extract):
    article_text = " ".join(generate_words(random.Random(21), 60))
    boilerplate = [
        "<section><h2>Two replies</h2><article><p>First!</article><article><p>Second.</article></section>",
        "<span class=ad>Buy</span> <ins class=adsbygoogle>Sell</ins>",
        "<cookie-banner>Accept</cookie-banner><site-footer><p>Imprint</p></site-footer>",
        "<ol class=commentlist><li>Nice</ol><div class=gdpr>Agree</div>",
    ]
    teaser = (
        "<div><article><h3><a href=/>Read on</a></h3><p>Another story</article></div>"
    )
    pages = [
        f"<main><article><h1>Title</h1><p>{article_text}</p>{snippet}</article>{teaser}"
        for snippet in boilerplate
    ]
    assert extract(pages) == [f"Title\n\n{article_text}"] * len(pages)


def test_keeps_content_that_resembles_boilerplate(extract):
    expected = {
        "<article class='post tag-social'><p>On friends</article><aside>A much longer aside": "On friends",
        "<article><p><span class=search>Marked</span> words stay": "Marked words stay",
        "<article><div>In <span class=comment>running</span> text": "In running text",
        "<article><pre><div><span class=comment># one</span> x = 1": "# one x = 1",
        "<article><h1>Live</h1><article>At ten</article><article>At two</article>": "Live\n\nAt ten\n\nAt two",
    }
    assert extract(list(expected)) == list(expected.values())


def test_falls_back_to_markup_without_training_data(spark):
    page, text = generate_page(random.Random(18), SEMANTIC)
    pages_df = table(spark, [(1, page)], SCHEMA)
    assert pages_df.select(
        fit_extractor(pages_df.limit(0)).main_text("html")
    ).collect() == [(text,)]


def test_job_extracts_every_sample_article(spark, sample, sample_rows):
    rows_by_id = {
        row.page_id: row
        for row in queries.html_extraction(spark, sample.path).collect()
    }
    for page in sample_rows("pages"):
        article = re.search("<article>(.*?)(</article>|$)", page["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<b>|<br>", " ", block)).split()
            for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(" ".join(words) for words in blocks if words)
        assert rows_by_id[page["page_id"]] == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )


@settings(deadline=None)
@given(st.lists(st.sampled_from(TAG_SOUP)))
def test_malformed_html_parses_to_valid_tree(fragments):
    assert all(
        node.parent < index
        for index, node in enumerate(parse_html("".join(fragments))[1:], 1)
    )


@pytest.mark.parametrize("seed", range(10))
def test_decoding_finds_optimal_consistent_labeling(seed):
    nodes = parse_html("<div><p>a</p><div>b<p>c</p></div></div><ul><li>d</ul>")
    log_odds = np.random.default_rng(seed).normal(size=len(nodes))
    labelings = product([False, True], repeat=len(nodes))
    consistent = [
        labels
        for labels in labelings
        if all(labels[node.parent] >= label for node, label in zip(nodes, labels))
    ]
    assert tuple(Forest([nodes]).best_choice(log_odds)) == max(
        consistent, key=log_odds.dot
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(19).random((4000, 5))
    targets = (features[:, 0] > 0.3) ^ (features[:, 3] > 0.6)
    trees = BoostedTrees.fit(
        features[:3000], targets[:3000], np.zeros(3000), GradientBoosting()
    )
    assert np.mean((trees.corrections(features[3000:]) > 0) == targets[3000:]) > 0.95
