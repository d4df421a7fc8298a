"""Tests for HTML block parsing, the CRF and main-text extraction. All pages are synthetic."""

import re
from html import unescape
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from panelcast.errors import TooFewRowsError
from panelcast.llm import queries
from panelcast.llm.crf import ChainCrf, ChainBatch
from panelcast.llm.extraction import (
    default_extractor,
    extract_main_text,
    main_texts,
    train_extractor,
)
from panelcast.llm.html_blocks import Page
from panelcast.llm.html_layouts import generate_labelled_pages
from tests.comparing import assert_same_rows
from tests.llm.corpus import generate_text, read_rows, with_clashes
from tests.llm.pages import MISLEADING_PAGES, SITE_TEMPLATES, page_and_text

ARTICLE_BLOCKS = ["A plain title", generate_text(1, 60), "Yes.", generate_text(2, 30)]
HTML_FRAGMENTS = {
    "title": f"<h1>{ARTICLE_BLOCKS[0]}</h1>",
    "body": "".join(f"<p>{block}</p>" for block in ARTICLE_BLOCKS[1:]),
    "divs": "".join(f"<div>{block}</div>" for block in ARTICLE_BLOCKS[1:]),
    "lines": "<br><br>".join(ARTICLE_BLOCKS[1:]),
    "links": '<ul><li><a href="/a">Home</a><li><a href="/b">World news</a></ul>',
    "long": generate_text(3, 150),
    "short": generate_text(4, 20),
}
LAYOUTS = [
    """<header><h1><a href=/>Site</a></h1><nav>{links}</nav></header><main><article>{title}{body}
    </article><section id=comments><article><p>{long}</p></article></section></main>
    <aside><p>{short}</p></aside><footer>{short}</footer>""",
    """<body class="has-sidebar"><div id=cookieBar>{short}</div>
    <div class="site content-with-sidebar"><div class="post tag-social">{title}
    <div class=entry-content>{body}<div class=ad-slot>{short}</div></div></div>
    <div class=comment-list><div class=content><p>{long}</p></div></div>
    <div class=widget>{links}<p>{short}</p></div></div><div id=footer>{short}</div>""",
    """<div class=a>{links}</div><div class=b><div class=c>{title}{body}</div>
    <div class=d>{links}</div><div class=e><h3>2 Comments</h3><div><p>{short}</p></div>
    <div><p>{long}</p></div></div></div><div class=f>&copy; 2020 Site</div>""",
    """<table><tr><td colspan=2>{links}<tr><td>{links}<td>{title}{body}
    <tr><td>Copyright Site</table>""",
    """<form id=page><div class=menu>{links}</div><div>{title}{divs}</div>
    <div class=foot>{short}</div>""",
    """<nav>{links}</nav><article><header>{title}<p class=byline>By N. N.</p></header>{body}
    <aside>{short}</aside><form><p>{short}</p><button>Send</button></form>
    <footer>{short}</footer>""",
    """<div role=navigation>{links}</div><div role=main>{title}<div>{lines}</div></div>
    <p hidden>x</p>""",
    """<div class=a><h1>Site</h1>{links}</div><div class=b><div class=c>{title}{body}</div>
    <div class=d><h3>About us</h3><p>{long}</p>{links}</div></div>""",
    """<article>{title}{body}</article><div><article><h2><a href=/>Next</a></h2><p>{short}""",
    "{title}{body}",
]


def extract_main_texts(*pages: str) -> list[str]:
    return main_texts(default_extractor(), pa.array(pages))["text"]


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a <b>b</b>c<p>d&amp;lt;\n e&#x1F642;&nbsp;", ["a bc", "d&lt; e🙂"]),
        (
            "<title>t</title><script>x='</p>'</script><STYLE>p{}</STYLE >a<!-- <p>b -->c",
            ["ac"],
        ),
        ("<div>a<div>b</div>c<br>d<br> <br>e</div>", ["a", "b", "c d", "e"]),
        ("<p title='a>b' class=it's>1 < 2</span></div>!</p>", ["1 < 2!"]),
        (
            "a<svg><text>b</text></svg><select><option>c</select><svg/>d<script>e",
            ["ad"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f",
            [*"abcdef"],
        ),
        ("<div><pre><div>a</div><div>b</div>c</div><div>d</div>e", ["a b c", "d", "e"]),
    ],
)
def test_parses_html_into_leaf_blocks(html, blocks):
    assert [block.text for block in Page.parse(html).blocks] == blocks


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 4, 4, 5, 11])
    chains = ChainBatch(rng.normal(size=(11, 4)), rng.integers(2, size=11), offsets)
    model = ChainCrf(rng.normal(size=(4, 3)), 2 * rng.normal(size=(2, 3, 3)))
    emission_scores = chains.features @ model.emissions
    for indices in map(np.arange, [0, 4, 5], [4, 5, 11]):
        paths = np.array(list(product(range(3), repeat=len(indices))))
        transition_scores = model.transitions[
            chains.joints[indices[1:]], paths[:, :-1], paths[:, 1:]
        ]
        weights = np.exp(
            emission_scores[indices, paths].sum(axis=1) + transition_scores.sum(axis=1)
        )
        assert np.array_equal(model.decode(chains)[indices], paths[weights.argmax()])
        expected = np.tensordot(weights / weights.sum(), np.eye(3)[paths], 1)
        assert np.allclose(model.marginals(chains)[0][indices], expected)


@pytest.mark.parametrize("layout", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_article_from_handwritten_layouts(layout):
    assert extract_main_texts(layout.format(**HTML_FRAGMENTS)) == [
        "\n\n".join(ARTICLE_BLOCKS)
    ]


@pytest.mark.parametrize("name", MISLEADING_PAGES)
def test_keeps_article_content_that_resembles_boilerplate(name):
    html, text = page_and_text(MISLEADING_PAGES[name])
    assert extract_main_texts(html) == [text]


def test_extracts_exact_article_from_most_site_templates():
    pages, texts = zip(*map(page_and_text, SITE_TEMPLATES.values()))
    mismatches = [
        name
        for name, actual, text in zip(SITE_TEMPLATES, extract_main_texts(*pages), texts)
        if actual != text
    ]
    assert len(SITE_TEMPLATES) > 30 and len(mismatches) <= 4, mismatches


def test_default_model_is_accurate_on_held_out_pages():
    pages, texts = zip(*generate_labelled_pages(range(10_000, 10_300)))
    actual, expected = (
        {
            (page_index, block)
            for page_index, text in enumerate(column)
            for block in text.split("\n\n")
        }
        for column in (extract_main_texts(*pages), texts)
    )
    assert len(actual & expected) > 0.97 * max(len(actual), len(expected))


def test_sample_page_text_matches_article_element(spark, corpus_dir):
    expected = []
    for page_id, url, html in read_rows(corpus_dir, "pages", "page_id", "url", "html"):
        text_nodes = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.S)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(unescape(node).split()) for node in text_nodes))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, corpus_dir), expected)


def test_extraction_handles_edge_case_pages(spark):
    blocks = [generate_text(n, 12) for n in range(5000)]
    cases = [
        (None, ""),
        ("", ""),
        ("<html><script>", ""),
        (f"<article><p>&#{'0' * 5000}65;&#{'9' * 5000};", "A\N{REPLACEMENT CHARACTER}"),
        ("<div>" * 20_000 + f"<p>{blocks[0]}", blocks[0]),
        ("<article><p>" + "<p>".join(blocks), "\n\n".join(blocks)),
    ] * 2
    rows = [(None, html, "old") for html, _ in cases]
    pages_df = with_clashes(
        spark.createDataFrame(rows, "url STRING, html STRING, text STRING")
    )
    actual_df = extract_main_text(pages_df).select("url", "text", "n_chars")
    assert_same_rows(actual_df, [(None, text, len(text)) for _, text in cases])


def test_extractor_learns_main_text_from_labelled_pages(spark):
    def make_labelled_page(seed: int) -> tuple[str, str]:
        main_text = generate_text(seed, 15)
        return (
            f"<article><p>{generate_text(seed + 500, 40)}</article><aside>{main_text}</aside>",
            main_text,
        )

    labelled_df = spark.createDataFrame(
        [*map(make_labelled_page, range(20)), (None, "x")], "html STRING, text STRING"
    )
    html, expected = make_labelled_page(99)
    assert main_texts(train_extractor(labelled_df), pa.array([html]))["text"] == [
        expected
    ]
    with pytest.raises(TooFewRowsError):
        train_extractor(labelled_df.limit(0))
