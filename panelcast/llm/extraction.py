"""Extract the main text of web pages with a conditional random field (CRF).

A page is a sequence of leaf blocks, each labelled as main content or boilerplate. The model scores
a block's ancestors and text together with its neighbours' labels, and Viterbi decoding selects the
best label sequence.
"""

from collections.abc import Iterable
from difflib import SequenceMatcher
from functools import cache, partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.errors import TooFewRowsError
from panelcast.llm.crf import ChainCrf
from panelcast.llm.html_blocks import Page
from panelcast.llm.html_features import N_TRANSITION_TYPES, build_block_chains
from panelcast.llm.html_layouts import generate_labelled_pages
from panelcast.llm.tasks import Columns, with_arrow_columns

BLOCK_SEPARATOR = "\n\n"
DEFAULT_TRAINING_PAGES = 1_000


def _label_blocks(page: Page, main_text: str) -> np.ndarray:
    """Label each block 1 if it aligns with a block of the main text, and 0 otherwise."""
    target_blocks = [
        " ".join(block.split()) for block in main_text.split(BLOCK_SEPARATOR)
    ]
    matcher = SequenceMatcher(
        None, [block.text for block in page.blocks], target_blocks, autojunk=False
    )
    labels = np.zeros(len(page.blocks), np.int64)
    for start, _, size in matcher.get_matching_blocks():
        labels[start : start + size] = 1
    return labels


def _fit_crf(examples: Iterable[tuple[str, str]]) -> ChainCrf:
    parsed_examples = [(Page.parse(html), main_text) for html, main_text in examples]
    if not any(page.blocks for page, _ in parsed_examples):
        raise TooFewRowsError("no labelled page has any text to learn from")
    labels = np.concatenate([_label_blocks(*example) for example in parsed_examples])
    return ChainCrf.fit(
        build_block_chains([page for page, _ in parsed_examples]),
        labels,
        2,
        N_TRANSITION_TYPES,
    )


def train_extractor(labelled_df: DataFrame, max_pages: int = 1_000) -> ChainCrf:
    """Fit a model on up to ``max_pages`` rows of (html, text), sampled by hash.

    ``text`` is the page's main text with a blank line between blocks. Rows with a null in either
    column are dropped.
    """
    valid_df = labelled_df.select("html", "text").dropna()
    return _fit_crf(
        valid_df.orderBy(F.xxhash64("html", "text")).limit(max_pages).collect()
    )


@cache
def default_extractor() -> ChainCrf:
    """Return the default model, fitted on first use on synthetic pages. Needs no labelled data."""
    return _fit_crf(generate_labelled_pages(range(DEFAULT_TRAINING_PAGES)))


def main_texts(model: ChainCrf, markup: pa.Array) -> Columns:
    """Extract the main text and its length for a batch of HTML pages, decoded together."""
    raw_pages = markup.cast(pa.large_binary()).fill_null(b"").to_pylist()
    pages = [Page.parse(raw.decode("utf-8-sig", errors="replace")) for raw in raw_pages]
    chains = build_block_chains(pages)
    labels = np.split(model.decode(chains), chains.bounds[1:-1])
    texts = [
        BLOCK_SEPARATOR.join(block.text for block in compress(page.blocks, is_main))
        for page, is_main in zip(pages, labels)
    ]
    return {"text": texts, "n_chars": [len(text) for text in texts]}


def extract_main_text(pages_df: DataFrame, model: ChainCrf | None = None) -> DataFrame:
    """Add ``text`` and ``n_chars`` columns for the main text of ``html``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. Null or empty HTML yields an empty string, and very long or deeply nested pages
    are not truncated. Ties between labellings are broken in favour of excluding blocks. Duplicate
    rows are kept, other columns are preserved unless an output column has the same name, and an
    empty input yields an empty result.
    """
    extract_fn = partial(main_texts, model or default_extractor())
    return with_arrow_columns(
        pages_df, extract_fn, "text STRING, n_chars BIGINT", "html"
    )
