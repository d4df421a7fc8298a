"""Leaf block features for the extraction model, derived from ancestors, text and position."""

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np

from panelcast.llm.arrays import sizes_to_offsets
from panelcast.llm.crf import ChainBatch
from panelcast.llm.html_blocks import HEADINGS, Page
from panelcast.llm.html_outline import TEXT_TAGS, Outline, non_link_length
from panelcast.llm.html_roles import ROLE_BITS, MAIN_CONTENT_MASK

_NOTICE_PATTERN = re.compile(
    r"©|\b(?:advertisement|cookies?|copyright|log in|newsletter|privacy|rights reserved|share"
    r"|sign (?:in|up)|sponsored|subscribe)\b",
    re.I,
)
_AD_LABEL_PATTERN = re.compile(
    r"\W*(?:advertisement|sponsored|\w+ continues below[\w ]*)\W*", re.I
)

_LEAF_TAG_GROUPS = (
    "p|h1|h2 h3 h4 h5 h6|li dd dt|td th|blockquote pre|caption figcaption".split("|")
)
_LEAF_GROUP_BY_TAG = {
    tag: group for group, tags in enumerate(_LEAF_TAG_GROUPS) for tag in tags.split()
}
_LENGTH_BIN_EDGES = (20, 60, 180)
_LINK_DENSITY_BIN_EDGES = (0.001, 0.3, 0.7)
_N_HINT_CLASSES = 9

# A block is either in a different container from the previous block (0) or in the same one (1).
N_TRANSITION_TYPES = 2


class _BlockFeatures(NamedTuple):
    """Features of one block: two role bitmasks, five categorical features, then boolean flags."""

    roles: int
    nearest_roles: int
    leaf_kind: int
    length_class: int
    link_class: int
    hint_class: int
    appendix_class: int
    ends_sentence: bool
    has_notice_word: bool
    is_advert_label: bool
    is_title_detail: bool
    is_plain: bool
    outside_marked_content: bool
    plain_in_article: bool
    written_in_article: bool
    outside_article: bool
    in_core: bool
    child_of_core: bool
    has_usual_tag: bool
    in_story: bool
    plain_in_story: bool
    in_flow: bool
    outside_titled_story: bool
    outside_h1_story: bool
    in_boxed_appendix: bool
    is_headline: bool
    before_headline: bool
    is_first: bool
    is_last: bool


def _encode_hint_class(*flags: bool) -> int:
    """Encode three flags as a class from 1 to 8. Class 0 is reserved for blocks with no hint."""
    return 1 + sum(flag << bit for bit, flag in enumerate(flags))


def _classify_boilerplate_hints(
    page: Page, outline: Outline
) -> Iterator[tuple[int, int]]:
    """Yield the classes of each block's ancestor boilerplate hint and enclosing appendix.

    A hint is ignored if its element also contains the core. Hint classes distinguish whether the
    hint names a section of the text. Appendix classes distinguish whether the story continues
    after the appendix.
    """
    hints = [outline.hints[block.element] for block in page.blocks]
    hints = [0 if hint in outline.above_core else hint for hint in hints]
    in_story = [block.element in outline.in_story for block in page.blocks]
    story_headings = (
        index
        for index, (block, leaf) in enumerate(zip(page.blocks, outline.leaves))
        if in_story[index]
        and outline.is_plain[index]
        and index not in outline.appendices
        if leaf.tag in HEADINGS and outline.boxes[block.element] in outline.above_core
    )
    last_heading = max(story_headings, default=0)
    for index, hint in enumerate(hints):
        hint_class = appendix_class = 0
        if hint and outline.is_plain[index]:
            is_topic = (
                outline.claims[hint].echoes_heading or page.elements[hint].tag != "div"
            )
            hint_class = _encode_hint_class(
                is_topic, outline.reads_on(hint), in_story[index]
            )
        if (appendix := outline.appendices.get(index)) and outline.is_plain[index]:
            story_continues = in_story[index] and index < last_heading
            appendix_class = _encode_hint_class(
                appendix.is_open, appendix.reads_on, story_continues
            )
        yield hint_class, appendix_class


def _extract_block_features(page: Page) -> tuple[list[_BlockFeatures], list[bool]]:
    """Return each block's features and whether it shares a container with the previous block."""
    outline, blocks = Outline(page), page.blocks
    has_marked_content = False
    text_length_by_tag = Counter()
    for block, leaf in compress(zip(blocks, outline.leaves), outline.is_plain):
        has_marked_content |= bool(outline.roles[block.element])
        if block.element in outline.in_core:
            text_length_by_tag[leaf.tag] += non_link_length(block)
    dominant_tag = max(
        text_length_by_tag.keys() - HEADINGS,
        key=lambda x: (text_length_by_tag[x], x),
        default="p",
    )
    has_h1 = any(outline.leaves[index].tag == "h1" for index in outline.headline)

    rows = []
    for index, (hint_class, appendix_class) in enumerate(
        _classify_boilerplate_hints(page, outline)
    ):
        (text, link_density, element), tag = blocks[index], outline.leaves[index].tag
        roles = outline.roles[element]
        is_plain = outline.is_plain[index]
        in_story = element in outline.in_story
        is_short = len(text) < _LENGTH_BIN_EDGES[-1]
        has_dominant_tag = is_plain and in_story and tag == dominant_tag
        is_body_text = (
            is_plain
            and tag in TEXT_TAGS
            and (in_story or element in outline.in_article)
        )
        in_flow = is_body_text and outline.boxes[element] in outline.above_core
        ends_sentence = text[-1] in '.!?…。"”'
        is_lead = tag in HEADINGS or ends_sentence or len(text) >= _LENGTH_BIN_EDGES[1]
        is_notice_candidate = is_short and not (has_dominant_tag or in_flow)
        rows.append(
            _BlockFeatures(
                roles=roles,
                nearest_roles=outline.nearest_roles[element],
                leaf_kind=_LEAF_GROUP_BY_TAG.get(tag, len(_LEAF_TAG_GROUPS)),
                length_class=bisect(_LENGTH_BIN_EDGES, len(text)),
                link_class=bisect(_LINK_DENSITY_BIN_EDGES, link_density),
                hint_class=hint_class,
                appendix_class=appendix_class,
                ends_sentence=ends_sentence,
                has_notice_word=is_notice_candidate
                and bool(_NOTICE_PATTERN.search(text)),
                is_advert_label=tag in ("div", "p")
                and bool(_AD_LABEL_PATTERN.fullmatch(text)),
                is_title_detail=bool(roles & ROLE_BITS["title"]) and not is_lead,
                is_plain=is_plain,
                outside_marked_content=has_marked_content
                and not roles & MAIN_CONTENT_MASK,
                plain_in_article=is_plain and element in outline.in_article,
                written_in_article=is_body_text and element in outline.in_article,
                outside_article=bool(outline.in_article)
                and element not in outline.in_article,
                in_core=element in outline.in_core,
                child_of_core=outline.containers[index] == outline.core,
                has_usual_tag=has_dominant_tag,
                in_story=in_story,
                plain_in_story=is_plain and in_story,
                in_flow=in_flow,
                outside_titled_story=bool(outline.headline) and not in_story,
                outside_h1_story=has_h1 and not in_story,
                in_boxed_appendix=bool(appendix_class)
                and not outline.appendices[index].reads_on,
                is_headline=index in outline.headline,
                before_headline=any(index < headline for headline in outline.headline),
                is_first=index == 0,
                is_last=index == len(blocks) - 1,
            )
        )
    containers = outline.containers
    return rows, [
        current == previous for current, previous in zip(containers, [-1, *containers])
    ]


def build_block_chains(pages: Sequence[Page]) -> ChainBatch:
    """Build one CRF chain per page, with one binary feature vector per leaf block."""
    page_features = [_extract_block_features(page) for page in pages]
    raw_features = np.array(
        [row for rows, _ in page_features for row in rows], np.int64
    )
    columns = np.hsplit(
        raw_features.reshape(-1, len(_BlockFeatures._fields)),
        len(_BlockFeatures._fields),
    )
    (
        roles,
        nearest_roles,
        leaf_kind,
        length_class,
        link_class,
        hint,
        appendix,
        *flags,
    ) = columns
    role_bits = np.array(list(ROLE_BITS.values()))
    features = (
        roles & role_bits > 0,
        nearest_roles & role_bits > 0,
        leaf_kind == np.arange(len(_LEAF_TAG_GROUPS) + 1),
        length_class == np.arange(len(_LENGTH_BIN_EDGES) + 1),
        link_class == np.arange(len(_LINK_DENSITY_BIN_EDGES) + 1),
        hint == np.arange(1, _N_HINT_CLASSES),
        appendix == np.arange(1, _N_HINT_CLASSES),
        *flags,
    )
    transition_types = np.array(
        [transition for _, transitions in page_features for transition in transitions],
        np.int64,
    )
    offsets = sizes_to_offsets(np.array([len(page.blocks) for page in pages], np.int64))
    return ChainBatch(np.hstack(features, dtype=float), transition_types, offsets)
