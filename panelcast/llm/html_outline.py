"""Analyze page structure: inherited element roles, sections and the location of the main content.

This module does not filter content. It only provides the signals used to build model features.
"""

import re
from collections import Counter
from collections.abc import Iterator
from itertools import compress, count
from typing import NamedTuple

from panelcast.llm.html_blocks import HEADINGS, Block, Element, Page
from panelcast.llm.html_roles import (
    ROLE_BITS,
    BOILERPLATE_MASK,
    MAIN_CONTENT_MASK,
    ElementRoles,
    claim,
)

# Leaf tags that mark up authored text, as opposed to generic containers holding bare text.
TEXT_TAGS = HEADINGS.union(
    "blockquote caption dd dt figcaption footer li p pre summary td th".split()
)
# Roles that do not indicate boilerplate inside these elements: a footer in a blockquote is an
# attribution, and a comment in a code listing is part of the code.
_HEADER_FOOTER_MASK = ROLE_BITS["header"] | ROLE_BITS["footer"]
_LOCAL_ROLES = {
    **dict.fromkeys(
        ("blockquote", "figure"), _HEADER_FOOTER_MASK | ROLE_BITS["extras"]
    ),
    **dict.fromkeys(("code", "pre"), BOILERPLATE_MASK - ROLE_BITS["hidden"]),
}

# Headings of sections that follow an article. Matches in the "open" group are ambiguous because
# they can also be section headings within an article.
_APPENDIX_TITLE_PATTERN = re.compile(
    r"""(?: (?P<open> discussion | related[ ](?!articles|content|links|news|posts|stories)\w+
                    | replies | responses )
          | (?:\d+|no|one)[ ](?:comments?|repl(?:y|ies)|responses?|thoughts?)(?:[ ](?:on|to)[ ].*)?
          | (?:(?:reader|user)s?'?[ ])? (?:comments?|discussion|replies|responses) (?:[ ]\(\d+\))?
          | (?:add|leave|post)[ ]a[ ](?:comment|reply|response) | join[ ]the[ ]\w+
          | related(?:[ ]\w+)? | more[ ]from[ ].* | read[ ](?:more|next) | you[ ]\w+[ ]also[ ]like
          | about[ ]the[ ]author | newsletter | share[ ]this.* | subscribe(?:[ ]to[ ]our[ ].*)?
        ):?""",
    re.I | re.X,
)
_ID_ATTRIBUTE_PATTERN = re.compile(r"""\sid\s*=\s*(?:"[^"]*"|'[^']*'|\S+)""", re.I)
# Weight given to suspected boilerplate when scoring main content candidates.
_SUSPECT_TEXT_WEIGHT = 0.05


def non_link_length(block: Block) -> float:
    """Return the number of characters in a block that are outside links."""
    return len(block.text) * (1 - block.link_share)


class Appendix(NamedTuple):
    """The blocks under a trailing section heading such as "Comments".

    ``is_open`` is true if the heading is ambiguous and could belong to the article. ``reads_on`` is
    true if the section is mostly plain paragraphs rather than nested containers or links.
    """

    blocks: range
    is_open: bool
    reads_on: bool


class Outline:
    """Structural metadata for one page, indexed by element or block number.

    The core is the element with the highest non-link text score. The story extends the core to
    similar siblings and the headline. The article is the nearest ``article`` or ``main`` element
    enclosing the core.
    """

    def __init__(self, page: Page):
        self._elements, self._blocks = elements, blocks = page.elements, page.blocks
        self.leaves = [elements[elements[block.element].block] for block in blocks]
        self.containers = [elements[leaf.parent].block for leaf in self.leaves]
        self._measure_elements()
        self.claims = list(self._find_claims())
        self._inherit()
        self.is_plain = [
            not self.roles[block.element] & BOILERPLATE_MASK for block in blocks
        ]
        self.appendices = {
            n: appendix for appendix in self._find_appendices() for n in appendix.blocks
        }

        titles = self._find_titles()
        self.core = self._find_core(titles)
        self.above_core, self.in_core = self._ancestors(self.core), self._descendants(
            self.core
        )
        body = self._widened(self.core)
        self.headline = self._find_headline(titles, self._descendants(body))
        headline_ancestors = self._ancestors(
            *(blocks[n].element for n in self.headline)
        )
        story = max(headline_ancestors & self._ancestors(body), default=body)
        self.in_story = self._descendants(story or body)
        article_ancestors = (
            n for n in self._ancestors(body) if elements[n].tag in ("article", "main")
        )
        self.in_article = (
            self._descendants(article)
            if (article := max(article_ancestors, default=0))
            else ()
        )

    def _ancestors(self, *element_indices: int) -> set[int]:
        ancestors = set()
        for index in element_indices:
            while index not in ancestors:
                ancestors.add(index)
                index = self._elements[index].parent
        return ancestors

    def _descendants(self, root: int) -> set[int]:
        descendants = {root}
        for element in self._elements[root + 1 :]:
            if element.parent not in descendants:
                break
            descendants.add(element.number)
        return descendants

    def _measure_elements(self) -> None:
        """Compute each element's block range and its total, non-link and plain paragraph lengths."""
        n_elements = len(self._elements)
        starts, ends = self._firsts, self._ends = [len(self._blocks)] * n_elements, [
            0
        ] * n_elements
        self._chars, self._prose, self._unboxed = ([0.0] * n_elements for _ in range(3))
        for block_index, (block, leaf) in enumerate(zip(self._blocks, self.leaves)):
            starts[block.element] = min(starts[block.element], block_index)
            ends[block.element] = block_index + 1
            self._chars[block.element] += len(block.text)
            self._prose[block.element] += non_link_length(block)
            self._unboxed[block.element] += non_link_length(block) * (
                leaf.tag in TEXT_TAGS
            )
        for element in self._elements[:0:-1]:
            child, parent = element.number, element.parent
            starts[parent] = min(starts[parent], starts[child])
            ends[parent] = max(ends[parent], ends[child])
            self._chars[parent] += self._chars[child]
            self._prose[parent] += self._prose[child]
            self._unboxed[parent] += (
                0 if self._is_box(element) else self._unboxed[child]
            )

    def _is_box(self, element: Element) -> bool:
        """Return whether an element is a standalone container, such as a comment or teaser wrapper."""
        n_blocks = self._ends[element.number] - self._firsts[element.number]
        return element.tag in ("article", "div") or element.tag == "li" and n_blocks > 1

    def _heading_of(self, element: Element) -> str:
        first = self._firsts[element.number]
        needs_heading = element.attributes and self._ends[element.number]
        return (
            self._blocks[first].text
            if needs_heading and self.leaves[first].tag in HEADINGS
            else ""
        )

    def _data_tables(self) -> set[int]:
        """Return the tables that have their own header cells, as opposed to layout tables."""
        nearest_table = [0]
        for element in self._elements[1:]:
            nearest_table.append(
                element.number
                if element.tag == "table"
                else nearest_table[element.parent]
            )
        return {nearest_table[x.number] for x in self._elements if x.tag == "th"} - {0}

    def _find_claims(self) -> Iterator[ElementRoles]:
        """Yield each element's declared roles, excluding those that do not apply in its context."""
        tables = self._data_tables()
        ignore_masks = [0] * len(self._elements)
        for x in self._elements:
            declared = claim(x.tag, x.attributes, self._heading_of(x))
            parent_mask = ignore_masks[x.parent]
            ignore_masks[x.number] = parent_mask | _LOCAL_ROLES.get(
                x.tag, _HEADER_FOOTER_MASK * (x.number in tables)
            )
            yield (
                ElementRoles(declared.roles & ~parent_mask, False, False)
                if parent_mask
                else declared
            )

    def reads_on(self, element_index: int) -> bool:
        """Return whether an element is mostly plain paragraphs, not nested containers or links."""
        return self._unboxed[element_index] > 0.6 * self._chars[element_index]

    def _inherit(self) -> None:
        """Propagate roles down the tree and record each element's nearest roles, hint and container.

        An element with most of the non-link text is not boilerplate if it contains the title or is
        the ``article``, regardless of its declared roles. A header inside an article or section is
        treated as its title.
        """
        elements = self._elements
        title_ancestors = self._ancestors(
            *(x.number for x in elements if x.tag in ("h1", "main"))
        )
        self.roles, self.nearest_roles, self.hints, self.boxes = [0], [0], [0], [0]
        for element, (own_roles, has_hint, _) in zip(elements[1:], self.claims[1:]):
            index, parent = element.number, element.parent
            is_article = (
                element.tag == "article" and not own_roles & ROLE_BITS["comments"]
            )
            if (index in title_ancestors or is_article) and 2 * self._prose[
                index
            ] > self._prose[0]:
                own_roles = (
                    own_roles & (MAIN_CONTENT_MASK | ROLE_BITS["header"])
                    | ROLE_BITS["article"] * is_article
                )
            is_nested = (
                self.roles[parent] & ROLE_BITS["article"]
                or elements[parent].tag == "section"
            )
            if own_roles == ROLE_BITS["header"] and (
                is_nested or element.tag in HEADINGS
            ):
                own_roles = ROLE_BITS["title"]
            self.roles.append(own_roles | self.roles[parent])
            self.nearest_roles.append(own_roles or self.nearest_roles[parent])
            self.hints.append(index if has_hint else self.hints[parent])
            self.boxes.append(index if self._is_box(element) else self.boxes[parent])

    def _find_appendices(self) -> Iterator[Appendix]:
        """Yield trailing sections such as comments or related links.

        Each ends with the element enclosing its heading, or at the next heading of the same or a
        higher level.
        """
        end = 0
        for start, (block, leaf) in enumerate(zip(self._blocks, self.leaves)):
            title_match = (
                start >= end
                and leaf.tag in HEADINGS
                and _APPENDIX_TITLE_PATTERN.fullmatch(block.text)
            )
            if not title_match:
                continue
            container = leaf.parent
            if self._ends[container] - self._firsts[container] == 1:
                container = self._elements[container].parent
            end, total_chars, plain_chars = start + 1, 0, 0
            while end < self._ends[container]:
                next_block = self._blocks[end]
                tag = self.leaves[end].tag
                is_top_level = self.boxes[next_block.element] <= container
                if (
                    is_top_level
                    and tag in HEADINGS
                    and tag <= leaf.tag
                    and not next_block.link_share
                ):
                    break
                total_chars += len(next_block.text)
                plain_chars += non_link_length(next_block) * (
                    is_top_level or self.containers[end] == container
                )
                end += 1
            yield Appendix(
                range(start, end),
                bool(title_match["open"]),
                plain_chars > 0.6 * total_chars,
            )

    def _find_titles(self) -> list[int]:
        """Return the indices of the ``h1`` and ``h2`` blocks outside site boilerplate."""

        def is_title(block: Block, leaf: Element) -> bool:
            roles = self.roles[block.element]
            is_content = (
                not roles & BOILERPLATE_MASK & ~ROLE_BITS["header"]
                if roles & MAIN_CONTENT_MASK
                else not roles
            )
            return (
                leaf.tag in ("h1", "h2")
                and is_content
                and (roles & MAIN_CONTENT_MASK or block.link_share < 1)
            )

        return list(compress(count(), map(is_title, self._blocks, self.leaves)))

    def _credit(self, block_index: int) -> float:
        block = self._blocks[block_index]
        appendix = self.appendices.get(block_index)
        hint = self.hints[block.element]
        is_suspect = appendix and not (appendix.is_open and appendix.reads_on)
        is_suspect = (
            is_suspect or hint and not (self.claims[hint].roles or self.reads_on(hint))
        )
        weight = 3 if self.roles[block.element] & MAIN_CONTENT_MASK else 1
        return non_link_length(block) * (_SUSPECT_TEXT_WEIGHT if is_suspect else weight)

    def _find_core(self, titles: list[int]) -> int:
        """Return the element with the highest content score.

        Each block adds its score to its container and half of it to the container's parent.
        Elements next to an ``h1`` are boosted.
        """
        scores = Counter()
        for index, container in compress(enumerate(self.containers), self.is_plain):
            scores[container] += (score := self._credit(index))
            scores[self._elements[container].parent] += score / 2
        h1_containers = {
            self.containers[n] for n in titles if self.leaves[n].tag == "h1"
        }
        for index in scores:
            if index in h1_containers or self._elements[index].parent in h1_containers:
                scores[index] *= 5
        return max(scores, key=scores.get, default=0)

    def _widened(self, element_index: int) -> int:
        """Return the parent if the element has similar sibling sections, else the element itself."""

        def get_sibling_key(element: Element) -> tuple:
            first_tag = self.leaves[self._firsts[element.number]].tag
            attrs = (
                _ID_ATTRIBUTE_PATTERN.sub(" id", element.attributes)
                if first_tag == "h2"
                else element.attributes
            )
            return element.parent, element.tag, element.tag == "section" or attrs

        target = self._elements[element_index]
        is_article_part = (
            target.tag == "article"
            and self.leaves[self._firsts[element_index]].tag != "h1"
        )
        others = (
            self._elements[n]
            for n in {*compress(self.containers, self.is_plain)} - {element_index}
        )
        is_repeated = (
            is_article_part or target.tag in ("div", "section")
        ) and get_sibling_key(target) in map(get_sibling_key, others)
        return target.parent if is_repeated else element_index

    def _find_headline(self, titles: list[int], body: set[int]) -> list[int]:
        """Return the body's first ``h1``, falling back to a preceding title with no menu in between."""
        body_blocks = [
            n for n, block in enumerate(self._blocks) if block.element in body
        ]
        if not body_blocks:
            return []
        first, last = body_blocks[0], body_blocks[-1]
        if body_h1s := [
            n for n in titles if first <= n <= last and self.leaves[n].tag == "h1"
        ]:
            return body_h1s[:1]

        def is_menu(block: Block) -> bool:
            is_metadata = self.roles[block.element] & (
                ROLE_BITS["extras"] | ROLE_BITS["title"]
            )
            return block.link_share >= 0.9 and not is_metadata

        last_menu = next(
            (n for n in reversed(range(first)) if is_menu(self._blocks[n])), 0
        )
        preceding_titles = [n for n in titles if last_menu <= n <= first]
        return [n for n in preceding_titles if self.leaves[n].tag == "h1"][
            -1:
        ] or preceding_titles[-1:]
