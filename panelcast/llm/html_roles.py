"""Infer an element's page roles from its tag and attributes, separating strong and weak signals.

Keywords such as "sidebar" are unambiguous. Common words such as "side" or "legal" assign a role
only when they appear alone or with other layout words; in "side-effects" they are only a hint. A
name that just repeats the element's own heading is also only a hint.
"""

import re
from functools import lru_cache, reduce
from operator import or_
from typing import NamedTuple


class RoleSignals(NamedTuple):
    """The tags and class, id or role keywords that indicate a role.

    ``jargon`` keywords are unambiguous, while ``everyday`` keywords depend on context.
    """

    tags: str
    jargon: str
    everyday: str


ROLES = {
    "article": RoleSignals("article main", "", ""),
    "content": RoleSignals(
        "", "article body content entry main post prose story text", ""
    ),
    "title": RoleSignals("hgroup", "", ""),
    "header": RoleSignals(
        "header", "hdr header masthead topbar", "banner branding head logo"
    ),
    "menu": RoleSignals(
        "menu nav",
        "breadcrumb breadcrumbs nav navbar pagination toc",
        "links menu navigation",
    ),
    "footer": RoleSignals(
        "footer", "colophon contentinfo footer ftr", "bottom copyright foot legal"
    ),
    "sidebar": RoleSignals(
        "aside",
        "aside sidebar widget",
        "complementary popular recommended related side",
    ),
    "notice": RoleSignals(
        "dialog",
        "dialog gdpr modal overlay popup",
        "alert consent cookie cookies notice",
    ),
    "advert": RoleSignals(
        "",
        "ad ads adsbygoogle adv advert advertisement adverts promo sponsored",
        "sponsor",
    ),
    "form": RoleSignals("form", "newsletter signup subscribe", "form login search"),
    "comments": RoleSignals(
        "",
        "comment comments disqus",
        "discussion replies reply respond responses thread",
    ),
    "extras": RoleSignals(
        "address", "byline toolbar", "author meta share sharing social tags"
    ),
    "hidden": RoleSignals("", "", "hidden"),
}
# Words that only describe an element's container type or position.
LAYOUT_WORDS = frozenset("""
    area bar bio block box button buttons card col column container global icons info inner item
    left list module outer page panel posts primary right row secondary section site slot top unit
    wrap wrapper
    """.split())

ROLE_BITS = {role: 1 << index for index, role in enumerate(ROLES)}
MAIN_CONTENT_MASK = ROLE_BITS["article"] | ROLE_BITS["content"] | ROLE_BITS["title"]
BOILERPLATE_MASK = sum(ROLE_BITS.values()) - MAIN_CONTENT_MASK

_TAG_ROLES, _JARGON_ROLES, _EVERYDAY_ROLES = (
    {
        word: ROLE_BITS[role]
        for role, words in zip(ROLES, column)
        for word in words.split()
    }
    for column in zip(*ROLES.values())
)
_KNOWN_WORDS = LAYOUT_WORDS.union(_JARGON_ROLES, _EVERYDAY_ROLES)

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAMING_ATTRIBUTES = ("class", "id", "itemprop", "role")
# Modifier classes do not indicate a role: "has-sidebar", "tag-social" and "text-center" describe
# the page or a style, and "hidden-xs" or "hidden md:block" only control responsive visibility.
_MODIFIER_PATTERN = re.compile(
    r"""(?<![\w-])
        (?: (?:border|category|has|margin|no|overflow|padding|tag|text|(?:\w+-)?with) - [\w-]*
          | bottom-\d\S*
          | hidden-(?:xs|sm|md|lg|xl|mobile|phone|print|tablet)\b[\w-]*
          | hidden(?=\s.{0,200}?\b(?:sm|md|lg|xl):(?:block|flex|grid|inline|table))
          | (?:sm|md|lg|xl|dark|empty|print):\S+ )""",
    re.S | re.X,
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())


class ElementRoles(NamedTuple):
    """An element's role bitmask, and whether its names hint at boilerplate or repeat its heading."""

    roles: int
    has_hint: bool
    echoes_heading: bool


def _words(text: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD_PATTERN.findall(text)}


def _lookup_role_mask(words: set[str], roles_by_word: dict[str, int]) -> int:
    return reduce(or_, (roles_by_word.get(word, 0) for word in words), 0)


def _parse_attributes(attributes: str) -> dict[str, str]:
    """Parse an attribute string into a dict, keeping the first value of duplicate attributes."""
    matches = reversed(_ATTRIBUTE_PATTERN.findall(attributes))
    return {name.lower(): "".join(value_groups) for name, *value_groups in matches}


def _is_hidden(attrs: dict[str, str]) -> bool:
    """Return whether an element is hidden. Collapsed "until-found" sections count as visible."""
    return (
        attrs.get("hidden", "until-found") != "until-found"
        or attrs.get("aria-hidden", "").lower() == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )


@lru_cache(maxsize=4096)
def claim(tag: str, attributes: str, heading: str = "") -> ElementRoles:
    """Infer an element's roles from its tag, attributes and opening heading.

    Boilerplate roles take precedence in names like "post-footer" or "main-menu", but "post-header"
    is the article title. A subheading's id is a link anchor, so it is assumed to repeat the heading.
    """
    attrs = _parse_attributes(attributes)
    roles = _TAG_ROLES.get(tag, 0) | ROLE_BITS["hidden"] * _is_hidden(attrs)
    has_hint = repeats_heading = has_article_keyword = False
    for attribute in _NAMING_ATTRIBUTES:
        is_anchor = attribute == "id" and tag in _SUBHEADINGS
        for words in map(
            _words, _MODIFIER_PATTERN.sub("", attrs.get(attribute, "")).split()
        ):
            strong_roles = _lookup_role_mask(words, _JARGON_ROLES)
            weak_roles = _lookup_role_mask(words, _EVERYDAY_ROLES)
            weak_roles |= strong_roles & BOILERPLATE_MASK
            matches_heading = bool(weak_roles) and (
                is_anchor or words <= _words(heading)
            )
            if matches_heading and (attribute == "id" or tag == "section"):
                strong_roles = 0
            elif all(word in _KNOWN_WORDS or len(word) < 3 for word in words):
                strong_roles |= weak_roles
            roles |= strong_roles
            has_hint |= bool(weak_roles & ~strong_roles)
            repeats_heading |= matches_heading
            has_article_keyword |= not words.isdisjoint(
                ("article", "entry", "post", "section", "story")
            )
    if has_article_keyword and roles & BOILERPLATE_MASK == ROLE_BITS["header"]:
        roles = ROLE_BITS["title"]
    return ElementRoles(roles & BOILERPLATE_MASK or roles, has_hint, repeats_heading)
