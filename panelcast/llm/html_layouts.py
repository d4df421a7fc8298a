"""Generate synthetic training pages for the default extraction model from common site layouts.

The text is filler, since the model does not use its meaning. The markup varies: each page region is
a semantic element, a ``div`` with a descriptive name, or a ``div`` with an opaque name.

Articles also include content that resembles boilerplate, such as a section titled "Related work" or
one named "side-effects". Without these examples the model would learn those words as hard rules.
"""

from collections.abc import Iterator
from random import Random

from panelcast.llm.html_roles import ROLES

_FILLER_WORDS = "a about all and city for from had in light more of over report that the to was".split()
_NOTICES = (
    "We use cookies.",
    "Subscribe to our newsletter.",
    "Advertisement",
    "Sponsored",
)
# Per-site weights for marking regions by semantic tag, by name, or not at all. Fully unmarked sites
# are the hardest case, so they are listed twice to oversample them.
_STYLE_WEIGHTS = (
    (8, 2, 0),
    (0, 1, 0),
    (3, 3, 1),
    (1, 0, 1),
    (0, 1, 1),
    (0, 0, 1),
    (0, 0, 1),
)
_OPAQUE_NAME_PREFIX = "box-"
_APPENDIX_TITLES = (
    "Comments",
    "3 Comments",
    "Leave a reply",
    "Responses",
    "Discussion",
)
_TEASER_TITLES = ("Related posts", "Related topics", "Read next")
# Article headings and short lines that resemble boilerplate.
_MISLEADING_HEADINGS = (
    "Discussion",
    "Related work",
    "Responses",
    "Cookies",
    "Copyright",
    "Search",
)
_MISLEADING_LINES = ("cookies", "share the", "privacy", "sign up for", "copyright in")
_AMBIGUOUS_NAMES = [
    word for markers in ROLES.values() for word in markers.everyday.split()
]


class _PageGenerator:
    """Generates one page and records which of its blocks belong to the article."""

    def __init__(self, seed: int):
        self._random = Random(seed)
        self._style_weights = self._pick(*_STYLE_WEIGHTS)
        self._paragraph_tag = self._pick("p", "p", "p", "p", "p", "div")
        self._has_table_layout = self._random.random() < 0.2
        self.article: list[str] = []

    def _pick(self, *options):
        return self._random.choice(options)

    def _sometimes(self, probability: float, generate) -> str:
        return generate() if self._random.random() < probability else ""

    def _several(self, min_count: int, max_count: int, generate) -> str:
        return "".join(
            generate() for _ in range(self._random.randint(min_count, max_count))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(
                _FILLER_WORDS, k=self._random.randint(min_words, max_words)
            )
        )

    def _prose(self) -> str:
        return self._words(
            *self._pick((1, 4), (4, 15), (15, 50), (40, 140))
        ) + self._pick(*"....s")

    def _part(self, role: str, inner_html: str) -> str:
        tags, *keywords = (text.split() for text in ROLES[role])
        style = self._random.choices(
            ("semantic", "named", "plain"), self._style_weights
        )[0]
        is_main = role in ("article", "content")
        topic_class = self._sometimes(0.15 * is_main, self._misleading_name)
        if style == "semantic" and tags:
            tag = self._pick(*tags)
            return f'<{tag} class="{topic_class}">{inner_html}</{tag}>'
        class_name = self._pick(*sum(keywords, []) or ROLES["content"].jargon.split())
        class_name = self._pick(
            class_name,
            class_name,
            class_name,
            f"{class_name}-wrapper",
            f"vendor-{class_name}",
        )
        if style == "plain":
            class_name = f"{_OPAQUE_NAME_PREFIX}{self._random.randrange(1000)}"
            if self._has_table_layout:
                return f'<table><tr><td class="{class_name}">{inner_html}</td></tr></table>'
        return f'<div class="{class_name} {topic_class}">{inner_html}</div>'

    def _misleading_name(self) -> str:
        return (
            f"{self._pick(*_AMBIGUOUS_NAMES)}-{self._pick('city', 'light', 'report')}"
        )

    def _loose(self, text: str) -> str:
        return self._pick(text, text, f"<p>{text}</p>", f"<div>{text}</div>")

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a> '

    def _links(self, max_words: int = 3) -> str:
        list_items = self._several(2, 6, lambda: f"<li>{self._link(max_words)}</li>")
        return self._pick(f"<ul>{list_items}</ul>", self._several(2, 6, self._link))

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _header(self) -> str:
        site_name = self._pick(self._link(), self._link(), self._words(1, 3))
        site_title = self._pick(f"<h1>{site_name}</h1>", self._loose(self._words(1, 8)))
        return self._part("header", site_title + self._sometimes(0.5, self._menu))

    def _footer(self) -> str:
        copyright_notice = self._loose(
            self._pick("© ", "Copyright ", "") + self._prose()
        )
        return self._part(
            "footer", self._sometimes(0.5, self._links) + copyright_notice
        )

    def _teaser(self) -> str:
        tag = self._pick("article", "div")
        return f"<{tag}><h3>{self._link(8)}</h3><p>{self._words(5, 25)}.</p></{tag}>"

    def _sidebar(self) -> str:
        title = self._sometimes(0.6, lambda: f"<h3>{self._words(1, 3)}</h3>")
        teasers = self._several(1, 3, self._teaser)
        inner_html = self._pick(self._links(9), teasers, self._loose(self._prose()))
        return self._part("sidebar", title + inner_html)

    def _teasers(self) -> str:
        inner_html = self._pick(self._links(9), self._several(1, 3, self._teaser))
        section_html = f"<h3>{self._pick(*_TEASER_TITLES)}</h3>{inner_html}"
        return self._pick(
            self._part("sidebar", section_html), f"<section>{section_html}</section>"
        )

    def _insert(self) -> str:
        """Generate an ad, notice or other short boilerplate that may interrupt the article."""
        role = self._pick(
            "advert", "advert", "notice", "form", "extras", "sidebar", "hidden"
        )
        text = self._pick(
            self._pick(*_NOTICES), self._words(3, 25) + ".", self._link(9)
        )
        text += self._sometimes(0.4, self._link)
        template = self._part(role, "{}")
        return template.format(
            text if _OPAQUE_NAME_PREFIX in template else self._loose(text)
        )

    def _comment(self) -> str:
        tag = self._pick("article", "div", "div", "li")
        text = self._loose(self._prose())
        text = self._pick(text, text, f'<div class="text">{text}</div>')
        author = self._pick("", self._link(), self._words(1, 3))
        return f"<{tag}><div>{author}</div>{text}</{tag}>"

    def _comments(self) -> str:
        title = self._pick(*_APPENDIX_TITLES)
        tag = self._pick("h2", "h3")
        heading = f"<{tag}>{title}</{tag}>"
        items = self._several(1, 6, self._comment)
        if "Comments" in title and self._random.random() < 0.4:
            items = self._several(1, 4, lambda: f"<p>{self._prose()}</p>")
            return self._pick(heading + items, f"<section>{heading}{items}</section>")
        container = self._part(
            "comments", self._sometimes(0.6, lambda: heading) + items
        )
        return self._pick(
            container, container, f'<section id="{title}">{heading}{items}</section>'
        )

    def _kept(self, tag: str, text: str, link: str = "") -> str:
        self.article.append(f"{link} {text}".strip())
        return (
            f'<{tag}><a href="/">{link}</a> {text}</{tag}>'
            if link
            else f"<{tag}>{text}</{tag}>"
        )

    def _paragraph(self) -> str:
        text = self._prose()
        link = self._sometimes(
            0.25 if len(text) > 30 else 0.03, lambda: self._words(1, 5)
        )
        return self._kept(self._paragraph_tag, text, link)

    def _rich_block(self) -> str:
        template, item_tag, max_items, max_words = self._pick(
            ("{}", "h2", 1, 8),
            ("{}", "h3", 1, 8),
            ("{}", "pre", 1, 30),
            ("{}", "blockquote", 1, 40),
            ("<blockquote>{}</blockquote>", "p", 2, 40),
            ("<ul>{}</ul>", "li", 5, 20),
            ("<ol>{}</ol>", "li", 5, 4),
            ("<table><tr>{}</tr></table>", "td", 4, 8),
            ("<figure><img>{}</figure>", "figcaption", 1, 12),
        )

        def generate_item() -> str:
            prefix = self._sometimes(0.15, lambda: self._pick(*_MISLEADING_LINES) + " ")
            return self._kept(item_tag, prefix + self._words(1, max_words))

        block_html = template.format(self._several(1, max_items, generate_item))
        return self._pick(*[block_html] * 5, f"<div>{block_html}</div>")

    def _references(self) -> str:
        return f"<ul>{self._several(1, 4, lambda: self._kept('li', '', self._words(2, 12)))}</ul>"

    def _passage(self) -> str:
        extras = self._sometimes(0.25, self._rich_block) + self._sometimes(
            0.12, self._insert
        )
        extras += self._sometimes(0.02, lambda: "<p>Advertisement</p>")
        return extras + self._paragraph() + self._sometimes(0.03, self._references)

    def _heading(self) -> str:
        misleading = self._pick(*_MISLEADING_HEADINGS), self._misleading_name().replace(
            "-", " "
        )
        return self._pick(*misleading, self._words(1, 6), self._words(1, 6))

    def _section(self, template: str, heading: str) -> str:
        """Generate an article section. Its wrapper's ``id`` may be derived from the heading."""
        has_heading = (
            template == "{1}" or heading == "Comments" or self._random.random() < 0.8
        )
        heading_html = self._kept("h2", heading) if has_heading else ""
        section_id = (
            heading.replace(" ", "-") if has_heading else self._misleading_name()
        )
        return template.format(
            section_id, heading_html + self._several(1, 4, self._passage)
        )

    def _body(self) -> str:
        if self._random.random() < 0.55:
            return self._several(1, self._pick(2, 6, 12), self._passage)
        id_templates = '<section id="{0}">{1}</section>', '<div id="{0}">{1}</div>'
        template = self._pick(
            "{1}", "{1}", "<section>{1}</section>", id_templates[0], *id_templates
        )
        headings = [self._heading() for _ in range(self._random.randint(2, 4))]
        if template != id_templates[1] and self._random.random() < 0.2:
            headings[:2] = "Comments", self._words(1, 6)
        intro = self._several(0, 2, self._passage)
        return intro + "".join(self._section(template, heading) for heading in headings)

    def _headline(self) -> str:
        return self._kept(self._pick(*["h1"] * 6, "h2"), self._words(1, 12))

    def _byline(self) -> str:
        return self._part("extras", self._words(1, 4) + self._link())

    def _title_box(self, title: str) -> str:
        lead = self._sometimes(0.4, lambda: self._kept("p", self._words(6, 30) + "."))
        date = self._sometimes(0.5, lambda: self._loose(self._words(2, 6)))
        return self._pick(
            "<header>{}</header>", '<div class="post-header">{}</div>'
        ).format(title + lead + date)

    def _story(self) -> str:
        title = self._sometimes(0.9, self._headline) + self._sometimes(
            0.3, self._byline
        )
        template = self._part("article", "{1}")
        layout = template.replace("{1}", "{0}{1}")
        random_value = self._random.random()
        if template.startswith(("<article", "<main")) and random_value < 0.4:
            title = self._title_box(title)
        elif _OPAQUE_NAME_PREFIX not in template and random_value > 0.85:
            layout = "{0}" + template
        body = self._body() + self._sometimes(0.15, self._rich_block)
        body = self._pick(body, body, self._part("content", body))
        generate_trailer = self._pick(
            self._insert, self._footer, self._menu, self._comments, self._teasers
        )
        return layout.format(title, body + self._sometimes(0.4, generate_trailer))

    def page(self) -> str:
        """Generate the full page. A few pages contain only the article or a single paragraph."""
        if self._random.random() < 0.08:
            return self._pick(self._story, self._body, self._paragraph)()
        top = [
            self._sometimes(0.6, generate)
            for generate in (self._header, self._menu, self._insert)
        ]
        main = self._sometimes(0.2, self._menu) + self._story()
        main += self._sometimes(0.2, self._insert) + self._sometimes(
            0.15, self._teasers
        )
        main += self._sometimes(0.4, self._comments)
        main = self._pick(main, main, self._part("article", main))
        columns = [main, self._sometimes(0.6, self._sidebar)]
        self._random.shuffle(columns)
        template = self._pick("{}", "<div>{}</div>", self._part("content", "{}"))
        middle = template.format("".join(columns))
        bottom = self._sometimes(0.6, self._footer) + self._sometimes(0.3, self._insert)
        return f"<html><body>{''.join(top)}{middle}{bottom}</body></html>"


def generate_labelled_pages(seeds: range) -> Iterator[tuple[str, str]]:
    """Yield an (HTML, main text) pair for each seed."""
    for seed in seeds:
        generator = _PageGenerator(seed)
        yield generator.page(), "\n\n".join(generator.article)
