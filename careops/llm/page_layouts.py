"""Training data for the block classifier, generated without manual labelling.

Pages that mark their article with ``<article>`` or ``<main>`` are labelled from their markup. Their texts also fill
random layouts, with or without semantic tags and class names, so the classifier generalizes to pages without them.
"""

import html
import re
from random import Random

from careops.llm.html_blocks import Block, Element, parse_blocks, get_ancestor_ranges

# The tags and class names that sites commonly use for each page section.
PAGE_SECTIONS = {
    "article": ("article main", "article body content entry main page post story text"),
    "header": ("header", "banner brand header logo masthead top topbar"),
    "menu": (
        "nav",
        "breadcrumb breadcrumbs links menu nav navbar navigation pager pagination tabs",
    ),
    "notice": (
        "dialog",
        "alert consent cookie cookies dialog gdpr modal notice overlay popup",
    ),
    "advert": (
        "aside",
        "ad ads advert advertisement adverts banner promo sponsor sponsored",
    ),
    "sidebar": (
        "aside",
        "aside complementary popular rail recommended related side sidebar teaser widget",
    ),
    "sharing": ("aside footer nav", "share sharing social tags toolbar"),
    "form": ("form", "form login newsletter search signup subscribe"),
    "comments": (
        "section",
        "comment comments discussion feedback replies reply responses thread",
    ),
    "footer": ("footer", "bottom colophon contentinfo copyright foot footer legal"),
}
# Class names that say nothing about their content.
NEUTRAL_CLASS_NAMES = "area block box col column container grid inner item layout list row section site wrap wrapper".split()

# Typical phrases for each boilerplate section.
BOILERPLATE_PHRASES = {
    "notice": (
        "We use cookies to improve your experience.",
        "By using this site you accept our privacy policy.",
    ),
    "advert": ("Advertisement", "Sponsored content", "Buy now and save"),
    "sidebar": ("Related articles", "Most read", "You may also like"),
    "form": ("Subscribe to our newsletter", "Sign in", "Your email address"),
    "comments": ("Comments", "Leave a reply", "Readers wrote"),
    "footer": (
        "© All rights reserved.",
        "Copyright",
        "Terms of use | Privacy | Contact",
    ),
}

_MAIN_TAGS = frozenset(PAGE_SECTIONS["article"][0].split())
_ARTICLE_CLASSES = frozenset((name,) for name in ("article", "entry", "post", "story"))
_BOILERPLATE_TAGS = frozenset({"aside", "dialog", "footer", "form", "nav"})
_BOILERPLATE_WORDS = frozenset(
    name
    for section, (_, names) in PAGE_SECTIONS.items()
    if section != "article"
    for name in names.split()
)
_MODIFIER_PREFIXES = ("has", "no", "with")
# Words that qualify a section name in a class such as ``ad-slot``, and words that only indicate a topic or style.
_CLASS_QUALIFIERS = (
    "block global holder list main module panel post section slot wrap wrapper".split()
)
_TAXONOMY_PREFIXES = "about channel genre keyword label layout rubric style template theme variant".split()

# The marker shared by all boilerplate sections, and a weaker one for classes that only contain a boilerplate word.
FURNITURE, HINT = "(furniture)", "(hint)"
# Per-site probabilities that a section gets a semantic tag and a semantic class name.
_MARKUP_PROFILES = [(1, 0.3), (1, 1), (0.5, 1), (0, 1), (0, 1), (0.3, 0.5), (0, 0)]
# Sentinel that prefixes main-content text in a synthetic page. It is stripped once the blocks are labelled.
_PLACEHOLDER_CHAR = "\N{OBJECT REPLACEMENT CHARACTER}"


def classify_element_role(
    element: Element, block_fraction: float, page_chars: int
) -> str:
    """Return an element's structural role in the page, which determines how to interpret its tag and class names.

    ``tag-legal`` is irrelevant on the element that contains the title and the article, as is ``has-sidebar`` on one
    that wraps the whole page. On an ordinary element, whose role is empty, the same words indicate boilerplate.
    """
    if block_fraction == 1:
        return "frame"
    is_article = element.tag in _MAIN_TAGS or not _ARTICLE_CLASSES.isdisjoint(
        element.classes
    )
    if element.has_title and (is_article or 4 * element.plain_chars > page_chars):
        return "lead"
    return (
        "story"
        if is_article
        else "bulk" if 2 * element.plain_chars > page_chars else ""
    )


def detect_boilerplate_marker(element: Element) -> str | None:
    """Return ``FURNITURE`` for a boilerplate tag or exact class match, ``HINT`` for a partial class match, else None."""
    matching_classes = [
        words
        for words in element.classes
        if _BOILERPLATE_WORDS.intersection(words) and words[0] not in _MODIFIER_PREFIXES
    ]
    if element.tag in _BOILERPLATE_TAGS or any(
        len(words) == 1 for words in matching_classes
    ):
        return FURNITURE
    return HINT if matching_classes else None


def label_blocks_from_markup(blocks: list[Block]) -> list[bool]:
    """Return whether the markup places each block inside the article and outside any boilerplate."""
    block_ranges = get_ancestor_ranges(blocks)
    in_article = {}
    in_boilerplate = {}
    for element, (start, end) in block_ranges.items():
        role = classify_element_role(
            element, (end - start) / len(blocks), next(iter(block_ranges)).plain_chars
        )
        marker = detect_boilerplate_marker(element)
        is_boilerplate = (
            marker is not None
            and role not in ("frame", "lead")
            and (role, marker) != ("story", HINT)
        )
        in_article[element] = (
            in_article.get(element.parent) or element.tag in _MAIN_TAGS
        )
        in_boilerplate[element] = in_boilerplate.get(element.parent) or is_boilerplate
    return [
        in_article[block.element] and not in_boilerplate[block.element]
        for block in blocks
    ]


class _PageGenerator:
    """Generates one random page. The rates of semantic tags and class names are fixed per page, as on a real site."""

    def __init__(self, rng: Random, texts: list[str]):
        self._random, self._texts = rng, texts
        self._tag_rate, self._name_rate = rng.choice(_MARKUP_PROFILES)

    def page(self) -> str:
        if self._chance(0.06):
            body = self._story()
        else:
            after_article = self._some(0.3, "sharing", "form", "advert") + self._some(
                0.4, "comments"
            )
            columns = [
                self._article() + after_article,
                self._some(0.5, "sidebar"),
                self._some(0.15, "menu"),
            ]
            self._random.shuffle(columns)
            top = self._some(0.6, "notice", "header", "menu", "advert")
            bottom = self._some(0.85, "footer")
            body = self._wrapped(
                self._grid([top], columns, [bottom]) + self._some(0.2, "notice")
            )
        if self._chance(0.1):
            body = self._random.choice(
                [
                    f"<form>{body}</form>",
                    f'<div class="sidebar-left nav-top">{body}</div>',
                ]
            )
        return (
            f'<html><body class="{self._remark()}">{body}</body></html>'
            if self._chance(0.8)
            else body
        )

    def _remark(self) -> str:
        """Occasionally return a modifier class for a page wrapper, such as ``has-sidebar``, otherwise an empty string."""
        section = self._random.choice(
            ["ads", "comments", "footer", "header", "menu", "nav", "sidebar"]
        )
        return (
            f"{self._random.choice(_MODIFIER_PREFIXES)}-{section}"
            if self._chance(0.1)
            else ""
        )

    def _grid(self, *rows: list[str]) -> str:
        if self._tag_rate == 0 and self._chance(0.35):
            table = "".join(
                f"<tr><td>{'</td><td>'.join(cells)}</td></tr>" for cells in rows
            )
            if self._chance(0.5):
                # Unwrap a cell's only div and move its attributes onto the cell.
                table = re.sub(
                    "<td><div([^>]*>(?:(?!</?div).)*)</div></td>", r"<td\1</td>", table
                )
            return f"<table>{table}</table>"
        return "".join(self._wrapped("".join(cells), self._remark()) for cells in rows)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _text(self, max_words: int = 200) -> str:
        words = self._random.choice(self._texts).split(maxsplit=max_words)
        return html.escape(
            " ".join(words[: self._random.randint(max_words // 3 + 1, max_words)])
        )

    def _some(self, probability: float, *sections: str, marked: bool = False) -> str:
        selected = [
            section
            for section in self._random.sample(sections, len(sections))
            if self._chance(probability)
        ]
        return "".join(self._container(section, marked) for section in selected)

    def _wrapped(self, content: str, modifier_class: str = "") -> str:
        for _ in self._times(3, 8) if self._chance(0.03) else ():
            content = f'<div class="{" ".join(self._random.sample(NEUTRAL_CLASS_NAMES, 5))}">{content}</div>'
        while self._chance(0.35):
            class_name = self._random.choice(
                [*NEUTRAL_CLASS_NAMES, "content", "main", "page"]
            )
            content = f'<div class="{class_name} {modifier_class}">{content}</div>'
        return content

    def _container(self, section: str, marked: bool = False) -> str:
        tags, class_names = (choices.split() for choices in PAGE_SECTIONS[section])
        tag = self._random.choice(tags) if self._chance(self._tag_rate) else "div"
        has_semantic_class = self._chance(self._name_rate) or (
            marked and tag in ("div", "section")
        )
        if section == "article":
            content = self._story() + self._some(
                0.2, "sharing", "comments", "footer", marked=True
            )
        elif (
            (has_semantic_class or tag not in ("div", "section"))
            and section != "header"
            and self._chance(0.3)
        ):
            # Hard negative: boilerplate that reads like the article and can only be identified by its markup.
            content = "".join(f"<p>{self._text()}</p>" for _ in self._times(1, 5))
        else:
            content = self._furniture(section)
        if (
            tag == "div"
            and not has_semantic_class
            and section in ("article", "menu", "footer")
            and self._chance(0.3)
        ):
            return f"<hr>{content}<hr>"
        class_name = self._random.choice(class_names)
        classes = [
            (
                self._compound(class_name, _CLASS_QUALIFIERS)
                if self._chance(0.5)
                else class_name
            )
        ] * has_semantic_class
        classes += self._random.sample(NEUTRAL_CLASS_NAMES, self._random.randint(0, 1))
        while section == "article" and self._chance(0.3):
            # An article is still main content when its topic is a boilerplate word, such as sharing or advertising.
            classes.append(
                self._compound(
                    self._random.choice(sorted(_BOILERPLATE_WORDS)), _TAXONOMY_PREFIXES
                )
            )
        return f'<{tag} class="{" ".join(classes)}">{self._wrapped(content)}</{tag}>'

    def _compound(self, word: str, qualifiers: list[str]) -> str:
        return "-".join(self._random.sample([word, self._random.choice(qualifiers)], 2))

    def _links(self, max_words: int) -> str:
        links = [f"<a>{self._text(max_words)}</a>" for _ in self._times(2, 7)]
        if self._chance(0.3):
            return " | ".join(links)
        list_tag, item_tag = self._random.choice(
            [("ul", "li"), ("ul", "li"), ("ol", "li"), ("div", "div"), ("div", "p")]
        )
        return f"<{list_tag}>{''.join(f'<{item_tag}>{link}</{item_tag}>' for link in links)}</{list_tag}>"

    def _furniture(self, section: str) -> str:
        if section in ("menu", "sharing"):
            return self._links(2)
        phrase = (
            self._random.choice(BOILERPLATE_PHRASES[section])
            if section in BOILERPLATE_PHRASES and self._chance(0.5)
            else self._text(4)
        )
        heading_tag = self._random.choice(
            ["h1", "h2", "div"] if section == "header" else ["h2", "h3", "h4", "div"]
        )
        title = f"<{heading_tag}>{phrase}</{heading_tag}>" if self._chance(0.7) else ""
        if section == "comments":
            return title + "".join(self._comment() for _ in self._times(1, 5))
        if section in ("header", "sidebar"):
            blurbs = "".join(
                f"<p>{self._text(40 if section == 'sidebar' else 10)}</p>"
                for _ in self._times(0, 2)
            )
            return title + blurbs + (self._links(8) if self._chance(0.7) else "")
        filler = self._text(25)
        text = self._random.choice(
            [phrase, filler, f"{phrase} {filler}", f"{filler} <a>{phrase}</a>"]
        )
        links = self._links(2)
        return self._random.choice(
            [
                text,
                f"<p>{text}</p>",
                f"{title}<p>{text}</p>",
                f"<p>{text}</p>{links}",
                links,
            ]
        )

    def _comment(self) -> str:
        author = self._random.choice(
            ["<b>{}</b> ", "<div><a>{}</a></div>", "<h4>{}</h4>"]
        ).format(self._text(2))
        tag = (
            "article"
            if self._chance(self._tag_rate / 3)
            else self._random.choice(["div", "div", "li"])
        )
        class_name = self._random.choice(
            ["comment", "comment-body", "comment-content"]
        ) * self._chance(self._name_rate)
        return f'<{tag} class="{class_name}">{author}<p>{self._text(60)}</p></{tag}>'

    def _passage(self, paragraph_tag: str) -> str:
        if self._chance(0.75):
            link = (
                f" <a>{self._text(3)}</a> {self._text(30)}" if self._chance(0.2) else ""
            )
            return f"<{paragraph_tag}>{_PLACEHOLDER_CHAR}{self._text(self._random.choice([3, 20, 200, 200, 200]))}{link}</{paragraph_tag}>"
        outer_template, item_template, max_words, max_items = self._random.choice(
            [
                ("{}", "<h2>{}</h2>", 8, 1),
                ("{}", "<h3>{}</h3>", 8, 1),
                ("{}", "<pre>{}</pre>", 30, 1),
                ("{}", "<blockquote>{}</blockquote>", 60, 1),
                ("<blockquote>{}</blockquote>", "<p>{}</p>", 60, 2),
                ("<section>{}</section>", "<p>{}</p>", 200, 4),
                ("<ul>{}</ul>", "<li>{}</li>", 20, 5),
                ("<ol>{}</ol>", "<li>{}</li>", 20, 5),
                ("<dl>{}</dl>", "<dd>{}</dd>", 20, 3),
                ("<figure>{}</figure>", "<figcaption>{}</figcaption>", 12, 1),
                ("<table><tr>{}</tr></table>", "<th>{}</th>", 3, 3),
                ("<table><tbody><tr>{}</tr></tbody></table>", "<td>{}</td>", 6, 6),
            ]
        )
        return outer_template.format(
            "".join(
                item_template.format(_PLACEHOLDER_CHAR + self._text(max_words))
                for _ in self._times(1, max_items)
            )
        )

    def _story(self) -> str:
        paragraph_tag = "p" if self._chance(0.85) else "div"
        inline_sections = ("advert", "advert", "sidebar", "sharing", "form", "notice")
        passages = "".join(
            self._passage(paragraph_tag)
            + self._some(0.03, *inline_sections, marked=True)
            for _ in self._times(1, self._random.choice([2, 6, 16]))
        )
        title = self._random.choice(["", *["<h1>{}</h1>"] * 5, "<h2>{}</h2>"]).format(
            _PLACEHOLDER_CHAR + self._text(12)
        )
        if self._tag_rate == 1 and self._chance(0.3):
            title = f"<header>{title}</header>"
        return title + self._wrapped(passages)

    def _article(self) -> str:
        article = self._container("article")
        if self._chance(self._tag_rate / 3):
            return f"<main>{article}{self._some(0.4, 'comments', 'sidebar')}</main>"
        return self._wrapped(article)


def generate_synthetic_page(
    rng: Random, texts: list[str]
) -> tuple[list[Block], list[bool]]:
    """Generate a random page from the given texts and return its blocks and their main-content labels."""
    blocks = parse_blocks(_PageGenerator(rng, texts).page())
    labels = [block.text.startswith(_PLACEHOLDER_CHAR) for block in blocks]
    return [
        block._replace(text=block.text.removeprefix(_PLACEHOLDER_CHAR) or block.text)
        for block in blocks
    ], labels
