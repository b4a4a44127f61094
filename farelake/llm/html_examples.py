"""Training examples for the block labeller, generated without manual annotation.

Pages with an ``article`` element are weakly labelled from their own markup. To handle pages without informative
markup, their text is also reused in random synthetic layouts, where every block's label is known.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from html import escape
from random import Random

from farelake.llm.html_blocks import Block, split_blocks

Example = tuple[list[Block], list[bool]]

# Semantic tags and common class names for each page section.
_PAGE_SECTIONS = {
    "article": (
        "article main",
        "article content entry-content post post-body story main text articleBody prose",
    ),
    "wrapper": (
        "",
        "container wrapper page row col layout inner site grid content main",
    ),
    "menu": (
        "nav",
        "nav navbar navigation menu main-menu breadcrumb breadcrumbs pagination tags share social toc",
    ),
    "header": ("header", "header site-header masthead topbar logo brand"),
    "footer": (
        "footer",
        "footer site-footer foot copyright legal colophon contentinfo",
    ),
    "sidebar": (
        "aside",
        "sidebar side widget related related-posts popular recommended teaser rail complementary",
    ),
    "notice": (
        "dialog",
        "cookie cookies consent notice alert popup modal gdpr disclaimer paywall",
    ),
    "advert": ("aside", "ad ads advert advertisement sponsor sponsored promo banner"),
    "form": ("form", "form newsletter subscribe signup login search"),
    "comments": (
        "",
        "comments comment comment-list discussion replies reply responses thread",
    ),
}
# Common boilerplate phrases by section.
_PHRASES = {
    "menu": "Home|About us|Contact|News|Next|Previous|Share|Log in|Skip to content",
    "footer": "© All rights reserved.|Copyright ©|Privacy policy|Terms of use|Powered by",
    "sidebar": "Related articles|Most read|Read more|You may also like|Archives|Categories",
    "notice": "This site uses cookies to improve your experience.|Accept all cookies|Please enable JavaScript.",
    "advert": "Advertisement|Sponsored|Buy now!|Special offer",
    "form": "Subscribe to our newsletter|Sign up|Your email address|Search|Leave a reply",
    "comments": "Comments|Reply|says:|wrote:|Posted by|Reader comments",
}
_BOILERPLATE_SECTIONS = [
    part for part in _PAGE_SECTIONS if part not in ("article", "wrapper")
]
# Path token that marks article blocks in synthetic layouts. Excluded from the vocabulary to avoid label leakage.
ARTICLE_MARKER = ".inarticle"


def _get_path_tokens(part: str) -> set[str]:
    tags, class_names = _PAGE_SECTIONS[part]
    return set(tags.split()) | {
        f".{word}" for word in class_names.replace("-", " ").split()
    }


_BOILERPLATE_TOKENS = (
    set().union(*map(_get_path_tokens, _BOILERPLATE_SECTIONS))
    - _get_path_tokens("article")
    - _get_path_tokens("wrapper")
)


def labelled_by_markup(blocks: list[Block]) -> Example | None:
    """Label non-boilerplate blocks inside an ``article`` element as content. Return None if there are none."""

    def is_article_block(block: Block) -> bool:
        path = (
            block.element.path - {"header"}
            if block.element.tag == "h1"
            else block.element.path
        )
        return (
            "article" in path
            and block.link_share < 0.8
            and path.isdisjoint(_BOILERPLATE_TOKENS)
        )

    labels = [is_article_block(block) for block in blocks]
    return (blocks, labels) if any(labels) else None


def generate_synthetic_page(corpus: Sequence[str], rng: Random) -> Example:
    """Generate a labelled page from ``corpus`` words, with markup ranging from descriptive to uninformative."""
    generator = _LayoutGenerator(
        corpus, rng, rng.choice((0.0, 0.5, 1.0)), rng.choice((0.0, 0.7, 1.0, 1.0))
    )
    blocks = split_blocks(generator.page())
    return blocks, [ARTICLE_MARKER in block.element.path for block in blocks]


@dataclass(frozen=True)
class _LayoutGenerator:
    prose: Sequence[str]
    random: Random
    semantic_share: float
    named_share: float

    def page(self) -> str:
        if self._chance(0.06):
            return self._story(with_inserts=False)
        if self._chance(0.08):
            return self.random.choice(("", "<html><body>")) + self._some(
                _BOILERPLATE_SECTIONS, 0.25, told=True
            )
        column = self._some(("menu", "advert"), 0.15) + self._article()
        column += self._some(("menu", "comments", "sidebar"), 0.35)
        column = (
            self._box(self.random.choice(("wrapper", "main")), column)
            if self._chance(0.5)
            else column
        )
        content = (
            self._some(("sidebar",), 0.25)
            + column
            + self._some(("sidebar", "comments", "advert", "form"), 0.25)
        )
        content = self._box("wrapper", content) if self._chance(0.4) else content
        body = (
            self._some(("header", "menu"), 0.7)
            + self._some(("notice", "advert", "form"), 0.25)
            + content
        )
        body += self._some(("footer",), 0.8) + self._some(("notice",), 0.15)
        body = self._box("wrapper", body) if self._chance(0.3) else body
        return body if self._chance(0.1) else f"<html><body>{body}</body></html>"

    def _article(self) -> str:
        body = self._story(with_inserts=True)
        body = self._box("article", body) if self._chance(0.3) else body
        title = self._own("h1", self._words(2, 12)) if self._chance(0.85) else ""
        if self._chance(0.2 * self.semantic_share):
            return f"<article><header>{title}</header>{body}</article>"
        return self._box("article", title + body)

    def _story(self, with_inserts: bool) -> str:
        tag = self.random.choice(("p", "p", "p", "div"))
        fragments = [self._own(tag, self._paragraph(8, 160))]
        for _ in range(self.random.choice((0, 1, 2, 3, 5, 8, 14))):
            fragments.append(
                self._own(
                    tag,
                    (
                        self._paragraph(2, 20)
                        if self._chance(0.2)
                        else self._paragraph(15, 160)
                    ),
                )
            )
            if self._chance(0.25):
                fragments.insert(
                    self.random.randint(0, len(fragments)), self._story_extra()
                )
            if with_inserts and self._chance(0.1):
                boilerplate_part = self.random.choice(
                    ("advert", "sidebar", "form", "menu", "notice")
                )
                fragments.append(self._part(boilerplate_part, told=True))
        if with_inserts and self._chance(0.25):
            fragments.append(
                self._part(
                    self.random.choice(("comments", "footer", "menu")), told=True
                )
            )
        return "".join(fragments)

    def _story_extra(self) -> str:
        items = [self._words(2, 25) for _ in range(self.random.randint(2, 5))]
        content_by_tag = {
            "h2": self._words(2, 9),
            "h3": self._words(2, 9),
            "blockquote": self._wrapped(("p", "span"), self._words(8, 60)),
            "pre": self._words(5, 60),
            "ul": "".join(f"<li>{item}</li>" for item in items),
            "ol": "".join(f"<li>{item}</li>" for item in items),
            "table": "".join(
                f"<tr><td>{self._words(1, 3)}<td>{item}" for item in items
            ),
            "section": f"<h2>{items[0]}</h2><p>{self._paragraph(15, 160)}</p>",
        }
        return self._own(*self.random.choice(list(content_by_tag.items())))

    def _some(
        self, parts: Sequence[str], probability: float, told: bool = False
    ) -> str:
        return "".join(
            self._part(part, told)
            for part in self.random.sample(parts, len(parts))
            if self._chance(probability)
        )

    def _part(self, part: str, told: bool = False) -> str:
        heading = (
            self._wrapped(("h2", "h3", "h4"), self._stock(part, 1, 4))
            if self._chance(0.5)
            else ""
        )
        blurb = self._wrapped(
            ("p", "div", "span"), f"{self._stock(part, 1, 4)} {self._words(2, 60)}"
        )
        if part == "menu":
            content = self._links(part, 3)
        elif part == "header":
            content = self._wrapped(
                ("h1", "div", 'a href="/"'), self._words(1, 4)
            ) + self.random.choice(("", blurb))
        elif part == "comments":
            content = heading + self._comments()
        elif part == "form":
            content = (
                heading
                + self.random.choice(("", blurb))
                + f"<label>{self._stock(part, 1, 6)}</label><input>"
            )
        elif part == "sidebar":
            content = heading + self.random.choice(
                (blurb, self._links(part, 10), blurb + self._links(part, 10))
            )
        else:
            content = blurb + (self._links(part, 3) if self._chance(0.3) else "")
        return self._box(part, content, told)

    def _comments(self) -> str:
        tag = self.random.choice(
            ("div", "div", "li", "article" if self.semantic_share else "div")
        )
        class_attribute = ' class="comment"' if self._chance(self.named_share) else ""
        byline_tag = self.random.choice(("b", "div", "h4", "span", 'a href="/"', ""))
        comments = []
        for _ in range(self.random.randint(1, 6)):
            byline = f"{self._words(1, 2)} {self._stock('comments', 1, 2)}"
            author = self._wrapped((byline_tag,), byline) if byline_tag else ""
            comments.append(
                f"<{tag}{class_attribute}>{author}<p>{self._words(4, 90)}</p></{tag}>"
            )
        return "".join(comments)

    def _links(self, part: str, max_words: int) -> str:
        links = [
            f'<a href="/">{self._stock(part, 1, max_words)}</a>'
            for _ in range(self.random.randint(2, 8))
        ]
        if self._chance(0.6):
            return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
        return self._wrapped(
            ("p", "div", "span"),
            self.random.choice((" | ", " ", " · ", " &gt; ")).join(links),
        )

    def _box(self, part: str, content: str, told: bool = False) -> str:
        """Wrap a section in an element whose tag or class may identify it, and always does if ``told`` is set."""
        tags, class_names = (
            ("main", _PAGE_SECTIONS["wrapper"][1])
            if part == "main"
            else _PAGE_SECTIONS[part]
        )
        use_semantic_tag = bool(tags) and self._chance(self.semantic_share)
        tag = self.random.choice(
            tags.split() if use_semantic_tag else ("div",) * 8 + ("section", "td")
        )
        if (told and not use_semantic_tag) or self._chance(
            self.named_share * (0.4 if use_semantic_tag else 1)
        ):
            tag += f' class="{self.random.choice(class_names.split())}"'
        element = self._wrapped((tag,), content)
        return f"<table><tr>{element}</tr></table>" if tag.startswith("td") else element

    def _own(self, tag: str, content: str) -> str:
        return f'<{tag} class="{ARTICLE_MARKER[1:]}">{content}</{tag}>'

    def _wrapped(self, start_tags: Sequence[str], content: str) -> str:
        start_tag = self.random.choice(start_tags)
        return f"<{start_tag}>{content}</{start_tag.split()[0]}>"

    def _paragraph(self, min_words: int, max_words: int) -> str:
        link = (
            f' <a href="/">{self._words(1, 4)}</a> {self._words(4, 20)}'
            if self._chance(0.2)
            else ""
        )
        return self._words(min_words, max_words) + link

    def _stock(self, part: str, min_words: int, max_words: int) -> str:
        if part in _PHRASES and self._chance(0.3):
            return self.random.choice(_PHRASES[part].split("|"))
        return self._words(min_words, max_words)

    def _words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self.random.random())
        start = self.random.randrange(len(self.prose))
        return escape(
            " ".join(
                self.prose[(start + offset) % len(self.prose)]
                for offset in range(count)
            )
        )

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability
