"""Generate synthetic training pages by rendering real paragraphs in random site layouts with a known article.

Layouts vary like real sites. Regions are marked by HTML5 landmarks, by descriptive class names, or not at all,
so a model trained on them learns to use markup where it is informative and text features where it is not.
As on real sites, class names can be misleading and comments can be much longer than the article.
"""

import random
import string
from collections.abc import Callable, Sequence
from html import escape

# Maps each page region to its HTML5 element and commonly used class names.
REGIONS = {
    "page": ("div", "container layout page row site wrap wrapper"),
    "main": ("main", "content content-area main main-content primary"),
    "article": ("article", "article blog-post entry post story"),
    "title": (
        "div",
        "article-header entry-header headline post-header post-title title",
    ),
    "body": (
        "section",
        "article-body article-text entry-content post-body post-content prose story-body text",
    ),
    "header": (
        "header",
        "banner brand head header logo masthead site-header top topbar",
    ),
    "menu": (
        "nav",
        "breadcrumbs crumbs links menu nav navbar navigation pager pagination tags",
    ),
    "sidebar": (
        "aside",
        "aside complementary more popular rail recommended related side sidebar teaser widget",
    ),
    "notice": (
        "div",
        "alert consent cookie cookie-banner disclaimer gdpr modal notice overlay paywall popup",
    ),
    "advert": (
        "div",
        "ad ad-slot ads advert advertisement banner promo sponsor sponsored",
    ),
    "share": ("div", "share sharing social toolbar"),
    "form": ("form", "login newsletter search signup subscribe"),
    "comments": (
        "section",
        "comment-list comments discussion feedback replies responses reviews thread",
    ),
    "comment": ("article", "comment comment-body message reply response"),
    "footer": (
        "footer",
        "bottom colophon contentinfo copyright foot footer legal site-footer",
    ),
}
_ARTICLE_REGIONS = ("page", "main", "article", "title", "body")
# Site styles as (fraction of regions that are HTML5 landmarks, fraction that have a descriptive class name).
_STYLES = ((1, 0.3), (1, 1), (0.5, 1), (0, 1), (0, 0.7), (0, 0))
_NESTED_TAG_PATHS = (
    "ul li",
    "ol li",
    "table tbody tr td",
    "tr th",
    "blockquote p",
    "dl dd",
    "figure figcaption",
    "section p",
)


def generate_labelled_page(paragraphs: Sequence[str], seed: int) -> tuple[str, str]:
    """Generate `(html, main_text)` from zero or more non-blank `paragraphs`. Deterministic for a given seed."""
    generator = _LayoutGenerator(paragraphs, random.Random(seed))
    return generator.page(), "\n\n".join(generator.main_blocks)


class _LayoutGenerator:
    def __init__(self, paragraphs: Sequence[str], rng: random.Random):
        self.draw = rng
        self.words = [
            "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
            for _ in range(60)
        ]
        self.paragraphs = paragraphs or [self.sentence(3, 120) for _ in range(8)]
        self.landmark_share, self.naming_share = rng.choice(_STYLES)
        self.meaningless_class = rng.choice(["", ' class="_1"'])
        self.main_blocks, self.headline = [], self.phrase(2, 12)

    def page(self) -> str:
        top = self.some(0.6, self.notice, self.header, self.menu, self.advert)
        centre = (
            self.some(0.15, self.menu, self.advert)
            + self.article()
            + self.some(0.35, self.sidebar, self.comments)
        )
        columns = [
            self.region("main", centre) if self.chance(0.6) else centre,
            self.some(0.5, self.sidebar),
        ]
        self.draw.shuffle(columns)
        if not self.landmark_share and self.chance(0.15):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</tr></table>",
            ]
        bottom = (
            self.some(0.25, self.form, self.advert)
            + self.some(0.9, self.footer)
            + self.some(0.2, self.notice)
        )
        body = top + "".join(columns) + bottom
        if self.chance(0.12):
            self.main_blocks = []
            body = self.some(0.5, self.title) + self.prose(interrupted=False)
        elif self.chance(0.06) and self.naming_share == 1:
            self.main_blocks = []
            body = self.some(
                0.3,
                self.header,
                self.menu,
                self.notice,
                self.sidebar,
                self.form,
                self.footer,
            )
        title = self.draw.choice(
            [
                self.headline,
                f"{self.headline} | {self.phrase(1, 2)}",
                self.phrase(1, 4),
                "",
            ]
        )
        while self.chance(0.45):
            body = self.region("page", body)
        return f"<title>{escape(title)}</title><body>{body}</body>"

    def article(self) -> str:
        title = self.some(0.9, self.title)
        body = self.prose(interrupted=True)
        body = self.region("body", body) if self.chance(0.35) else body
        if self.chance(0.25):
            body += self.several(1, 3, self.chapter)
        trailer = self.some(0.15, self.share, self.comments, self.footer, self.form)
        if self.chance(0.2 * self.naming_share):
            title = self.region("title", title, named=True)
        elif self.chance(0.3 * self.landmark_share):
            return f"<article><header>{title}</header>{body}{trailer}</article>"
        return (
            self.region("article", title + body + trailer)
            if self.chance(0.9)
            else title + body
        )

    def chapter(self) -> str:
        """Render an additional article section, usually with its own heading and a topic-like id."""
        heading = (
            self.main(self.draw.choice(["h2", "h2", "h3"]), self.phrase(1, 5))
            if self.chance(0.8)
            else ""
        )
        content = heading + self.several(
            1, 3, lambda: self.main("p", self.draw.choice(self.paragraphs))
        )
        section_id = self.draw.choice(
            ["", self.phrase(1, 1), self.misleading_name(1), self.misleading_name(1)]
        )
        tag = (
            "div"
            if heading and self.naming_share == 1 and self.chance(0.3)
            else "section"
        )
        return f'<{tag} id="{section_id}">{content}</{tag}>'

    def title(self) -> str:
        return self.main(self.draw.choice(["h1", "h1", "h1", "h2"]), self.headline)

    def prose(self, interrupted: bool) -> str:
        if self.chance(0.15):
            self.main_blocks.append(max(self.paragraphs, key=len))
            return self.region(
                "body", escape(self.main_blocks[-1]).replace(". ", ".<br>")
            )
        tag = self.draw.choice(["p"] * 7 + ["div"])
        parts = []
        for _ in range(self.draw.choice([1, 2, 3, 5, 8, 12])):
            parts.append(
                self.some(0.25, self.insert)
                + self.main(tag, self.draw.choice(self.paragraphs))
            )
            if interrupted:
                parts.append(self.some(0.04, self.advert, self.sidebar, self.notice))
        return "".join(parts) + self.some(0.15, self.insert)

    def insert(self) -> str:
        """Render article content other than a plain paragraph, such as a subheading, quote, list or table."""
        if self.chance(0.5):
            return self.main(
                self.draw.choice(["h2", "h2", "h3", "h4", "pre", "blockquote"]),
                self.phrase(1, 12),
            )
        *outer_tags, inner_tag = self.draw.choice(_NESTED_TAG_PATHS).split()
        items = self.several(1, 4, lambda: self.main(inner_tag, self.phrase(1, 16)))
        return (
            "".join(f"<{tag}>" for tag in outer_tags)
            + items
            + "".join(f"</{tag}>" for tag in reversed(outer_tags))
        )

    def header(self) -> str:
        site_name = self.element(
            "h1 div span span p", self.link() if self.chance(0.4) else self.text(1, 3)
        )
        return self.region(
            "header", site_name + self.some(0.4, self.menu, self.form, self.remark)
        )

    def menu(self) -> str:
        return self.region("menu", self.links())

    def share(self) -> str:
        return self.region("share", self.text(0, 2) + self.links())

    def sidebar(self) -> str:
        heading = self.heading("Related", "Related articles", "Related posts")
        return self.region(
            "sidebar", heading + self.some(0.6, self.links, self.remark, self.advert)
        )

    def notice(self) -> str:
        if self.chance(0.4 * self.naming_share):
            return self.region("notice", self.sentence(5, 40), named=True)
        content = self.remark() + self.draw.choice(
            [self.element("button", self.text(1, 2)), self.link()]
        )
        return self.region("notice", content)

    def advert(self) -> str:
        if self.chance(0.7 * max(self.naming_share, self.landmark_share)):
            return self.region(
                "advert",
                self.draw.choice([self.sentence(3, 60), self.remark()]),
                named=True,
            )
        return self.region(
            "advert", self.heading("Advertisement", "Sponsored") + self.link(12)
        )

    def form(self) -> str:
        fields = f"{self.some(0.5, self.remark)}<label>{self.text(1, 4)}</label><input>"
        return self.region(
            "form", f"<form>{fields}<button>{self.text(1, 2)}</button></form>"
        )

    def comments(self) -> str:
        def render_comment() -> str:
            author = self.element(
                "div p h4 b", self.link(2) if self.chance(0.5) else self.text(1, 3)
            )
            has_author = not self.naming_share or self.chance(0.6)
            return self.region(
                "comment",
                author * has_author + self.element("p p div", self.sentence(3, 90)),
            )

        thread = self.heading(
            "Comments", "Comments", "Replies", "Leave a reply", "Leave a comment"
        )
        thread += self.several(
            1, self.draw.choice([3, 7, 7, 25]), render_comment
        ) + self.some(0.3, self.form)
        return self.region("comments", thread, named=self.naming_share > 0)

    def footer(self) -> str:
        line = self.draw.choice(["&copy; ", ""]) + self.sentence(2, 30)
        return self.region(
            "footer", self.some(0.5, self.links) + self.element("p div span", line)
        )

    def links(self) -> str:
        if self.chance(0.6):
            max_words = self.draw.choice([2, 10])
            return f"<ul>{self.several(2, 6, lambda: f'<li>{self.link(max_words)}</li>')}</ul>"
        return self.several(2, 6, lambda: f"{self.link()} | ")

    def heading(self, *common_titles: str) -> str:
        return self.element(
            "h2 h3 h4",
            self.draw.choice(["", self.draw.choice(common_titles), self.text(1, 3)]),
        )

    def remark(self) -> str:
        return self.element("p p div", self.sentence(4, 35))

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.text(1, max_words)}</a>'

    def main(self, tag: str, text: str) -> str:
        """Record `text` as an article block and render it, occasionally with an inline link."""
        self.main_blocks.append(text)
        prefix, _, suffix = (
            escape(text).rpartition(" ")
            if self.chance(0.9)
            else escape(text).partition(" ")
        )
        has_link = prefix and suffix and len(text) > 40 and self.chance(0.2)
        return self.element(
            tag, f'{prefix} <a href="/">{suffix}</a>' if has_link else escape(text)
        )

    def region(self, kind: str, content: str, named: bool = False) -> str:
        landmark, class_names = REGIONS[kind]
        tag = landmark if self.chance(self.landmark_share) else "div"
        if not (named or self.chance(self.naming_share)):
            return f"<{tag}{self.meaningless_class}>{content}</{tag}>"
        classes = [self.draw.choice(class_names.split())]
        if self.chance(0.2):
            classes = ["-".join(self.draw.sample([classes[0], self.phrase(1, 1)], 2))]
        if kind in _ARTICLE_REGIONS and self.chance(0.4):
            classes = classes * self.chance(0.8) + [
                self.misleading_name(0) for _ in range(self.draw.randint(1, 3))
            ]
        elif kind in ("advert", "notice") and "<" not in content and self.chance(0.4):
            tag = self.draw.choice(["span", "ins", "small", "p", f"x-{classes[0]}"])
            return f'<hr><{tag} class="{classes[0]}">{content}</{tag}><hr>'
        return (
            f'<{tag} class="{" ".join(classes)} {self.phrase(0, 1)}">{content}</{tag}>'
        )

    def misleading_name(self, min_extra_words: int) -> str:
        """Generate a class name or id containing a boilerplate keyword, as topics, tags and layout modifiers can."""
        _, class_names = REGIONS[
            self.draw.choice([kind for kind in REGIONS if kind not in _ARTICLE_REGIONS])
        ]
        words = [
            self.draw.choice(class_names.split()),
            *self.phrase(min_extra_words, 2).split(),
        ]
        return "-".join(self.draw.sample(words, len(words)))

    def element(self, tags: str, content: str) -> str:
        tag = self.draw.choice(tags.split())
        return f"<{tag}>{content}</{tag}>"

    def phrase(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.draw.choices(self.words, k=self.draw.randint(min_words, max_words))
        )

    def text(self, min_words: int, max_words: int) -> str:
        return escape(self.phrase(min_words, max_words))

    def sentence(self, min_words: int, max_words: int) -> str:
        return self.text(min_words, max_words) + "." * self.chance(0.8)

    def several(self, min_count: int, max_count: int, render: Callable[[], str]) -> str:
        return "".join(render() for _ in range(self.draw.randint(min_count, max_count)))

    def some(self, probability: float, *renderers: Callable[[], str]) -> str:
        """Call each renderer with the given probability, in random order, and concatenate the results."""
        return "".join(
            render()
            for render in self.draw.sample(renderers, len(renderers))
            if self.chance(probability)
        )

    def chance(self, probability: float) -> bool:
        return self.draw.random() < probability
