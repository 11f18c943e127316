"""Features for classifying a page's blocks, based on their text, position and ancestor elements.

Class names and ids have no hard-coded meaning; the model learns their weights. The same word can mean different
things in context: `sidebar` marks a box beside the article, while `has-sidebar` marks a wrapper around it. An element's
names are therefore crossed with its *role*, which is derived purely from its structural relation to the headline.
"""

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

from placewise.llm.html_blocks import BLOCK_TAGS, TEXT_TAGS, Block, Element, Page

FEATURE_BUCKETS = 2**20

_HEADING_TAGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_LANDMARK_TAGS = ("article", "main")
_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def extract_page_features(page: Page) -> list[tuple[int, int, int]]:
    """Return each feature as `(hash bucket, start block, end block)`, where the end is exclusive.

    An element's features are stored as spans over all its blocks, so their cost is independent of nesting depth.
    Features already emitted by an ancestor are skipped.
    """
    if not page.blocks:
        return []
    outline, spans, covered_until = _PageOutline(page), [], {}
    for element in page.elements[1:]:
        for feature in outline.of_element(element) if element.chars else ():
            if covered_until.get(feature, 0) <= element.first_block:
                covered_until[feature] = element.end_block
                spans.append((feature, element.first_block, element.end_block))
    for index, block in enumerate(page.blocks):
        spans += [
            (feature, index, index + 1) for feature in outline.of_block(index, block)
        ]
    return [
        (crc32(feature.encode()) % FEATURE_BUCKETS, start, end)
        for feature, start, end in spans
    ]


class _PageOutline:
    """The positions of a page's elements relative to its headline.

    `ring` is 0 in the innermost element containing the headline and other text, and increases by 1 for each ancestor
    that adds more text. `depth` counts the regions between a block and its nearest ancestor containing the headline.
    """

    def __init__(self, page: Page):
        self.page, self.root = page, page.elements[0]
        self.landmark = {self.root: ""}
        for element in page.elements[1:]:
            self.landmark[element] = (
                element.tag
                if element.tag in _LANDMARK_TAGS
                else self.landmark[element.parent]
            )
        self.headline = self._find_headline()
        node = (
            self.root if self.headline is None else page.blocks[self.headline].element
        )
        self.setting = (
            self.landmark[node]
            if self.headline is not None
            else f"none {max(self.landmark.values())}"
        )

        self.spine, ring, ring_chars = (
            {},
            -1,
            0 if self.headline is None else len(page.blocks[self.headline].text),
        )
        while node:
            if node.chars > ring_chars and node.tag not in ("header", "hgroup"):
                ring, ring_chars = ring + 1, node.chars
            self.spine[node], node = max(ring, 0), node.parent
        self.ring, self.depth = dict(self.spine), dict.fromkeys(self.spine, 0)
        for element in page.elements[1:]:
            self.ring.setdefault(element, self.ring[element.parent])
            self.depth.setdefault(
                element, self.depth[element.parent] + (element.container is element)
            )

        self.densest = max(
            page.elements,
            key=lambda element: element.prose_chars / (1 + self.ring[element]) ** 2,
        )
        self.alike = Counter(
            (element.parent, element.tag, element.names[:1])
            for element in page.elements
        )

    def of_block(self, index: int, block: Block) -> tuple[str, ...]:
        text = block.text
        element = block.element
        root = self.root
        densest = self.densest
        enclosing = (
            element if element is root or element.chars > len(text) else element.parent
        )
        side = (
            None
            if self.headline is None
            else (index > self.headline) - (index < self.headline)
        )
        in_densest = densest.first_block <= index < densest.end_block
        return (
            f"ring {min(self.ring[element], 2)} depth {min(self.depth[element], 3)} side {side}",
            f"side {side}",
            f"landmark {self.landmark[element]} headline's {self.setting} inner {not self.ring[element]}",
            f"densest {in_densest} {enclosing is densest} plain {not element.names}",
            f"is {_element_kind(element)} in {_element_kind(enclosing)}",
            f"size {min(len(text).bit_length(), 9)}",
            f"links {_ratio_bucket(block.link_chars, len(text))}",
            f"links around {_ratio_bucket(enclosing.link_chars, enclosing.chars)}",
            f"share {_ratio_bucket(len(text), root.chars)}",
            f"share around {_ratio_bucket(enclosing.chars, root.chars)} page has links {root.link_chars > 0}",
            f"sentence {text[-1] in '.!?。'} copyright {'©' in text}",
            f"title {self._is_title(block)} side {side}",
        )

    def of_element(self, element: Element) -> Iterator[str]:
        role = self._role(element)
        first_block = self.page.blocks[element.first_block]
        contains_article = role in ("wrapper", "body")
        yield f"{role if contains_article else 'in'} {_element_kind(element)}"
        if role != "paragraph" or element.names:
            yield f"{role} {_element_kind(element)} named {bool(element.names)} inner {not self.ring[element]}"
        for name in element.names:
            words = _words(name)
            yield f"{role if contains_article else ''} name {words}"
            yield from (f"{role} word {word}" for word in words)
        if role in ("part", "section"):
            is_multi_block = element.end_block - element.first_block > 1
            num_similar = self.alike[element.parent, element.tag, element.names[:1]]
            yield f"{role} one of {min(num_similar, 3)} several {is_multi_block} opens with {_element_kind(first_block.element)}"
            yield f"{role} links {_ratio_bucket(element.link_chars, element.chars)}"
            yield f"caption {first_block.text.lower().strip(' 0123456789():').removesuffix('s')}"

    def _role(self, element: Element) -> str:
        densest = self.densest
        is_inner = self.headline is not None and not self.ring[element]
        if element in self.spine:
            return "wrapper"
        if element.tag in TEXT_TAGS:
            return "paragraph"
        contains_densest = (
            element.first_block <= densest.first_block
            and densest.end_block <= element.end_block
        )
        if is_inner and contains_densest and 2 * densest.prose_chars > element.chars:
            return "body"
        return (
            "section"
            if is_inner
            and self.page.blocks[element.first_block].element.tag in _HEADING_TAGS
            else "part"
        )

    def _find_headline(self) -> int | None:
        """Return the block index of the headline, or None if there is no candidate.

        Candidates are `h1` blocks and headings that appear in the page title. Those inside a landmark rank first,
        then those followed by the most prose.
        """
        candidates, prose_chars = [], 0
        for index, block in reversed(list(enumerate(self.page.blocks))):
            if (
                block.element.tag == "h1"
                or block.element.tag in _HEADING_TAGS
                and self._is_title(block)
            ):
                candidates.append(
                    (bool(self.landmark[block.element]), prose_chars, -index)
                )
                prose_chars = 0
            else:
                prose_chars = (
                    prose_chars + len(block.text)
                    if 2 * block.link_chars < len(block.text)
                    else prose_chars // 2
                )
        return -max(candidates)[2] if candidates else None

    def _is_title(self, block: Block) -> bool:
        return (
            len(block.text) > 3
            and block.text in self.page.title
            and not block.link_chars
        )


def _words(name: str) -> tuple[str, ...]:
    return tuple(word.lower().removesuffix("s") for word in _WORD_RE.findall(name))


def _element_kind(element: Element) -> str:
    return element.tag if element.tag in BLOCK_TAGS else "inline"


def _ratio_bucket(numerator: int, denominator: int) -> int:
    return -(-5 * numerator // denominator)
