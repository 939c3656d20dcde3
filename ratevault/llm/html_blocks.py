"""Flatten a web page into text blocks and extract features from each block and its neighbours.

No DOM tree is built. The parser makes a single pass with a stack of open elements, so it tolerates
the unclosed and unmatched tags found on most pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# HTML tags grouped by their role in a page.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "iframe noscript script select style svg template textarea title".split()
)

# Keywords in class, id or role attributes that indicate main content or boilerplate.
CONTENT_NAMES = frozenset("article content entry main post story".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement alert aside banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe".split()
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"""|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_CLOSING_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in HIDDEN_TAGS
}
_PARAGRAPH_BREAK = re.compile(r"\s*+<br\b", re.IGNORECASE)


class ElementContext(NamedTuple):
    """An open element and its inherited state. Paragraphs and lists use their parent's ``container``."""

    tag: str = ""
    container: int = 0
    in_link: bool = False
    in_heading: bool = False
    in_content: bool = False
    in_margin: bool = False
    in_form: bool = False
    hidden: bool = False


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    place: ElementContext


class BlockFeatures(NamedTuple):
    """Classifier features for a block. ``container_share`` is relative to the container with the most non-link words."""

    words: int
    link_density: float
    previous_words: int
    previous_link_density: float
    next_words: int
    next_link_density: float
    container_share: float
    beside_title: bool
    in_heading: bool
    in_content: bool
    in_margin: bool
    in_form: bool
    content_is_elsewhere: bool


def text_blocks(html: str) -> list[Block]:
    """Split visible text at block-level tags, decoding HTML entities and collapsing whitespace."""
    blocks, runs = [], []
    for run in _iter_text_runs(html):
        if run is not None:
            runs.append(run)
        elif runs:
            if words := "".join(text for text, _ in runs).split():
                link_word_count = sum(
                    len(text.split()) for text, context in runs if context.in_link
                )
                context = max(runs, key=lambda run: len(run[0].strip()))[1]
                blocks.append(
                    Block(
                        " ".join(words),
                        len(words),
                        min(link_word_count / len(words), 1.0),
                        context,
                    )
                )
            runs = []
    return blocks


def extract_block_features(blocks: list[Block]) -> list[BlockFeatures]:
    """Compute classifier features for each block of a page."""
    non_boilerplate_blocks = [block for block in blocks if not block.place.in_margin]
    non_link_word_counts: Counter[int] = Counter()
    for block in non_boilerplate_blocks:
        non_link_word_counts[block.place.container] += block.words * (
            1 - block.link_density
        )
    max_word_count = max([1, *non_link_word_counts.values()])
    has_content = any(block.place.in_content for block in non_boilerplate_blocks)
    title_containers = {
        block.place.container
        for block in non_boilerplate_blocks
        if block.place.tag == "h1"
    }

    sentinel = Block("", 0, 0.0, ElementContext())
    return [
        BlockFeatures(
            block.words,
            block.link_density,
            prev_block.words,
            prev_block.link_density,
            next_block.words,
            next_block.link_density,
            non_link_word_counts[block.place.container] / max_word_count,
            block.place.container in title_containers,
            block.place.in_heading,
            block.place.in_content,
            block.place.in_margin,
            block.place.in_form,
            has_content and not block.place.in_content,
        )
        for prev_block, block, next_block in zip(
            [sentinel, *blocks], blocks, [*blocks[1:], sentinel]
        )
    ]


def _iter_text_runs(html: str) -> Iterator[tuple[str, ElementContext] | None]:
    """Yield each run of visible text with its element context, and None at each block boundary."""
    stack = [ElementContext()]
    open_tags = Counter()
    position = 0

    def close_element(tag: str) -> None:
        while open_tags[tag]:
            open_tags[closed_tag := stack.pop().tag] -= 1
            if closed_tag == tag:
                return

    while True:
        markup = _MARKUP.search(html, position)
        if (text := html[position : markup and markup.start()]) and not stack[
            -1
        ].hidden:
            yield _decode_entities(text), stack[-1]
        if markup is None:
            yield None
            return
        position, tag = markup.end(), (markup[2] or "").lower()
        if tag in BLOCK_TAGS or tag == "br" and _PARAGRAPH_BREAK.match(html, position):
            yield None
        elif tag == "br":
            yield " ", stack[-1]

        if markup[1]:
            close_element(tag)
        elif not tag or tag in VOID_TAGS or tag != "a" and markup[3].endswith("/"):
            continue
        elif tag in HIDDEN_TAGS:
            position = _CLOSING_TAG_PATTERNS[tag].search(html, position).end()
        else:
            if tag in BLOCK_TAGS:
                close_element("p")
            if (
                tag == "a"
                or tag == stack[-1].tag
                and tag in ("dd", "dt", "li", "td", "th")
            ):
                close_element(tag)
            stack.append(_enter_element(stack[-1], tag, markup[3], position))
            open_tags[tag] += 1


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating invalid numeric references that could exceed Python's integer digit limit."""
    return unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text)) if "&" in text else text


def _enter_element(
    parent: ElementContext, tag: str, attribute_text: str, position: int
) -> ElementContext:
    attributes = (
        dict(_ATTRIBUTE.findall(attribute_text.lower())) if attribute_text else {}
    )
    keywords = set()
    # Ignore html/body classes and modifiers like "has-sidebar": they describe the layout, not the element's role.
    if attributes and tag in BLOCK_TAGS and tag not in ("html", "body"):
        attribute_values = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        )
        keywords = set(
            re.findall(
                "[a-z]+",
                re.sub(
                    r"\b(?:has|no|with|tag|category)[-_][\w-]+", "", attribute_values
                ),
            )
        )
    is_boilerplate = tag in BOILERPLATE_TAGS or not keywords.isdisjoint(
        BOILERPLATE_NAMES
    )
    is_content = tag in ("article", "main") or not keywords.isdisjoint(CONTENT_NAMES)
    style = attributes.get("style", "").replace(" ", "")
    is_hidden = tag == "button" or "hidden" in attributes or "display:none" in style
    return ElementContext(
        tag,
        (
            position
            if tag in BLOCK_TAGS and (tag not in PROSE_TAGS or is_boilerplate)
            else parent.container
        ),
        parent.in_link or tag == "a" and "href" in attributes,
        parent.in_heading or tag in HEADING_TAGS,
        parent.in_content or is_content,
        tag != "main"
        and (
            parent.in_margin
            or is_boilerplate
            and not (parent.in_content and "header" in {tag, *keywords})
        ),
        tag == "form" or parent.in_form and not is_content,
        parent.hidden or is_hidden,
    )
