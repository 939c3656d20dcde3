"""HTML anchor extraction that runs in the JVM as a single linear scan.

The patterns use Java regex syntax. Every repetition is atomic, ``(?>x*)``, possessive, ``x*+``, or
lazy over single characters, so the matcher neither backtracks nor recurses, even on large or
malformed pages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from ratevault.functions.entities import ALL_ENTITIES, Entities, decode_entities

# Tag attributes; a quoted value may contain ">".
_ATTRIBUTE_VALUE = r"""(?>"[^"]*"|'[^']*'|[^\s>]*)"""
_ATTRIBUTES = rf"(?>[^>=]+|=\s*+{_ATTRIBUTE_VALUE})*+"

# Markup that can follow "<": a comment, an entire script or style element, or any other single tag.
_COMMENT = r"!--.*?(?:-->|\z)"
_RAW_TEXT = "|".join(
    rf"{tag}(?=[\s/>]){_ATTRIBUTES}.*?(?:</{tag}(?=[\s/>])[^>]*+>?|\z)"
    for tag in ("script", "style")
)
_TAG = rf"[a-z]{_ATTRIBUTES}>?|[/!?][^>]*>?"
_MARKUP = rf"(?>{_COMMENT}|{_RAW_TEXT}|{_TAG})"

# Each match starts where the previous one ended, so it cannot begin inside a comment or a script.
_BEFORE_ANCHOR = rf"(?>[^<]+|<(?!a[\s/>]){_MARKUP}?+)*+"
_UNTIL_CLOSED = rf"(?>[^<]+|<(?!/?a[\s/>]){_MARKUP}?+)*+(?=</a)"
_UNTIL_BLOCK_ENDS = (
    rf"(?>[^<]+|<(?!(?:a|/t[dhr]|/li|/d[dt]|/p|/div)[\s/>]){_MARKUP}?+)*+"
)
_NEXT_ANCHOR = (
    rf"(?is)\G{_BEFORE_ANCHOR}(<a{_ATTRIBUTES}>(?:{_UNTIL_CLOSED}|{_UNTIL_BLOCK_ENDS}))"
)

_OTHER_ATTRIBUTE = rf"(?!href[\s/=>])[^\s/>][^\s/=>]*+(?:\s*+=\s*+{_ATTRIBUTE_VALUE})?+"
_HREF = rf"""(?i)\A<a(?:[\s/]++|{_OTHER_ATTRIBUTE})*+href\s*+=\s*+["']?+((?<=")[^"]*|(?<=')[^']*|[^\s>]*)"""

_SPACE = r"\p{IsWhite_Space}"
_PADDING = rf"\A{_SPACE}++|{_SPACE}(?<!{_SPACE}{_SPACE}){_SPACE}*+\z"
_MARKUP_AND_PADDING = rf"(?is)<{_MARKUP}{_SPACE}*+|{_SPACE}(?<!{_SPACE}{_SPACE}){_SPACE}*+(?=<[a-z/!?]|\z)"


def anchors(html: Column | str) -> Column:
    """Extract the markup of each anchor in document order, or null if the HTML is null.

    Anchors inside comments, scripts, styles and attribute values are ignored. An unclosed anchor
    ends with its enclosing cell, list item or block, or at the start of the next anchor.
    """
    return regexp_extract_all(html, lit(_NEXT_ANCHOR), 1)


def extract_href(anchor: Column, entities: Entities = ALL_ENTITIES) -> Column:
    """Extract an anchor's entity-decoded ``href``, or an empty string if it has none."""
    href = regexp_extract(anchor, _HREF, 1)
    return when(anchor.contains("&"), decode_entities(href, entities)).otherwise(href)


def find_anchors_by_href(
    html: Column | str, substring: Column, entities: Entities = ALL_ENTITIES
) -> Column:
    """Return the anchors whose ``href`` contains ``substring`` (case-sensitive)."""

    def href_matches(anchor: Column) -> Column:
        may_match = anchor.contains(substring) | anchor.contains("&")
        return may_match & extract_href(anchor, entities).contains(substring)

    return F.filter(anchors(html), href_matches)


def extract_anchor_text(anchor: Column, entities: Entities = ALL_ENTITIES) -> Column:
    """Extract an anchor's visible text by decoding, trimming and concatenating its text nodes."""

    def decode_and_trim(text_node: Column) -> Column:
        return regexp_replace(decode_entities(text_node, entities), _PADDING, "")

    decoded_text = array_join(
        transform(split(anchor, f"(?is)<{_MARKUP}"), decode_and_trim), ""
    )
    return when(anchor.contains("&"), decoded_text).otherwise(
        regexp_replace(anchor, _MARKUP_AND_PADDING, "")
    )
