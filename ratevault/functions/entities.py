"""Decode HTML character references using only built-in Spark functions."""

from __future__ import annotations

import json
from collections.abc import Mapping
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    decode,
    from_json,
    lit,
    lower,
    lpad,
    ltrim,
    regexp_extract_all,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
)

Entities = Mapping[str, str]

# Sufficient for parsing numbers: text with any other named entity is non-numeric, decoded or not.
PLAIN_ENTITIES: Entities = {
    name: text for name, text in html5.items() if text.isascii() or text.isspace()
}
# Spark map lookups are linear scans, so the common entities come first.
ALL_ENTITIES: Entities = {**PLAIN_ENTITIES, **html5}

# HTML interprets the numeric references 128 to 159 as Windows-1252 characters.
_WINDOWS_1252 = {
    chr(code): bytes([code]).decode("cp1252", "ignore") or chr(code)
    for code in range(128, 160)
}
_NUMERIC_REFERENCE = r"&#[0-9]++;?|&#[xX][0-9a-fA-F]++;?"
# Matches hex code points from 1 to 10FFFF, excluding surrogates.
_VALID_CODE_POINT = r"(?i)\A(?!0\z|d[89a-f]..\z)(?:.{1,5}|10.{4})\z"


def decode_entities(text: Column, entities: Entities = ALL_ENTITIES) -> Column:
    """Decode numeric references and the named ``entities``, leaving other ampersands unchanged."""
    # Spark constant-folds the JSON into one literal, whereas create_map would need an expression per entry.
    entities_json = json.dumps({f"&{name}": value for name, value in entities.items()})
    entity_map = from_json(lit(entities_json), "map<string,string>")
    no_semicolon_pattern = "|".join(
        sorted(
            (name for name in entities if not name.endswith(";")), key=len, reverse=True
        )
    )
    token_pattern = rf"[^&]+|{_NUMERIC_REFERENCE}|&[A-Za-z][A-Za-z0-9]*+;|&(?:{no_semicolon_pattern})?"

    def decode_token(token: Column) -> Column:
        return (
            when(~token.startswith("&"), token)
            .when(token.startswith("&#"), _decode_numeric_reference(token))
            .otherwise(coalesce(try_element_at(entity_map, token), token))
        )

    decoded = array_join(
        transform(regexp_extract_all(text, lit(token_pattern), 0), decode_token), ""
    )
    return when(text.contains("&"), decoded).otherwise(text)


def _decode_numeric_reference(token: Column) -> Column:
    """Decode a reference such as ``&#44;`` or ``&#x2C;``. Spark's ``char`` only supports code points up to 255."""
    digits = btrim(token, lit("&#xX;"))
    is_hex = lower(token).startswith("&#x")
    code_point = when(is_hex, ltrim(digits, lit("0"))).otherwise(
        F.hex(digits.try_cast("int"))
    )
    character = decode(
        unhex(concat(lit("0000FEFF"), lpad(code_point, 8, "0"))), "UTF-32"
    )
    remapped = translate(
        character, "".join(_WINDOWS_1252), "".join(_WINDOWS_1252.values())
    )
    return when(code_point.rlike(_VALID_CODE_POINT), remapped).otherwise(
        "\N{REPLACEMENT CHARACTER}"
    )
