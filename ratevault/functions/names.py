"""Normalisation for matching names that look alike but differ in the exact text that the vault hashes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, translate

# Lower-case letters mapped to the Latin letters they resemble in either lower or upper case.
CYRILLIC_HOMOGLYPHS = dict(zip("авекмнорстух", "abekmhopctyx"))
GREEK_HOMOGLYPHS = dict(zip("αβεζηικμνορτυχ", "abezhikmnoptyx"))


def normalise_name(name: Column | str, homoglyphs: Mapping[str, str]) -> Column:
    """Trim and lower-case a name, and replace ``homoglyphs`` with their Latin equivalents."""
    trimmed = regexp_replace(name, r"\A\p{IsWhite_Space}++|\p{IsWhite_Space}++\z", "")
    return translate(lower(trimmed), "".join(homoglyphs), "".join(homoglyphs.values()))
