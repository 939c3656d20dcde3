"""Pseudonymize PII by replacing it with realistic, format-preserving surrogates.

Placeholders such as ``<EMAIL>`` would teach a model to generate placeholders. A surrogate preserves
the type, script, case and format of the original, and the gender of a name. Surrogates are derived
from a secret key, so a guess at the original cannot be verified without the key.

- *Coreference.* All mentions of an entity map to the same surrogate across the corpus, regardless of
  punctuation or case. If a text names a person, standalone parts of that name are also replaced.
- *Uniqueness.* No two entities of the same kind share a surrogate, and no surrogate equals another
  entity's real value. Given names are not identifying, so they are permuted among themselves.

Only built-in Spark functions are used. Texts without PII are never shuffled.
"""

from __future__ import annotations

import hmac
import string
from collections.abc import Callable
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    contains,
    count_if,
    element_at,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from ratevault.llm.columns import add_struct_fields, pack_other_columns, let, quoted
from ratevault.llm.pii_patterns import (
    ALPHABETS,
    GIVEN_NAMES,
    HEX_ALPHABETS,
    IDENTIFIERS,
    SCRIPT_ALPHABETS,
    SURNAME,
    TITLES,
    PiiPattern,
)
from ratevault.operators.joins import lookup_join, prefilter_by_keys, union_all
from ratevault.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_result,
)

# After this many collisions a format is considered saturated, and each further attempt widens it.
EXACT_FORMAT_ATTEMPTS = 4
MAX_ATTEMPTS = 32

_DIGIT_KINDS = ("phone", "card", "ssn")
_START, _END = r"(?<![\p{L}\d])", r"(?![\p{L}\d])"
_GIVEN_NAME = "|".join(chain.from_iterable(GIVEN_NAMES.values()))
_NAME = r"(?:O'|Ma?c(?=\p{Lu}))?\p{Lu}\p{Ll}{1,30}+"
_FULL_NAME = rf"(?:(?:{_GIVEN_NAME}) ){{1,3}}(?:\p{{Lu}}\. )?{_NAME}(?:-{_NAME})?"
_PERSON = rf"(?=[\p{{Lu}}г])(?:(?:{TITLES}) (?:{_FULL_NAME}|{_NAME}(?:[ -]{_NAME})?)|{_FULL_NAME})"
_IDENTIFIER = "|".join(pattern.in_text for pattern in IDENTIFIERS)
_PII_PATTERNS = (*IDENTIFIERS, PiiPattern("given", f"(?iu:{_GIVEN_NAME})"), SURNAME)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add a ``replacements`` count.

    Returns one row per input row, including duplicates, and requires no id column. Texts without PII,
    including null and empty ones, are unchanged. Texts are scanned in full regardless of length.
    If two entities collide on a surrogate, the one with the smaller value keeps it. An existing
    ``replacements`` column is overwritten and other columns are preserved. Empty input returns no rows.

    Query plans contain a value derived from ``key``, so treat Spark logs as being as sensitive as the key.
    """
    rows = docs.select(
        "text",
        pack_other_columns(docs, "replacements")
        .withField("text", lit(""))
        .alias("row"),
    )
    has_pii = coalesce(
        col("text").rlike(f"{_START}(?:{_IDENTIFIER}|{_PERSON}){_END}"), lit(False)
    )
    pseudonymized = materialize_result(
        lambda: _replace_mentions(rows.filter(has_pii), key)
    )
    rows = pseudonymized.unionByName(
        rows.filter(~has_pii).withColumn("replacements", lit(0))
    )
    result = rows.select(
        col("row").withField("text", col("text")).alias("row"), "replacements"
    )
    return result.select("row.*", "replacements").select(
        *map(quoted, docs.drop("replacements").columns), "replacements"
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a ``surrogate`` to each distinct ``kind`` and canonical ``value``.

    Each attempt generates one candidate per pending entity. A candidate is rejected if it is a real value
    or already assigned. When candidates collide, the smallest ``value`` wins. Rejected entities are retried.
    """
    pending = originals = materialize(entities.select("kind", "value").distinct())
    real_values = originals.filter("kind != 'given'").selectExpr(
        "kind", "value AS surrogate"
    )
    assigned: list[DataFrame] = []
    for attempt in range(MAX_ATTEMPTS):
        candidates = pending.select(
            "kind", "value", _propose_surrogate(key, attempt).alias("surrogate")
        )
        reserved = union_all(
            [real_values, *(batch.drop("value") for batch in assigned)]
        )
        if assigned:
            candidates = materialize(candidates)
            reserved = prefilter_by_keys(reserved, candidates.drop("value"))
        combined = union_all([candidates, reserved])
        is_first = (
            row_number().over(
                Window.partitionBy("kind", "surrogate").orderBy(
                    asc_nulls_first("value")
                )
            )
            == 1
        )
        ranked = combined.withColumn("won", is_first).filter("value IS NOT NULL")
        ranked, metrics = materialize_with_metrics(
            ranked, collisions=count_if(~col("won"))
        )
        assigned.append(ranked.filter("won").drop("won"))
        if not metrics["collisions"]:
            return union_all(assigned)
        pending = ranked.filter("NOT won")
    raise RuntimeError(
        f"{metrics['collisions']} entities found no free surrogate in {MAX_ATTEMPTS} attempts"
    )


def _replace_mentions(rows: DataFrame, key: str) -> DataFrame:
    """Split texts on their PII mentions, look up the surrogates, and reassemble the texts."""
    pattern = col("pattern")
    rows = add_struct_fields(
        rows, struct(_mention_pattern(col("text")).alias("pattern"))
    )
    matches = regexp_extract_all("text", pattern, lit(0)).alias("found")
    # Materialize the ids with the rows so that a task retry cannot change them.
    row_id = monotonically_increasing_id().alias("number")
    split_texts = materialize(
        rows.select(row_id, "row", matches, split("text", pattern).alias("between"))
    )

    mentions = split_texts.select(
        "number", posexplode("found").alias("place", "mention")
    )
    mentions = materialize(
        add_struct_fields(mentions, _parse_mention(col("mention"))).withColumn(
            "value", _canonical_value()
        )
    )
    with_surrogates = lookup_join(
        mentions, assign_surrogates(mentions, key), ["kind", "value"]
    )
    edit = struct(
        "place", concat("lead", _match_surface_format(), "tail").alias("text")
    )
    edits = with_surrogates.groupBy("number").agg(
        sort_array(collect_list(edit))["text"].alias("edits")
    )

    text = array_join(
        zip_with(
            "between",
            "edits",
            lambda segment, replacement: concat_ws("", segment, replacement),
        ),
        "",
    )
    return split_texts.join(edits, "number").select(
        text.alias("text"), "row", size("edits").alias("replacements")
    )


def _mention_pattern(text: Column) -> Column:
    """Build a per-text regex matching any identifier, or any part of a person's name found in the text."""
    people = array_join(
        regexp_extract_all(text, lit(f"{_START}{_PERSON}{_END}"), lit(0)), " "
    )
    names = regexp_extract_all(people, lit(f"{_START}(?!(?:{TITLES}) ){_NAME}"), lit(0))
    variants = transform(
        array_distinct(names),
        lambda name: concat(lit("|"), name, lit("|"), upper(name)),
    )
    return concat(
        lit(f"{_START}(?:{_IDENTIFIER}"), array_join(variants, ""), lit(f"){_END}")
    )


def _parse_mention(mention: Column) -> Column:
    def extract_parts(pattern: PiiPattern) -> Column:
        groups = enumerate(("lead", "surface", "tail"), start=1)
        parts = (
            regexp_extract(mention, pattern.whole, group).alias(name)
            for group, name in groups
        )
        return when(
            mention.rlike(pattern.whole),
            struct(lit(pattern.kind).alias("kind"), *parts),
        )

    return coalesce(*map(extract_parts, _PII_PATTERNS))


def _canonical_value() -> Column:
    """Normalize a mention so that all spellings of an entity share one value."""
    kind, surface = col("kind"), col("surface")
    normalized = when(kind == "secret", surface).otherwise(F.lower(surface))
    return when(kind.isin(*_DIGIT_KINDS), _extract_digits(surface)).otherwise(
        normalized
    )


def _match_surface_format() -> Column:
    """Format the surrogate with the punctuation and case of the mention it replaces."""
    kind = col("kind")
    surface = col("surface")
    surrogate = col("surrogate")

    def replace_digit(char: Column, index: Column) -> Column:
        digit = substring(
            surrogate, length(_extract_digits(left(surface, index + 1))), 1
        )
        return when(char.rlike(r"\d"), digit).otherwise(char)

    def match_case(char: Column, index: Column) -> Column:
        return when(
            substring(surface, index + 1, 1).rlike(r"\p{Lu}"), upper(char)
        ).otherwise(char)

    extra_digits = substr(surrogate, length("value") + 1)
    return (
        when(
            kind.isin(*_DIGIT_KINDS),
            concat(_map_chars(surface, replace_digit), extra_digits),
        )
        .when(kind == "secret", surrogate)
        .when(surface == upper(surface), upper(surrogate))
        .otherwise(_map_chars(surrogate, match_case))
    )


def _propose_surrogate(key: str, attempt: int) -> Column:
    kind, value = col("kind"), col("value")
    extra_chars = max(attempt + 1 - EXACT_FORMAT_ATTEMPTS, 0)
    template = concat(repeat(left(value, lit(1)), extra_chars), value)

    def generate_candidate(seed: Column) -> Column:
        randomised = _randomise_chars(template, seed)
        first = left(value, lit(1))
        rest = substr(randomised, lit(2))
        area_digit = when(first == "0", first).otherwise(
            (_random_index(seed, lit(-1), lit(8)) + 2).cast("string")
        )
        return (
            when(kind == "given", _given_name_permutation(key)[value])
            .when(
                kind == "ipv4",
                _random_ipv4_address(value, seed, same_widths=not extra_chars),
            )
            .when(
                kind == "card",
                let(concat(first, substr(randomised, lit(3))), _append_luhn_digit),
            )
            .when(kind == "phone", concat(area_digit, rest))
            .otherwise(randomised)
        )

    return let(
        sha2(
            concat_ws("\0", lit(_hmac_hex(key, f"attempt {attempt}")), kind, value), 384
        ),
        generate_candidate,
    )


def _randomise_chars(template: Column, seed: Column) -> Column:
    """Replace each character with a random one of the same class, preserving hex format and punctuation."""

    def randomise_with(alphabets: Column) -> Column:
        def replace_char(char: Column, index: Column) -> Column:
            lower = F.lower(char)
            matching_alphabet = get(
                F.filter(alphabets, lambda alphabet: contains(alphabet, lower)), 0
            )
            by_script = (
                when(char.rlike(rf"\p{{Is{name}}}"), letters)
                for name, letters in SCRIPT_ALPHABETS.items()
            )
            alphabet = coalesce(
                matching_alphabet,
                *by_script,
                when(char.rlike(r"\p{L}"), string.ascii_lowercase),
                char,
            )
            random_char = let(
                alphabet,
                lambda letters: substring(
                    letters, _random_index(seed, index, length(letters)) + 1, 1
                ),
            )
            return let(
                random_char,
                lambda new_char: when(char == lower, new_char).otherwise(
                    upper(new_char)
                ),
            )

        return _map_chars(template, replace_char)

    is_hex = template.rlike(r"^(?=.*\d)[\p{XDigit}:-]+$")
    return let(
        when(is_hex, lit(list(HEX_ALPHABETS))).otherwise(lit(list(ALPHABETS))),
        randomise_with,
    )


def _given_name_permutation(key: str) -> Column:
    """Map each given name to the next one of the same script and gender, in a key-dependent cyclic order."""
    successors = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            (name.lower() for name in names), key=lambda name: _hmac_hex(key, name)
        )
        successors |= zip(cycle, cycle[1:] + cycle[:1])
    return str_to_map(
        lit(",".join(f"{name}:{successor}" for name, successor in successors.items()))
    )


def _random_ipv4_address(original: Column, seed: Column, same_widths: bool) -> Column:
    def randomise_octet(octet: Column, index: Column) -> Column:
        min_value, num_choices = lit(1), lit(254)
        if same_widths:
            min_value, num_choices = (
                element_at(lit(values), length(octet))
                for values in ([1, 10, 100], [9, 90, 155])
            )
        return (min_value + _random_index(seed, index, num_choices)).cast("string")

    return array_join(transform(split(original, r"\."), randomise_octet), ".")


def _append_luhn_digit(digits: Column) -> Column:
    """Append the check digit that makes the Luhn sum a multiple of ten."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return let(
            digit.cast("int") * (2 - index % 2),
            lambda term: when(term > 9, term - 9).otherwise(term),
        )

    total = aggregate(
        transform(split(reverse(digits), ""), luhn_term), lit(0), lambda acc, x: acc + x
    )
    return concat(digits, pmod(-total, lit(10)).cast("string"))


def _map_chars(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return array_join(transform(split(text, ""), func), "")


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, r"\D", "")


def _random_index(seed: Column, position: Column, num_choices: Column) -> Column:
    return pmod(xxhash64(seed, position), num_choices).cast("int")


def _hmac_hex(key: str, message: str) -> str:
    return hmac.digest(key.encode(), message.encode(), "sha256").hex()
