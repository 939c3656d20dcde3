"""Unit tests for the hash key, date, number and payload parsing functions. All payloads are synthetic."""

from __future__ import annotations

import html
from datetime import UTC, date
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, transform

from ratevault.functions import utc
from ratevault.functions.anchors import extract_anchor_text, anchors, extract_href
from ratevault.functions.documents import document_outline
from ratevault.functions.entities import decode_entities
from ratevault.functions.keys import hash_key, timestamp_text
from ratevault.functions.numbers import parse_number
from ratevault.model import STAGE_RATE_DECIMAL
from tests.support import brute_force
from tests.support.tables import at, md5


def apply(spark, column_fn, values) -> list:
    """Apply a column function to each value and return the results."""
    # Coalesce to force a Spark job; otherwise the optimizer would evaluate the local relation itself.
    df = spark.createDataFrame(pa.table({"value": list(values)})).coalesce(1)
    return (
        df.select(column_fn(col("value")).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


def assert_maps(spark, column_fn, cases: dict) -> None:
    assert dict(zip(cases, apply(spark, column_fn, cases))) == cases


def with_utc_timestamp_keys(cases: dict) -> dict:
    return {at(text).replace(tzinfo=UTC): value for text, value in cases.items()}


def parsed_anchors(spark, pages: list[str]) -> list[list[tuple]]:
    def extract_href_text_pairs(page):
        return transform(
            anchors(page),
            lambda anchor: array(extract_href(anchor), extract_anchor_text(anchor)),
        )

    return [
        [tuple(anchor) for anchor in page]
        for page in apply(spark, extract_href_text_pairs, pages)
    ]


def test_key_timestamps_are_utc_without_trailing_zeros(strained):
    cases = {
        "2024-02-03 09:00:01.250": "2024-02-03 09:00:01.25+00",
        "2024-02-03 09:00:10": "2024-02-03 09:00:10+00",
        "2024-03-10 02:30:00.000001": "2024-03-10 02:30:00.000001+00",
        "1899-12-31 23:59:59.999999": "1899-12-31 23:59:59.999999+00",
    }
    assert_maps(strained, timestamp_text, with_utc_timestamp_keys(cases))


def test_hash_key_uses_exact_text_and_propagates_nulls(spark):
    cases = {
        "DOVKAV": md5("DOVKAVбанкbuy"),
        "dovkav ": md5("dovkav банкbuy"),
        None: None,
    }
    assert_maps(spark, lambda pair: hash_key(pair, lit("банк"), lit("buy")), cases)
    assert_maps(
        spark,
        lambda pair: hash_key(pair, lit("a"), delimiter="|"),
        {"X": md5("X|a"), None: None},
    )


def test_date_functions_ignore_session_time_zone(strained):
    utc_cases = {
        "1969-12-31 23:59:59.999999": date(1969, 12, 31),
        "2024-02-03 00:00": date(2024, 2, 3),
    }
    assert_maps(strained, utc.utc_date, with_utc_timestamp_keys(utc_cases))
    midnight_cases = {
        "2024-02-03 00:00": date(2024, 2, 3),
        "2024-02-03 00:00:00.000001": date(2024, 2, 4),
    }
    assert_maps(
        strained, utc.next_midnight_date, with_utc_timestamp_keys(midnight_cases)
    )
    berlin_cases = {
        "2024-01-15 22:30": date(2024, 1, 15),
        "2024-07-15 22:30": date(2024, 7, 16),
    }
    assert_maps(
        strained,
        lambda timestamp: utc.date_in_zone(timestamp, "Europe/Berlin"),
        with_utc_timestamp_keys(berlin_cases),
    )


def test_parse_number_accepts_only_plain_decimals(spark):
    valid_cases = {
        "64,15": Decimal("64.15"),
        " +7.5\n": Decimal("7.5"),
        "-0,000000005": Decimal("-0.00000001"),
        "9999999999,999999994": Decimal("9999999999.99999999"),
        "1," + "0" * 60 + "1": Decimal(1),
    }
    invalid_inputs = [
        None,
        "",
        "1 000",
        "1e3",
        "5.",
        ".5",
        "1,2,3",
        "NaN",
        "١٢",
        "9999999999,999999995",
        "9" * 60,
    ]
    assert_maps(
        spark,
        lambda text: parse_number(text, STAGE_RATE_DECIMAL),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_entities_are_decoded_once_matching_html_unescape(spark):
    texts = [
        "a&amp;b",
        "&amp;amp;",
        "&#44;&#x2C;&#X2c",
        "&nbsp7",
        "&#128512;",
        "&#128;",
        "&#0;&#xD800;&#9999999999;",
    ]
    texts += ["&unknown; & &#; &", "&NotEqualTilde;", "?a=1&b=2"]
    assert_maps(spark, decode_entities, {text: html.unescape(text) for text in texts})


def test_unclosed_anchor_ends_at_next_anchor_or_end_of_page(spark):
    pages = [
        '<a href="1">x<a href="2">y',
        '<a href="1">x</a><a href="2',
        '<a href="1">x</a><!-- <a href="2">y</a>',
    ]
    assert parsed_anchors(spark, pages) == [
        [("1", "x"), ("2", "y")],
        [("1", "x")],
        [("1", "x")],
    ]


def test_table_cell_ends_unclosed_anchor_and_closed_anchor_allows_block_elements(spark):
    pages = [
        '<td><a href="1"><b>6</b>4</td><td>EUR</td>',
        '<a href="1"><div>6</div><p>4</p></a>',
    ]
    assert parsed_anchors(spark, pages) == [[("1", "64")]] * 2


@pytest.mark.parametrize(
    "filler", ["<b>", "<", " ", "&amp;", "<!--x-->", '<i a="b" c=d>']
)
def test_large_pages_parse_without_stack_overflow_or_quadratic_time(spark, filler):
    page = f'{filler * 50_000}<a href="1">{filler * 50_000}7</a><a {"x=y " * 50_000}href=2>8</a>'
    (page_anchors,) = parsed_anchors(spark, [page])
    assert [(href, text[-1]) for href, text in page_anchors] == [("1", "7"), ("2", "8")]


_FRAGMENTS = [
    *(
        '<a href="/x">',
        "<A HREF='/y&amp;z' href=w>",
        "<a\thref = v id=1>",
        '<a title="href=u>">',
        "</a>",
        "</A\n>",
    ),
    *(
        "<b>",
        "</b>",
        "<br/>",
        '<img alt="<a href=t>">',
        '<abbr href="s">',
        "<!-- <a href=r> -->",
    ),
    *("<script>'<a href=q>'</script>", "<Style media=p>a > b {}</STYLE>"),
    *("1,5", " ", " ", "\n", "&nbsp;", "&#44;", "&lt;b&gt;", " < ", " & ", "é"),
]


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.sampled_from(_FRAGMENTS), min_size=6).map("".join), min_size=40
    )
)
def test_anchors_match_reference_html_parser(spark, pages):
    assert parsed_anchors(spark, pages) == [brute_force.anchors(page) for page in pages]


def test_xml_parser_rejects_external_entities_and_unbounded_entity_expansion(
    spark, tmp_path
):
    (tmp_path / "private").write_text("42")
    xxe_document = f'<!DOCTYPE a [<!ENTITY e SYSTEM "file://{tmp_path}/private">]><a><Record/><Value>&e;</Value></a>'
    nested_entities = "".join(
        f'<!ENTITY e{level + 1} "{f"&e{level};" * 10}">' for level in range(9)
    )
    xml_bomb = f'<!DOCTYPE a [<!ENTITY e0 "1234567890">{nested_entities}]><a><Record/><Value>&e9;</Value></a>'
    malformed_outline = {"has_record": None, "first_value": None, "records": []}
    assert apply(spark, document_outline, [xxe_document, xml_bomb]) == [
        malformed_outline,
        malformed_outline,
    ]
