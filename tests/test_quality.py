"""Tests for the data quality checks on small handcrafted inputs. All names and payloads are synthetic."""

from __future__ import annotations

from datetime import date

from ratevault.model import CASH_PAGES, CASH_STAGE, REFERENCE_DOCUMENTS
from ratevault.quality.extraction import compute_extraction_health, find_misread_rates
from ratevault.quality.names import find_name_variants
from ratevault.vault.feeds import CASH_FEED
from ratevault.vault.mart import MART
from tests.support.compare import assert_rows_equal
from tests.support.tables import cash_row, reference_document, fetch_row, cash_page


def test_case_whitespace_and_homoglyph_variants_map_to_most_frequent_name(spark, frame):
    variants = [
        "dovkav",
        " DOVKAV ",
        "D\N{CYRILLIC CAPITAL LETTER O}VKAV",
        "DOV\N{GREEK CAPITAL LETTER KAPPA}AV",
    ]
    pairs = ["DOVKAV", "DOVKAV", "DOVKA", "DOV KAV", *variants]
    stage_df = frame(
        CASH_STAGE, [cash_row("2024-02-01", "1", "2", pair=pair) for pair in pairs]
    )
    actual_df = find_name_variants(MART.empty(spark), {CASH_FEED: stage_df})
    assert_rows_equal(
        actual_df, [("currency_pair", name, 1, "DOVKAV", 2) for name in variants]
    )


def test_detects_non_ascii_case_and_whitespace_variants(spark, frame):
    variants = {
        "БАНК": "банк",
        "CAFÉ": "café",
        "desk\N{NO-BREAK SPACE}": "desk",
        "\N{EM SPACE}kiosk\n": "kiosk",
    }
    sources = [*variants, *variants.values(), *variants.values(), "cafe"]
    stage_df = frame(
        CASH_STAGE, [cash_row("2024-02-01", "1", "2", source) for source in sources]
    )
    assert_rows_equal(
        find_name_variants(MART.empty(spark), {CASH_FEED: stage_df}).select(
            "name", "usual_name"
        ),
        variants.items(),
    )


def test_extraction_health_flags_layout_changes_but_not_outages(frame):
    valid = cash_page("1", "2")
    changed = cash_page("1", "2").replace("detailed", "moved")
    responses = {
        "redesigned": [valid, changed, changed],
        "recovered": [changed, changed, valid],
        "shaky": [changed, valid, changed],
    }
    polls = [
        (source, hour, payload, 200)
        for source, payloads in responses.items()
        for hour, payload in enumerate(payloads)
    ]
    polls += [("down", 0, valid, 200), ("down", 1, "", 503), ("down", 2, None, None)]
    pages = [
        fetch_row(n, f"2024-02-01 0{hour}", *response, source)
        for n, (source, hour, *response) in enumerate(polls)
    ]

    health_df = compute_extraction_health(
        {CASH_FEED: frame(CASH_PAGES, pages * 2)}, broken_after=2
    )
    expected = {
        "redesigned": "broken",
        "recovered": "working",
        "shaky": "failing",
        "down": "working",
    }
    assert_rows_equal(health_df.select("exchange_name", "status"), expected.items())


def test_multi_unit_and_wrong_date_rates_are_flagged_as_misread(frame):
    payloads = [
        reference_document(("02.02.2024", "1,000000004")),
        reference_document(("02.02.2024", "50")).replace(
            "<Value>", "<Nominal>100</Nominal><Value>"
        ),
        reference_document(("01.02.2024", "3"), ("02.02.2024", "4")),
        reference_document(("01.02.2024", "5")),
    ]
    documents_df = frame(
        REFERENCE_DOCUMENTS,
        [
            fetch_row(n, "2024-02-01 16:00", payload)
            for n, payload in enumerate(payloads)
        ],
    )
    rate_date = date(2024, 2, 2)
    assert_rows_equal(
        find_misread_rates(documents_df).drop("exchange_name", "currency_code"),
        [
            (1, rate_date, 50, 0.5, "other_rate"),
            (2, rate_date, 3, 4.0, "other_rate"),
            (3, rate_date, 5, None, "day_not_stated"),
        ],
    )
