"""Compute expected results from the landed payloads row by row, using parsers independent of the library's."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from html.parser import HTMLParser
from itertools import takewhile
from typing import NamedTuple
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

from ratevault.vault.feeds import CASH_FEED, REFERENCE_FEED, Feed
from tests.support.compare import collect_rows

# Exclude the four ASCII separators that Python treats as whitespace but Unicode does not.
_WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)


class Fetch(NamedTuple):
    fetch_id: int
    fetched_at: datetime
    exchange_name: str
    currency_code: str | None
    status_code: int | None
    payload: str | None


class _AnchorParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.anchors: list[tuple[str, list[str]]] = []
        self._pieces: list[str] = [""]

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self._pieces = []
            self.anchors.append((dict(reversed(attrs)).get("href") or "", self._pieces))
        self._pieces.append("")

    def handle_endtag(self, tag):
        if tag == "a":
            self._pieces = []
        self._pieces.append("")

    def handle_comment(self, data):
        self._pieces.append("")

    def handle_data(self, data):
        if self.cdata_elem is None:
            self._pieces[-1] += data


def anchors(html: str | None) -> list[tuple[str, str]]:
    """Return the href and text of every anchor."""
    parser = _AnchorParser()
    parser.feed(html or "")
    parser.close()
    return [
        (href, "".join(fragment.strip(_WHITE_SPACE) for fragment in fragments))
        for href, fragments in parser.anchors
    ]


def parse_decimal(text: str | None) -> Decimal | None:
    text = (text or "").strip(_WHITE_SPACE).replace(",", ".")
    return Decimal(text) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text) else None


def round_half_up(value: Decimal, scale: int) -> Decimal:
    return value.quantize(Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=200))


def parse_stage_rate(text: str | None) -> Decimal | None:
    value = parse_decimal(text)
    return (
        round_half_up(value, 8)
        if value is not None and abs(round_half_up(value, 8)) < 10**10
        else None
    )


def read_fetches(data_dir: str, feed: Feed) -> list[Fetch]:
    landed_rows = collect_rows(
        pq.read_table(feed.landed.path_in(data_dir), columns=list(Fetch._fields))
    )
    return [Fetch(*row) for row in dict.fromkeys(landed_rows)]


def expected_staged_rows(data_dir: str, feed: Feed) -> list[tuple]:
    """Return the ID, timestamp, source, pair and parsed values of each accepted fetch."""
    return [
        (*fetch[:4], *values)
        for fetch, values in _parse_fetches(data_dir, feed)
        if isinstance(values, tuple)
    ]


def expected_rejected_rows(data_dir: str, feed: Feed) -> list[tuple]:
    return [
        (*fetch[:4], reason)
        for fetch, reason in _parse_fetches(data_dir, feed)
        if isinstance(reason, str)
    ]


def expected_recovered_rows(data_dir: str) -> list[tuple]:
    """Like :func:`expected_staged_rows`, for pages that yield a quote only when any amount tier is accepted."""
    rejected = (
        fetch
        for fetch, outcome in _parse_fetches(data_dir, CASH_FEED)
        if outcome in ("too_few_links", "bad_number")
    )
    reparsed = ((fetch, _parse_cash_values(fetch, tier="")) for fetch in rejected)
    return [
        (*fetch[:4], *values, _first_matching_href(fetch))
        for fetch, values in reparsed
        if isinstance(values, tuple)
    ]


def _first_matching_href(fetch: Fetch) -> str:
    href_substring = f"/detailed/{fetch.currency_code[:3].lower()}?tab="
    return next(href for href, _ in anchors(fetch.payload) if href_substring in href)


def mart(data_dir: str, feed: Feed) -> list[tuple]:
    """Return the expected mart rows after loading only this feed's payloads into an empty warehouse."""
    rates = defaultdict(list)
    for _, fetched_at, source, pair, first, second in expected_staged_rows(
        data_dir, feed
    ):
        if feed is CASH_FEED:
            rates[source, pair, "buy", fetched_at.date(), fetched_at].append(first)
            rates[source, pair, "sell", fetched_at.date(), fetched_at].append(second)
        else:
            rates[source, pair, "reference", first, fetched_at].append(second)
    return [
        (*key[:3], round_half_up(max(values), 6), *key[3:])
        for key, values in rates.items()
        if len(key[0]) <= 100
    ]


def expected_rate_board(data_dir: str) -> list[tuple]:
    rates_by_key = defaultdict(list)
    for fetch in read_fetches(data_dir, CASH_FEED):
        for href, text in anchors(fetch.payload if fetch.status_code == 200 else None):
            if match := re.search(r"/detailed/([a-z]{3})\?tab=([0-9]+)", href):
                rates_by_key[fetch.fetch_id, match[1].upper(), match[2]].append(
                    parse_stage_rate(text)
                )
    return [(*key, *[*rates, None][:2]) for key, rates in rates_by_key.items()]


def expected_link_texts(data_dir: str) -> Iterator[tuple]:
    for page_id, html in collect_rows(
        pq.read_table(f"{data_dir}/pages.parquet", columns=["page_id", "html"])
    ):
        texts = [text for href, text in anchors(html) if "/t" in href]
        yield page_id, len(texts), *[*texts, None, None][:2]


def expected_history_records(data_dir: str) -> Iterator[tuple]:
    for fetch in read_fetches(data_dir, REFERENCE_FEED):
        root = _parse_xml_root(fetch)
        for position, record in enumerate(
            root.getElementsByTagName("Record") if root else [], 1
        ):
            text_by_tag = {
                child.nodeName: _element_text(child)
                for child in reversed(record.childNodes)
            }
            value = parse_decimal(text_by_tag.get("Value"))
            nominal = parse_decimal(text_by_tag.get("Nominal", "1"))
            unit_rate = (
                float(value / nominal)
                if value is not None and nominal is not None and nominal > 0
                else None
            )
            yield fetch.fetch_id, position, *fetch[2:4], _parse_date(
                record.getAttribute("Date")
            ), unit_rate


def expected_refetch_requests(data_dir: str) -> Iterator[tuple]:
    attempts_by_request = defaultdict(list)
    for fetch in read_fetches(data_dir, REFERENCE_FEED):
        attempts_by_request[
            fetch.exchange_name,
            fetch.currency_code,
            fetch.fetched_at.date() + timedelta(days=1),
        ].append(fetch)
    for (source, pair, day), attempts in attempts_by_request.items():
        if pair is not None and not any(map(_parse_xml_root, attempts)):
            latest_attempt = max(
                attempts, key=lambda fetch: (fetch.fetched_at, fetch.fetch_id)
            )
            yield source, pair, day, day.strftime("%d/%m/%Y"), len(
                attempts
            ), latest_attempt.status_code


def expected_extraction_health(data_dir: str) -> Iterator[tuple]:
    responses_by_key = defaultdict(list)
    for feed in (CASH_FEED, REFERENCE_FEED):
        for fetch, outcome in _parse_fetches(data_dir, feed):
            if outcome not in ("http_status", "bad_key"):
                is_parseable = isinstance(outcome, tuple) or outcome == "no_record"
                responses_by_key[
                    feed.name, fetch.exchange_name, fetch.currency_code
                ].append((fetch.fetched_at, is_parseable))
    for key, responses in responses_by_key.items():
        success_times = [
            fetched_at for fetched_at, is_parseable in responses if is_parseable
        ]
        consecutive_failures = len(
            list(
                takewhile(
                    lambda response: not response[1], sorted(responses, reverse=True)
                )
            )
        )
        status = ["working", "failing", "failing", "broken"][
            min(consecutive_failures, 3)
        ]
        yield *key, len(responses), len(responses) - len(success_times), max(
            success_times, default=None
        ), consecutive_failures, status


def expected_misread_rates(data_dir: str) -> Iterator[tuple]:
    published_rates = {
        (fetch_id, day): rate
        for fetch_id, *_, day, rate in expected_history_records(data_dir)
        if rate is not None
    }
    for fetch_id, _, source, pair, day, rate in expected_staged_rows(
        data_dir, REFERENCE_FEED
    ):
        published_rate = published_rates.get((fetch_id, day))
        if published_rate is None or not math.isclose(
            rate, published_rate, rel_tol=1e-8, abs_tol=1e-8
        ):
            yield fetch_id, source, pair, day, rate, published_rate, (
                "day_not_stated" if published_rate is None else "other_rate"
            )


def _parse_fetches(data_dir: str, feed: Feed) -> Iterator[tuple[Fetch, tuple | str]]:
    for fetch in read_fetches(data_dir, feed):
        if fetch.status_code != 200:
            yield fetch, "http_status"
        elif (
            fetch.currency_code is None
            or len(fetch.currency_code) > 6
            or len(fetch.exchange_name) > 255
        ):
            yield fetch, "bad_key"
        else:
            yield fetch, (
                _parse_cash_values(fetch)
                if feed is CASH_FEED
                else _parse_reference_values(fetch)
            )


def _parse_cash_values(fetch: Fetch, tier: str = "1000") -> tuple | str:
    href_substring = f"/detailed/{fetch.currency_code[:3].lower()}?tab={tier}"
    rates = tuple(
        parse_stage_rate(text)
        for href, text in anchors(fetch.payload)
        if href_substring in href
    )[:2]
    if len(rates) < 2:
        return "too_few_links"
    return "bad_number" if None in rates else rates


def _parse_reference_values(fetch: Fetch) -> tuple | str:
    root = _parse_xml_root(fetch)
    if root is None:
        return "malformed"
    if not root.getElementsByTagName("Record"):
        return "no_record"
    values = root.getElementsByTagName("Value")
    rate = parse_stage_rate(_element_text(values[0])) if values else None
    return (
        "bad_number"
        if rate is None
        else (fetch.fetched_at.date() + timedelta(days=1), rate)
    )


def _parse_xml_root(fetch: Fetch) -> minidom.Element | None:
    try:
        return (
            minidom.parseString(fetch.payload or "").documentElement
            if fetch.status_code == 200
            else None
        )
    except ExpatError:
        return None


def _element_text(element: minidom.Node) -> str:
    return "".join(
        child.data for child in element.childNodes if isinstance(child, minidom.Text)
    )


def _parse_date(text: str) -> date | None:
    try:
        return (
            datetime.strptime(text, "%d.%m.%Y").date()
            if re.fullmatch(r"\d\d\.\d\d\.\d{4}", text)
            else None
        )
    except ValueError:
        return None
