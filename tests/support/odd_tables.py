"""Generate a small synthetic warehouse of edge cases, including deliberately corrupted payloads.

Values are sampled from short lists, so ties, duplicates and boundary values are common. The data is
skewed: one series accounts for about a third of the satellite rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import pairwise
from pathlib import Path
from random import Random
from uuid import UUID

from ratevault import model
from ratevault.sources.tables import Table
from tests.support.tables import add_rows, format_key_timestamp, md5

TICK = timedelta(microseconds=1)

# "DOVKA" + "Vdesk" and "DOVKAV" + "desk" produce the same hash key. The last two sources sort differently in UTF-16.
CASH_SOURCES = [
    "desk",
    "Desk",
    "desk ",
    "Vdesk",
    "both",
    'o\'desk "2"',
    "",
    "é" * 100,
    "ｄesk",
    "😀desk",
]
REFERENCE_SOURCES = ["bank", "Bank", "both", "банк"]
CASH_PAIRS = ["DOVKAV", "DOVKA", "KAVDOV", "ZIVKAV", "ZIVAQO", "dovkav", "DOV "]
REFERENCE_PAIRS = ["DOVKAV", "KAVDOV", "ZIVKAV", "AQOKAV", "ZIVAQO", "KAVKAV", "dovkav"]
_CURRENCY_CHAIN = [
    "MMM",
    "BBB",
    "XXX",
    "CCC",
    "WWW",
    "EEE",
    "VVV",
    "FFF",
    "UUU",
    "GGG",
    "TTT",
    "HHH",
]

_CLOCK_TIMES = [timedelta(hours=hours) for hours in (0, 3, 4, 12, 16, 21)]
_CLOCK_TIMES += [
    TICK,
    timedelta(hours=16) - TICK,
    timedelta(hours=24) - TICK,
    timedelta(hours=9, seconds=1.25),
]
_RATES = ["10"] * 3 + [
    "10.5",
    "10.500001",
    "12",
    "12.000001",
    "8",
    "7.999999",
    "9.5",
    "1000",
    "0.000001",
    "0",
    "-1",
]
_STAGE_RATES = [
    *_RATES,
    "10.0000005",
    "10.00000049",
    "-0.0000005",
    "9999999999.99999999",
]

_VALID_NUMBERS = [
    "64,15",
    "64.2",
    "+7",
    "-0,5",
    "1,000000005",
    "2,9999994999",
    "9999999999,999999994",
    "0" * 50 + "3",
]
_INVALID_NUMBERS = [
    "",
    "n/a",
    "1 000,5",
    "1e3",
    "5.",
    ".5",
    "١٢",
    "1,2,3",
    "NaN",
    "9999999999,999999995",
]
_ANCHOR_TEMPLATES = [
    '<a href="{0}">{1}</a>',
    "<A class='a>b' HREF='https://desk.example{0}0'><B> {1} </B></A >",
    "<a\nhref = {0}> {1}　<i></i></a>",
    '<a data-href="/" href="{0}&amp;x=1">&nbsp;<!-- 9 -->{1}&#x20;</a>',
    '<!-- <a href="{0}">1</a> --><a title="{0}" href="/t">{1}</a>',
    '<script>s = "<a href=\'{0}\'>2</a>"</script><STYLE>/* <a href="{0}">3</a> */</STYLE>',
    '<abbr href="{0}">4</abbr><a name="top">5</a> 1 < 2',
    '<a href="/t{0}">&copy; {1} <b>&eacute;</b>&unknown; &#128;</a>',
]
_RECORD_TEMPLATES = [
    '<Record Date="{0}"><Nominal>{2}</Nominal><Value>{1}</Value></Record>',
    '<Series><Record Date="{0}"><Value>\n <![CDATA[{1}]]> </Value><Value>9</Value></Record></Series>',
    '<Record><Nominal/><Old><Value>{1}</Value></Old><Record Date="{0}"><Value>{1}</Value></Record></Record>',
    "<Value>{1}</Value>",
    "<!-- <Record/> --><record><value>{1}</value></record>",
    '<Record Date="{0}"/>',
]
_RECORD_DATES = [
    "27.02.2024",
    "29.02.2024",
    "15.01.2024",
    "30.02.2024",
    "1.2.2024",
    "2024-02-27",
    "",
    "01.01.0000",
]


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    """Write every input table into ``folder``."""
    random = Random(seed)
    _write_stages(folder, random, _write_vault(folder, random))
    add_rows(
        folder, model.CASH_PAGES, _random_fetches(random, CASH_SOURCES, _random_page)
    )
    add_rows(
        folder,
        model.REFERENCE_DOCUMENTS,
        _random_fetches(random, REFERENCE_SOURCES, _random_document),
    )

    events = [
        (
            n % 90,
            _maybe_null(random, _random_timestamp(random)),
            _maybe_null(random, n / 7),
        )
        for n in range(120)
    ]
    events += [(1, datetime(1969, 12, 31), 2.5)] + events[:1] * 60
    add_rows(
        folder,
        Table(
            "events", {"event_id": "bigint", "ts": "timestamp_ntz", "value": "double"}
        ),
        events,
    )
    pages = [(n, _maybe_null(random, _random_page(random, "dov"))) for n in range(60)]
    add_rows(folder, Table("pages", {"page_id": "bigint", "html": "string"}), pages)


def _maybe_null(random: Random, value, null_probability: float = 0.03):
    return None if random.random() < null_probability else value


def _random_timestamp(
    random: Random, start: datetime = datetime(2023, 12, 14), days: int = 46
) -> datetime:
    return start + timedelta(days=random.randrange(days)) + random.choice(_CLOCK_TIMES)


def _write_vault(folder: Path, random: Random) -> list[tuple]:
    """Write the vault tables and return the source, pair, rate type, timestamp and load date of each observation."""
    cash_series = [
        (source, pair)
        for source in CASH_SOURCES
        for pair in ["DOVKAV", *random.sample(CASH_PAIRS[2:], 2)]
    ]
    cash_quotes = [
        (*random.choice(cash_series), _random_timestamp(random)) for _ in range(500)
    ]
    cash_quotes += [
        ("desk", "DOVKAV", _random_timestamp(random, days=10)) for _ in range(500)
    ]
    quotes = [
        (*quote, rate_type)
        for quote in cash_quotes
        for rate_type in ("buy", "sell", "mid")
        if random.random() < 0.9
    ]
    quotes = [quote for quote in quotes if quote[3] != "mid" or random.random() < 0.05]
    quotes += [
        ("desk", "DOVKAV", _random_timestamp(random, days=2), "buy") for _ in range(900)
    ]
    quotes += [
        (
            random.choice(REFERENCE_SOURCES),
            random.choice(REFERENCE_PAIRS),
            _random_timestamp(random),
            "reference",
        )
        for _ in range(800)
    ]
    quotes += [
        ("bank", a + b, _random_timestamp(random), "reference")
        for a, b in pairwise(_CURRENCY_CHAIN)
        for _ in range(4)
    ]
    quotes += [
        ("pegged", "PEGKAV", datetime(2024, 1, day), "reference")
        for day in range(5, 29)
    ]
    quotes += [
        (source, "DOVKAV", _random_timestamp(random), "buy")
        for source in ("undated", "y" * 101)
        for _ in range(5)
    ]

    load_metadata = datetime(2023, 11, 1), "archive"
    pairs = sorted({quote[1] for quote in quotes})
    hub_rows = [(md5(pair), pair, *load_metadata) for pair in pairs] + [
        ("twin", "DOVKAV", None, None),
        ("nameless", None, *load_metadata),
    ]
    add_rows(folder, model.PAIR_HUB, hub_rows)
    add_rows(
        folder,
        model.TYPE_HUB,
        [
            (md5(name), name, *load_metadata)
            for name in ("buy", "sell", "reference", "mid")
        ],
    )
    links = {
        md5(pair, source, rate_type): (
            md5(pair),
            md5(rate_type),
            load_metadata[0],
            source,
        )
        for source, pair, _, rate_type in quotes
    }
    invalid_links = {
        "twin link": ("twin", md5("buy"), None, None),
        "nameless link": ("nameless", md5("sell"), *load_metadata),
        "link without pair": (None, md5("buy"), *load_metadata),
        "link to nowhere": ("gone", "gone", *load_metadata),
    }
    add_rows(
        folder,
        model.LINK,
        [(key, *row) for key, row in (links | invalid_links).items()],
    )

    satellite, observations = {}, []
    for source, pair, timestamp, rate_type in quotes:
        key = md5(pair, rate_type, format_key_timestamp(timestamp))
        link_hk = (
            md5(pair, source, rate_type)
            if random.random() < 0.96
            else random.choice([*invalid_links, "gone", None])
        )
        rate_date = timestamp.date() + timedelta(
            days=(rate_type == "reference") + random.choice([0] * 12 + [-1, 1])
        )
        delay = random.choice(
            [
                timedelta(0),
                TICK,
                timedelta(hours=-1),
                timedelta(hours=12),
                timedelta(days=3),
            ]
        )
        load_date = None if source == "undated" else timestamp + delay
        values = (
            Decimal("2" if source == "pegged" else random.choice(_RATES)),
            rate_date,
            timestamp,
            load_date,
            source,
        )
        row = link_hk, *(_maybe_null(random, value, 0.01) for value in values)
        satellite[md5(key, str(len(satellite))) if key in satellite else key] = row
        observations.append((source, pair, rate_type, timestamp, load_date))
    add_rows(folder, model.SATELLITE, [(key, *row) for key, row in satellite.items()])
    return observations


def _write_stages(folder: Path, random: Random, observations: list[tuple]) -> None:
    def generate_quote_keys(
        sources: list[str], pairs: list[str], rate_type: str
    ) -> Iterator[tuple]:
        existing_rows = sorted(
            (row for row in observations if row[2] == rate_type),
            key=lambda row: row[4] or datetime.max,
        )
        keys = [
            (override or timestamp, source, pair)
            for source, pair, _, timestamp, load_date in existing_rows[-50:]
            for override in (None, load_date)
        ]
        sources, pairs = [*sources, "newcomer", "undated", "x" * 101], [
            *pairs[:3],
            "NEWKAV",
        ]
        for _ in range(400):
            timestamp = _random_timestamp(
                random, datetime(2024, 1, 26), random.choice([8, 33])
            )
            keys += [
                (timestamp, source, random.choice(pairs))
                for source in random.sample(sources, random.choice([1, 2]))
            ]
        keys += [
            (datetime(1900, 1, 1) + offset * TICK, "newcomer", "OLDKAV")
            for offset in (-1, 0, 1)
        ]
        keys += [(datetime(2024, 2, 12), "desk", "DOVKAV")] * 200 + [
            (datetime(2024, 2, 12), "Vdesk", "DOVKA")
        ]
        keys += [
            (datetime(2024, 2, 13), "late", "NEWKAV"),
            (datetime(2024, 2, 13), "Vlate", "NEWKA"),
        ]
        keys += [
            (datetime(2023, 12, 1), source, "PEGKAV")
            for source in ("pegged", "y" * 101)
        ]
        keys += random.sample(keys, 40)
        for key in random.sample(keys, len(keys)):
            yield str(UUID(int=random.getrandbits(128), version=4)), *key

    def random_rate() -> Decimal:
        return Decimal(random.choice(_STAGE_RATES))

    cash_rows = [
        (*key, random_rate(), random_rate())
        for key in generate_quote_keys(CASH_SOURCES, CASH_PAIRS, "buy")
    ]
    copied_quote_keys = [
        (datetime(2024, 2, 1, hour), f"copy {n}")
        for hour in range(3)
        for n in range(hour * 15, hour * 15 + 20)
    ]
    copied_quote_keys += [
        (datetime(2024, 2, 2, hour), f"copy {hour + n}")
        for hour in range(20)
        for n in (49, 50)
    ]
    cash_rows += [
        (f"rid {n}", *key, "DOVKAV", Decimal(3), Decimal(4))
        for n, key in enumerate(copied_quote_keys)
    ]
    add_rows(folder, model.CASH_STAGE, cash_rows)
    keys = generate_quote_keys(REFERENCE_SOURCES, REFERENCE_PAIRS, "reference")
    add_rows(
        folder,
        model.REFERENCE_STAGE,
        [(*key, date(2024, 2, random.randint(1, 3)), random_rate()) for key in keys],
    )


def _random_fetches(
    random: Random, sources: list[str], make_payload: Callable[[Random, str], str]
) -> list[tuple]:
    rows = []
    for fetch_id in range(400):
        fetched_at = _random_timestamp(random, datetime(2024, 2, 26), 5)
        landed_at = fetched_at + random.choice(
            [TICK, timedelta(hours=3) - TICK, timedelta(hours=3), timedelta(days=2)]
        )
        source = random.choice(
            sources[:1] * 6 + sources[1:3] + ["both", "x" * 101, "é" * 255, "x" * 256]
        )
        pair = random.choice(
            ["DOVKAV"] * 8 + ["ZIVKAV", "dovkav", "DO", "DOVKAVX", None]
        )
        status = random.choice([200] * 8 + [None, 503])
        payload = make_payload(random, (pair or "dov")[:3].lower())
        payload = random.choice([payload] * 20 + [None, "", "<p>Back in a moment"])
        rows += [
            (
                fetch_id,
                fetched_at,
                landed_at,
                source,
                pair,
                "https://rates.example/",
                status,
                payload,
            )
        ]
    rows += random.sample(rows, 40) + rows[:1] * 100
    return random.sample(rows, len(rows))


def _number(random: Random) -> str:
    return random.choice(_VALID_NUMBERS * 6 + _INVALID_NUMBERS)


def _random_page(random: Random, currency: str) -> str:
    hrefs = [f"/detailed/{currency}?tab=1000"] * 5 + [
        "/detailed/dov?tab=01",
        "/detailed/DOV?tab=1000",
    ]
    fragments = (
        random.choice(_ANCHOR_TEMPLATES).format(random.choice(hrefs), _number(random))
        for _ in range(8)
    )
    return f"<!DOCTYPE html><html><body>{'<td>'.join(fragments)}</body></html>"


def _random_document(random: Random, _: str) -> str:
    def random_record() -> str:
        nominal = random.choice(["1", "100", " 0,5 ", "0", "-1", "ten"])
        return random.choice(_RECORD_TEMPLATES[:1] * 4 + _RECORD_TEMPLATES).format(
            random.choice(_RECORD_DATES), _number(random), nominal
        )

    body = "".join(random_record() for _ in range(random.choice([0, 1, 1, 2, 4])))
    declaration = random.choice(
        [
            "",
            *(
                f'<?xml version="1.0" encoding="{encoding}"?>'
                for encoding in ("windows-1251", "UTF-16")
            ),
        ]
    )
    root_templates = ["<ValCurs>{}</ValCurs>"] * 12 + [
        "<Record>{}</Record>",
        "<ValCurs>{}",
        "<a>&{}</a>",
        "<a>{}</a><b/>",
    ]
    return declaration + random.choice(root_templates).format(body)
