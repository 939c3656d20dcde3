"""Parse landed payloads into quotes.

Payloads are parsed before deliveries are deduplicated, so the shuffle moves only the parsed results
and the payloads of rejected fetches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    date_add,
    get,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    upper,
    when,
)

from ratevault.functions.anchors import (
    extract_anchor_text,
    anchors,
    find_anchors_by_href,
    extract_href,
)
from ratevault.functions.documents import document_outline
from ratevault.functions.entities import PLAIN_ENTITIES
from ratevault.functions.numbers import parse_number
from ratevault.functions.utc import utc_date
from ratevault.model import (
    MAX_STAGE_PAIR_LENGTH,
    MAX_STAGE_SOURCE_LENGTH,
    STAGE_RATE_DECIMAL,
)
from ratevault.operators.sizes import repartition_if_small

# URL of a cash desk's rates for amounts of 1000 or more; %s is the lowercase base currency.
QUOTE_URL_TEMPLATE = "/detailed/%s?tab=1000"
# Matches the same URL for any currency and amount tier.
BOARD_URL_PATTERN = r"/detailed/([a-z]{3})\?tab=([0-9]+)"


def is_http_ok() -> Column:
    """Return whether a fetch got HTTP status 200; never null."""
    return col("status_code").eqNullSafe(200)


def requested_date() -> Column:
    """Return the date that a reference fetch requests: the day after its UTC fetch date."""
    return date_add(utc_date("fetched_at"), 1)


def cash_quotes(
    pages: DataFrame, address: str = QUOTE_URL_TEMPLATE, tell_address: bool = False
) -> DataFrame:
    """Return one row per fetch, with its ``purchase_rate`` and ``sale_rate`` or a rejection ``reason``.

    Rates are parsed from the text of the first two anchors whose href matches the ``address`` template.
    If ``tell_address`` is set, an ``address`` column holds the full href of the first match.
    """
    target_href = replace(
        lit(address), lit("%s"), lower(substring("currency_code", 1, 3))
    )
    is_rate_missing = col("purchase_rate").isNull() | col("sale_rate").isNull()
    parse_error = when(get("links", 1).isNull(), "too_few_links").when(
        is_rate_missing, "bad_number"
    )
    parsed = (
        _validate_fetches(pages)
        .withColumn("wanted", target_href)
        .withColumn("links", find_anchors_by_href(_valid_payload(), col("wanted")))
        .withColumn("rates", transform(F.slice("links", 1, 2), _anchor_rate))
        .withColumns({"purchase_rate": get("rates", 0), "sale_rate": get("rates", 1)})
        .withColumn("reason", coalesce("reason", parse_error))
    )
    if tell_address:
        parsed = parsed.withColumn("address", extract_href(get("links", 0)))
    return _deduplicate_fetches(parsed.drop("wanted", "links", "rates"))


def reference_rates(documents: DataFrame) -> DataFrame:
    """Return one row per fetch, with its ``rate`` and ``rate_date`` or a rejection ``reason``.

    The rate is the document's first Value element. A document without a Record means no rate was
    published for that day, and is marked ``no_record`` to distinguish it from actual errors.
    """
    return _deduplicate_fetches(
        _parse_documents(documents, with_records=False).drop("outline")
    )


def reference_rates_with_published_rate(documents: DataFrame) -> DataFrame:
    """Return :func:`reference_rates` plus ``published_rate``, the unit rate of the last valid Record for ``rate_date``."""
    parsed = _parse_documents(documents, with_records=True)
    records_for_date = F.filter(
        "outline.records", lambda record: _record_date(record) == col("rate_date")
    )
    published_rate = try_element_at(
        array_compact(transform(records_for_date, _unit_rate)), lit(-1)
    )
    return _deduplicate_fetches(
        parsed.withColumn("published_rate", published_rate).drop("outline")
    )


def extract_rate_board(pages: DataFrame, address: str = BOARD_URL_PATTERN) -> DataFrame:
    """Extract the purchase and sale rates for every currency and amount tier from successfully fetched pages.

    ``address`` is a regex whose two capture groups are the currency and the tier. Anchors are paired
    within each page, so the deduplication shuffle moves only parsed quotes.
    """

    def parse_link(anchor: Column, position: Column) -> Column:
        matched_url = regexp_extract(extract_href(anchor), address, 0)
        return struct(
            matched_url.alias("slot"),
            position.alias("position"),
            anchor.alias("anchor"),
        )

    def build_quote(link: Column, index: Column) -> Column:
        """Return the rates for the first link of each ``slot`` (currency and tier), and null for later links."""
        prev_link = get("links", index - 1)
        next_link = get("links", index + 1)
        purchase = _anchor_rate(link["anchor"]).alias("purchase_rate")
        sale = when(
            next_link["slot"] == link["slot"], _anchor_rate(next_link["anchor"])
        ).alias("sale_rate")
        return when(
            ~prev_link["slot"].eqNullSafe(link["slot"]),
            struct(link["slot"].alias("slot"), purchase, sale),
        )

    links = F.filter(
        transform(anchors("payload"), parse_link), lambda link: link["slot"] != ""
    )
    return (
        repartition_if_small(pages.filter(is_http_ok()), by_files=True)
        .select("fetch_id", sort_array(links).alias("links"))
        .select(
            "fetch_id", array_compact(transform("links", build_quote)).alias("quotes")
        )
        .dropDuplicates(["fetch_id"])
        .select("fetch_id", inline("quotes"))
        .select(
            "fetch_id",
            upper(regexp_extract("slot", address, 1)).alias("currency"),
            regexp_extract("slot", address, 2).alias("tier"),
            "purchase_rate",
            "sale_rate",
        )
    )


def extract_history_records(documents: DataFrame) -> DataFrame:
    """Explode successfully fetched documents into one row per Record, with its date and unit rate."""
    passthrough_cols = ["exchange_name", "currency_code"]
    records = (
        repartition_if_small(documents.filter(is_http_ok()))
        .select(
            "fetch_id",
            *passthrough_cols,
            document_outline(col("payload"), with_records=True)["records"].alias(
                "records"
            ),
        )
        .dropDuplicates(["fetch_id"])
        .select(
            "fetch_id",
            *passthrough_cols,
            posexplode("records").alias("position", "record"),
        )
    )
    return records.select(
        "fetch_id",
        (col("position") + 1).alias("record_number"),
        *passthrough_cols,
        _record_date(col("record")).alias("rate_date"),
        _unit_rate(col("record")).alias("unit_rate"),
    )


def extract_link_texts(pages: DataFrame, pattern: str) -> DataFrame:
    """For each ``page_id``, count the anchors in ``html`` whose href matches ``pattern`` and extract the first two texts."""
    links = pages.select(
        "page_id", find_anchors_by_href("html", lit(pattern)).alias("links")
    )
    texts = links.select(
        "page_id",
        coalesce(array_size("links"), lit(0)).alias("match_count"),
        transform(
            F.slice("links", 1, 2), lambda anchor: extract_anchor_text(anchor)
        ).alias("texts"),
    )
    return texts.withColumns(
        {"first_text": get("texts", 0), "second_text": get("texts", 1)}
    ).drop("texts")


def _parse_documents(documents: DataFrame, with_records: bool) -> DataFrame:
    parse_error = (
        when(col("outline.has_record").isNull(), "malformed")
        .when(~col("outline.has_record"), "no_record")
        .when(col("rate").isNull(), "bad_number")
    )
    return (
        _validate_fetches(documents)
        .withColumn("outline", document_outline(_valid_payload(), with_records))
        .withColumns(
            {
                "rate": parse_number(col("outline.first_value"), STAGE_RATE_DECIMAL),
                "rate_date": requested_date(),
            }
        )
        .withColumn("reason", coalesce("reason", parse_error))
    )


def _record_date(record: Column) -> Column:
    date_text = regexp_extract(
        record["date"], r"\A[0-9]{2}\.[0-9]{2}\.(?!0000)[0-9]{4}\z", 0
    )
    return regexp_replace(date_text, r"(..)\.(..)\.(....)", "$3-$2-$1").try_cast("date")


def _unit_rate(record: Column) -> Column:
    nominal = parse_number(coalesce(record["nominal"], lit("1")), "double")
    return when(nominal > 0, parse_number(record["value"], "double") / nominal)


def _anchor_rate(anchor: Column) -> Column:
    return parse_number(extract_anchor_text(anchor, PLAIN_ENTITIES), STAGE_RATE_DECIMAL)


def _validate_fetches(fetches: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` for fetches with a bad HTTP status or an invalid key, regardless of payload."""
    has_invalid_key = (
        col("currency_code").isNull()
        | (length("currency_code") > MAX_STAGE_PAIR_LENGTH)
        | (length("exchange_name") > MAX_STAGE_SOURCE_LENGTH)
    )
    return repartition_if_small(fetches).withColumn(
        "reason", when(~is_http_ok(), "http_status").when(has_invalid_key, "bad_key")
    )


def _valid_payload() -> Column:
    return when(col("reason").isNull(), col("payload"))


def _deduplicate_fetches(parsed: DataFrame) -> DataFrame:
    rejected_payload = when(col("reason").isNotNull(), col("payload"))
    return parsed.withColumn("payload", rejected_payload).dropDuplicates(["fetch_id"])
