WITH prices AS (
    SELECT source, rate_date, currency_pair[4:6] AS via_currency, currency_pair[1:3] AS base, close_rate::DOUBLE AS rate
    FROM $closes
    WHERE rate_type = 'reference' AND regexp_full_match(currency_pair, '[A-Z]{6}')
)
SELECT source, rate_date, via_currency, a.base AS from_currency, b.base AS to_currency, a.rate / b.rate AS cross_rate
FROM prices a
JOIN prices b USING (source, rate_date, via_currency)
WHERE a.base < b.base
