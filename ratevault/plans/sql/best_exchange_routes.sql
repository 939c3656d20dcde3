WITH RECURSIVE typical AS (
    SELECT rate_date, currency_pair[1:3] AS base, currency_pair[4:6] AS price, rate_type,
           list(rate ORDER BY rate)[(count(*) + 1) // 2]::DOUBLE AS rate
    FROM $quotes
    WHERE rate > 0 AND regexp_full_match(currency_pair, '[A-Z]{6}') AND base <> price
    GROUP BY ALL
),
deals AS MATERIALIZED (
    SELECT rate_date, base AS from_currency, price AS to_currency, rate AS gain FROM typical WHERE rate_type = 'buy'
    UNION ALL
    SELECT rate_date, price, base, 1 / rate FROM typical WHERE rate_type = 'sell'
),
routes AS (
    SELECT *, 1 AS exchanges FROM deals
    UNION ALL
    SELECT r.rate_date, r.from_currency, d.to_currency, r.gain * d.gain, exchanges + 1
    FROM routes r
    JOIN deals d ON d.rate_date = r.rate_date AND d.from_currency = r.to_currency
    WHERE exchanges < 4
)
SELECT rate_date, from_currency, to_currency, max(gain) AS best_yield, max(gain) FILTER (exchanges = 1) AS direct_yield
FROM routes
WHERE from_currency <> to_currency
GROUP BY ALL
