WITH calendar AS (
    SELECT source, currency_pair,
           unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY))::DATE AS rate_date
    FROM $quotes
    GROUP BY source, currency_pair
),
missing AS (
    SELECT *, rate_date - (row_number() OVER (PARTITION BY source, currency_pair ORDER BY rate_date))::INTEGER AS gap
    FROM (SELECT * FROM calendar EXCEPT SELECT source, currency_pair, rate_date FROM $quotes)
)
SELECT source, currency_pair, rate_date AS missing_date,
       (count(*) OVER (PARTITION BY source, currency_pair, gap))::INTEGER AS gap_days
FROM missing
