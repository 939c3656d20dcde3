WITH spells AS (
    SELECT *, lead(rate_timestamp, 1, rate_timestamp::DATE + INTERVAL 1 DAY) OVER (
        PARTITION BY source, currency_pair, rate_type ORDER BY rate_timestamp
    ) AS ends
    FROM $points
    WHERE rate > 0 AND rate_type IN ('buy', 'sell')
),
pieces AS (
    SELECT *, epoch_us(least(ends, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(rate_timestamp, midnight)) AS held
    FROM (SELECT *, unnest(range(rate_timestamp::DATE, ends, INTERVAL 1 DAY)) AS midnight FROM spells)
)
SELECT source, currency_pair, rate_type, midnight::DATE AS calendar_date,
       sum(held) / 1e6 AS covered_seconds, sum(rate::DOUBLE * held) / sum(held) AS weighted_rate
FROM pieces
GROUP BY ALL
