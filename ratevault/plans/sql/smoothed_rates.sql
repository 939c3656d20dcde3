WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY source, currency_pair, rate_type) AS series,
           row_number() OVER (PARTITION BY source, currency_pair, rate_type ORDER BY rate_timestamp) AS n
    FROM $points
    WHERE rate > 0
),
smoothed AS (
    SELECT series, n, rate::DOUBLE AS smoothed_rate FROM numbered WHERE n = 1
    UNION ALL
    SELECT p.series, p.n, 0.2 * p.rate::DOUBLE + 0.8 * s.smoothed_rate
    FROM smoothed s
    JOIN numbered p ON p.series = s.series AND p.n = s.n + 1
)
SELECT source, currency_pair, rate_type, rate_timestamp, rate, smoothed_rate
FROM numbered
JOIN smoothed USING (series, n)
