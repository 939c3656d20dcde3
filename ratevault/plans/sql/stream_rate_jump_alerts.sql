WITH points AS (
    SELECT source, currency_code AS currency_pair, rate_type, staged_at AS rate_timestamp, max(rate) AS rate
    FROM $staged_rates
    WHERE feed = 'cash' AND rate > 0
    GROUP BY ALL
)
SELECT *, lag(rate_timestamp) OVER series AS previous_timestamp, lag(rate) OVER series AS previous_rate
FROM points
WINDOW series AS (PARTITION BY source, currency_pair, rate_type ORDER BY rate_timestamp)
QUALIFY abs(rate - previous_rate) > 0.05 * previous_rate::DECIMAL(30, 8)
