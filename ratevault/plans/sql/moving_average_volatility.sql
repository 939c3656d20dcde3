WITH moves AS (
    SELECT *, ln(close_rate::DOUBLE / lag(close_rate::DOUBLE) OVER series) AS log_return
    FROM $closes
    WINDOW series AS (PARTITION BY source, currency_pair, rate_type ORDER BY rate_date)
)
SELECT source, currency_pair, rate_type, rate_date, close_rate,
       avg(close_rate::DOUBLE) OVER (by_day RANGE INTERVAL 6 DAY PRECEDING) AS mean_7d,
       avg(close_rate::DOUBLE) OVER (by_day RANGE INTERVAL 29 DAY PRECEDING) AS mean_30d,
       stddev_samp(log_return) OVER (by_day RANGE INTERVAL 29 DAY PRECEDING) AS volatility_30d
FROM moves
WINDOW by_day AS (PARTITION BY source, currency_pair, rate_type ORDER BY rate_date)
