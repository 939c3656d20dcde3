SELECT exchange_rate_hk, source, currency_pair, rate_type, rate_timestamp, rate,
       lag(rate) OVER series AS previous_rate, rate - lag(rate) OVER series AS rate_change
FROM $quotes
WINDOW series AS (PARTITION BY source, currency_pair, rate_type ORDER BY rate_timestamp, rate, exchange_rate_hk)
