SELECT exchange_rate_hk, source, currency_pair, rate_type, rate,
       rate_timestamp AS valid_from, lead(rate_timestamp) OVER series AS valid_to
FROM $quotes
WINDOW series AS (PARTITION BY source, currency_pair, rate_type ORDER BY rate_timestamp, rate, exchange_rate_hk)
