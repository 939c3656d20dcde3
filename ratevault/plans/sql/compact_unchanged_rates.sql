SELECT source, currency_pair, rate_type, valid_from,
       lead(valid_from) OVER (PARTITION BY source, currency_pair, rate_type ORDER BY valid_from) AS valid_to,
       last_seen, rate, point_count
FROM $runs
