SELECT source, currency_pair, rate_type, bucket_start, rate_timestamp, rate,
       row_number() OVER (bucket ORDER BY rate_timestamp) = 1 AS is_first,
       row_number() OVER (bucket ORDER BY rate_timestamp DESC) = 1 AS is_last,
       row_number() OVER (bucket ORDER BY rate, rate_timestamp) = 1 AS is_low,
       row_number() OVER (bucket ORDER BY rate DESC, rate_timestamp) = 1 AS is_high
FROM (SELECT *, date_trunc('week', rate_timestamp)::DATE AS bucket_start FROM $points)
WINDOW bucket AS (PARTITION BY source, currency_pair, rate_type, bucket_start)
QUALIFY is_first OR is_last OR is_low OR is_high
