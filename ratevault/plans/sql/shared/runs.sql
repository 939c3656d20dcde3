SELECT source, currency_pair, rate_type, rate,
       min(rate_timestamp) AS valid_from, max(rate_timestamp) AS last_seen, count(*) AS point_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY source, currency_pair, rate_type ORDER BY rate_timestamp)
            - row_number() OVER (PARTITION BY source, currency_pair, rate_type, rate ORDER BY rate_timestamp) AS run
    FROM $points
)
GROUP BY source, currency_pair, rate_type, rate, run
