SELECT source, currency_pair, rate_type, last_seen AS last_timestamp, rate AS last_rate, valid_from AS unchanged_since,
       CASE WHEN last_seen + INTERVAL 96 HOUR < max(last_seen) OVER () THEN 'silent'
            WHEN valid_from + INTERVAL 96 HOUR < last_seen THEN 'frozen'
            ELSE 'live' END AS status
FROM $runs
QUALIFY row_number() OVER (PARTITION BY source, currency_pair, rate_type ORDER BY valid_from DESC) = 1
