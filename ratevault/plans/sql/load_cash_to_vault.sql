SELECT exchange_rate_hk, link_hk, rate_value, rate_date, staged_at AS rate_timestamp,
       TIMESTAMP '2024-03-06' AS load_date, source AS record_source
FROM $new_observations
WHERE feed = 'cash'
