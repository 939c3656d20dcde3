SELECT exchange_rate_hk, link_hk, rate_value, rate_date, staged_at AS rate_timestamp,
       last_load AS load_date, source AS record_source
FROM $observations
WHERE staged_at <= last_load AND NOT held
