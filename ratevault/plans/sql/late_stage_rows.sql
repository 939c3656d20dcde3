SELECT DISTINCT feed, rid, source AS exchange_name, currency_code, staged_at, mark
FROM $staged_rates r
ANTI JOIN $satellite s ON s.link_hk = r.link_hk AND s.rate_timestamp = r.staged_at
WHERE staged_at <= mark
