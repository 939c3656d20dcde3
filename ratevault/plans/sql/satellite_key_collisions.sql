SELECT exchange_rate_hk, currency_code, rate_type, staged_at,
       count(*) AS source_count, min(source) AS first_source, max(source) AS last_source
FROM $observations
GROUP BY ALL
HAVING count(*) > 1
