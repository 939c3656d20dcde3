SELECT exchange_rate_hk, link_hk, rate_timestamp, first_value(exchange_rate_hk) OVER loads AS kept_hk,
       (rate_value IS DISTINCT FROM first_value(rate_value) OVER loads)
           OR (rate_date IS DISTINCT FROM first_value(rate_date) OVER loads) AS values_differ
FROM $satellite
WHERE link_hk IS NOT NULL AND rate_timestamp IS NOT NULL
WINDOW loads AS (PARTITION BY link_hk, rate_timestamp ORDER BY load_date NULLS LAST, exchange_rate_hk)
QUALIFY row_number() OVER loads > 1
