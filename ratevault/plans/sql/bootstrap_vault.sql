WITH loaded AS (SELECT * FROM $observations WHERE staged_at > TIMESTAMP '1900-01-01' AND length(source) <= 100),
offered AS (
    SELECT 'hub_currency_pair' AS vault_table, md5(currency_code) AS hash_key, feed, source FROM loaded
    UNION ALL
    SELECT 'hub_rate_type', md5(rate_type), feed, source FROM loaded
    UNION ALL
    SELECT 'link_exchange_rate', link_hk, feed, source FROM loaded
),
stored AS (
    SELECT vault_table, hash_key, first(source ORDER BY feed = 'cash', source) AS record_source
    FROM offered
    GROUP BY ALL
    UNION ALL
    SELECT 'sat_exchange_rate_value', exchange_rate_hk, source FROM loaded
)
SELECT vault_table, record_source, count(*) AS row_count, min(hash_key) AS min_key, max(hash_key) AS max_key
FROM stored
GROUP BY ALL
