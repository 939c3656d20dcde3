SELECT vault_table, record_source, count(*) AS row_count, min(hash_key) AS min_key, max(hash_key) AS max_key
FROM (
    SELECT 'hub_currency_pair' AS vault_table, currency_pair_hk AS hash_key, record_source FROM hub_currency_pair
    UNION ALL
    SELECT 'hub_rate_type', rate_type_hk, record_source FROM hub_rate_type
    UNION ALL
    SELECT 'link_exchange_rate', link_hk, record_source FROM link_exchange_rate
    UNION ALL
    SELECT 'sat_exchange_rate_value', exchange_rate_hk, record_source FROM sat_exchange_rate_value
)
GROUP BY ALL
