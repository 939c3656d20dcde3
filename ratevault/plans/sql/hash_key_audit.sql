SELECT *, if(expected_key IS NULL, 'unverifiable', 'mismatch') AS problem
FROM (
    SELECT 'hub_currency_pair' AS table_name, currency_pair_hk AS stored_key, md5(currency_pair_id) AS expected_key
    FROM hub_currency_pair
    UNION ALL
    SELECT 'hub_rate_type', rate_type_hk, md5(rate_type_id) FROM hub_rate_type
    UNION ALL
    SELECT 'link_exchange_rate', link_hk, md5(currency_pair_id || l.record_source || rate_type_id)
    FROM link_exchange_rate l
    LEFT JOIN hub_currency_pair USING (currency_pair_hk)
    LEFT JOIN hub_rate_type USING (rate_type_hk)
    UNION ALL
    SELECT 'sat_exchange_rate_value', exchange_rate_hk,
           md5(currency_pair || rate_type || rate_timestamp::VARCHAR || '+00')
    FROM $history
)
WHERE stored_key IS DISTINCT FROM expected_key
