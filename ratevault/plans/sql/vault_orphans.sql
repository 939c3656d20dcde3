SELECT *, if(referenced_key IS NULL, 'null', 'missing') AS problem
FROM (
    SELECT 'sat_exchange_rate_value' AS table_name, exchange_rate_hk AS row_key,
           'link_hk' AS column_name, link_hk AS referenced_key
    FROM sat_exchange_rate_value ANTI JOIN link_exchange_rate USING (link_hk)
    UNION ALL
    SELECT 'link_exchange_rate', link_hk, 'currency_pair_hk', currency_pair_hk
    FROM link_exchange_rate ANTI JOIN hub_currency_pair USING (currency_pair_hk)
    UNION ALL
    SELECT 'link_exchange_rate', link_hk, 'rate_type_hk', rate_type_hk
    FROM link_exchange_rate ANTI JOIN hub_rate_type USING (rate_type_hk)
)
