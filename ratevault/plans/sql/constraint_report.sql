WITH texts AS (
    SELECT 'stage_cash_rates' AS table_name, to_json(t) AS cells FROM stage_cash_rates t
    UNION ALL SELECT 'stage_reference_rates', to_json(t) FROM stage_reference_rates t
    UNION ALL SELECT 'hub_currency_pair', to_json(t) FROM hub_currency_pair t
    UNION ALL SELECT 'hub_rate_type', to_json(t) FROM hub_rate_type t
    UNION ALL SELECT 'link_exchange_rate', to_json(t) FROM link_exchange_rate t
    UNION ALL SELECT 'sat_exchange_rate_value', to_json(t) FROM sat_exchange_rate_value t
),
cells AS (
    SELECT table_name, column_name, cells ->> column_name AS cell, column_name = json_keys(cells)[1] AS is_key,
           CASE WHEN column_name = 'rid' THEN 36
                WHEN ends_with(column_name, '_hk') THEN 32
                WHEN column_name = 'currency_code' THEN 6
                WHEN column_name = 'currency_pair_id' THEN 10
                WHEN column_name = 'rate_type_id' THEN 20
                WHEN column_name IN ('record_source', 'exchange_name') THEN 100 END AS longest
    FROM (SELECT *, unnest(json_keys(cells)) AS column_name FROM texts)
),
counted AS (SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS copies FROM cells)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       if(longest IS NULL, NULL, max(length(cell)))::INTEGER AS max_length,
       if(longest IS NULL, NULL, count(*) FILTER (length(cell) > longest)) AS too_long,
       if(is_key, count(DISTINCT cell) FILTER (copies > 1), NULL) AS duplicate_keys
FROM counted
GROUP BY table_name, column_name, is_key, longest
