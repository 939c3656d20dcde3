WITH readings AS (
    SELECT source, currency_pair, rate_type, NULL AS rate, NULL AS rate_timestamp, false AS is_after FROM $history
    UNION ALL
    SELECT s.record_source, p.business_key, t.business_key, rate_value, rate_timestamp, true
    FROM (FROM $satellite UNION ALL FROM $load_cash_to_vault UNION ALL FROM $load_reference_to_vault) s
    LEFT JOIN $link_merge l USING (link_hk)
    LEFT JOIN $hub_merge p ON p.hub = 'currency_pair' AND p.hash_key = l.currency_pair_hk
    LEFT JOIN $hub_merge t ON t.hub = 'rate_type' AND t.hash_key = l.rate_type_hk
)
SELECT source, currency_pair, rate_type, count(*) FILTER (NOT is_after) AS rows_before,
       count(*) FILTER (is_after) AS rows_after, sum(rate) AS rate_sum, max(rate_timestamp) AS last_timestamp
FROM readings
GROUP BY ALL
