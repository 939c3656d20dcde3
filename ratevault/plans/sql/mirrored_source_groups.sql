WITH RECURSIVE meets AS MATERIALIZED (
    SELECT DISTINCT a.exchange_name AS source, b.exchange_name AS other
    FROM stage_cash_rates a
    JOIN stage_cash_rates b USING (currency_code, staged_at, purchase_rate, sale_rate)
),
reachable AS (
    SELECT * FROM meets
    UNION
    SELECT r.source, m.other FROM reachable r JOIN meets m ON m.source = r.other
)
SELECT source, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) - 1 FROM meets WHERE meets.source = reachable.source) AS neighbour_count
FROM reachable
GROUP BY source
