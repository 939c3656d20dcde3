WITH mids AS (
    SELECT DISTINCT * EXCLUDE (rid), (purchase_rate::DECIMAL(20, 8) + sale_rate)::DOUBLE / 2 AS mid
    FROM $cash_stage
    WHERE purchase_rate > 0 AND sale_rate > 0
)
SELECT currency_code AS currency_pair, time_bucket(INTERVAL 3 HOUR, staged_at) AS window_start, count(*) AS quote_count,
       first(mid ORDER BY staged_at, mid) AS open_mid, max(mid) AS high_mid, min(mid) AS low_mid,
       last(mid ORDER BY staged_at, mid) AS close_mid
FROM mids
GROUP BY ALL
