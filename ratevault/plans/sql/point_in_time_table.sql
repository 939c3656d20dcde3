WITH used AS (
    SELECT *, (rate_timestamp - INTERVAL 1 MICROSECOND)::DATE + 1 AS next_midnight
    FROM $satellite
    WHERE link_hk IS NOT NULL AND rate_timestamp IS NOT NULL AND rate_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY link_hk, rate_timestamp ORDER BY rate_value DESC, exchange_rate_hk) = 1
),
snapshots AS (
    SELECT link_hk,
           unnest(generate_series(min(next_midnight), (SELECT max(next_midnight) FROM used), INTERVAL 1 DAY)) AS moment
    FROM used
    GROUP BY link_hk
)
SELECT s.link_hk, moment::DATE AS snapshot_date, exchange_rate_hk, rate_timestamp, rate_value
FROM snapshots s
ASOF JOIN used u ON u.link_hk = s.link_hk AND s.moment >= u.rate_timestamp
