WITH instants AS (
    SELECT feed, exchange_name AS source, currency_code, staged_at, count(*) FILTER (staged_at > mark) AS versions
    FROM (SELECT DISTINCT * EXCLUDE (rid) FROM $stage_rows)
    GROUP BY ALL
)
SELECT feed, source, sum(versions)::BIGINT AS pending_rows, count(*) FILTER (versions > 1) AS conflicts,
       CASE WHEN length(source) > 100 THEN 'name_too_long'
            WHEN conflicts > 0 THEN 'key_conflict'
            WHEN pending_rows = 0 THEN 'nothing_new'
            WHEN max(count(*) FILTER (versions > 1)) OVER (PARTITION BY source) > 0 THEN 'rolled_back'
            ELSE 'committed' END AS outcome
FROM instants
GROUP BY feed, source
