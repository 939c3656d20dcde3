WITH staged AS (SELECT link_hk, staged_at AS moment, max(rate_value) AS rate FROM $observations GROUP BY ALL),
loaded AS (
    SELECT link_hk, rate_timestamp AS moment, max(rate_value) AS rate
    FROM $satellite
    WHERE link_hk IS NOT NULL AND rate_timestamp >= (SELECT min(moment) FROM staged)
    GROUP BY ALL
)
SELECT link_hk, count(*) FILTER (s.rate = v.rate) AS matched,
       count(*) FILTER (s.moment = v.moment AND s.rate IS DISTINCT FROM v.rate) AS differing,
       count(*) FILTER (v.moment IS NULL) AS stage_only, count(*) FILTER (s.moment IS NULL) AS vault_only
FROM staged s
FULL JOIN loaded v USING (link_hk, moment)
GROUP BY ALL
