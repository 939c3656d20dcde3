WITH fates AS (
    SELECT feed, source,
           CASE WHEN staged_at <= mark THEN 'behind_mark'
                WHEN length(source) > 100 THEN 'rejected'
                WHEN row_number() OVER (PARTITION BY source, currency_code, rate_type, staged_at) > 1 THEN 'collapsed'
                WHEN EXISTS (SELECT 1 FROM $satellite s WHERE s.link_hk = r.link_hk AND rate_timestamp = staged_at)
                    THEN 'already_held'
                ELSE 'inserted' END AS fate
    FROM $staged_rates r
)
SELECT feed, source, count(*) AS staged_values,
       count(*) FILTER (fate = 'behind_mark') AS behind_mark, count(*) FILTER (fate = 'rejected') AS rejected,
       count(*) FILTER (fate = 'collapsed') AS collapsed, count(*) FILTER (fate = 'already_held') AS already_held,
       count(*) FILTER (fate = 'inserted') AS inserted
FROM fates
GROUP BY ALL
