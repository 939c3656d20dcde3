WITH quotes AS (
    SELECT feed, source AS exchange_name, currency_code, staged_at, bool_and(held) AS loaded, bool_and(EXISTS (
        SELECT 1 FROM $satellite s
        WHERE s.link_hk = o.link_hk AND s.rate_timestamp = o.staged_at AND s.rate_value = o.rate_value
    )) AS equal
    FROM $observations o
    GROUP BY feed, source, currency_code, staged_at
)
SELECT feed, rid, exchange_name, currency_code, staged_at,
       CASE WHEN NOT loaded THEN 'kept_unloaded' WHEN NOT equal THEN 'kept_differing' ELSE 'archived' END AS outcome
FROM $stage_rows
JOIN quotes USING (feed, exchange_name, currency_code, staged_at)
