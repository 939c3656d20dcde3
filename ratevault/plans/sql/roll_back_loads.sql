WITH rates AS (SELECT *, coalesce(load_date > TIMESTAMP '2024-01-01', false) AS goes FROM $satellite),
links AS (
    SELECT *, coalesce(epoch_us(load_date) > epoch_us(TIMESTAMP '2024-01-01'), false)
              AND NOT EXISTS (SELECT 1 FROM rates r WHERE r.link_hk = l.link_hk AND NOT r.goes) AS goes
    FROM link_exchange_rate l
),
marks AS (SELECT record_source AS source, max(load_date) AS restored_mark FROM rates WHERE NOT goes GROUP BY ALL),
coming AS (
    SELECT link_hk, staged_at
    FROM $staged_rates
    LEFT JOIN marks USING (source)
    WHERE staged_at > coalesce(restored_mark, TIMESTAMP '1900-01-01') AND length(source) <= 100
    EXCEPT
    SELECT link_hk, rate_timestamp FROM rates WHERE NOT goes
),
keys AS (
    SELECT 'link_exchange_rate' AS table_name, link_hk AS row_key, record_source, load_date FROM links WHERE goes
    UNION ALL
    SELECT 'hub_currency_pair', currency_pair_hk, record_source, load_date
    FROM hub_currency_pair ANTI JOIN (FROM links WHERE NOT goes) USING (currency_pair_hk)
    UNION ALL
    SELECT 'hub_rate_type', rate_type_hk, record_source, load_date
    FROM hub_rate_type ANTI JOIN (FROM links WHERE NOT goes) USING (rate_type_hk)
)
SELECT * REPLACE (make_timestamp(epoch_us(load_date)) AS load_date), NULL::BOOLEAN AS reloadable
FROM keys
WHERE epoch_us(load_date) > epoch_us(TIMESTAMP '2024-01-01')
UNION ALL
SELECT 'sat_exchange_rate_value', exchange_rate_hk, record_source, load_date,
       EXISTS (SELECT 1 FROM coming c WHERE c.link_hk = r.link_hk AND c.staged_at = r.rate_timestamp)
FROM rates r
WHERE goes
