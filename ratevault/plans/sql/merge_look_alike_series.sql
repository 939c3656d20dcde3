WITH entries AS (
    SELECT source, currency_pair, rate_type, rate_timestamp, rate, true AS loaded
    FROM $history
    WHERE source IS NOT NULL AND currency_pair IS NOT NULL AND rate_type IS NOT NULL
    UNION ALL
    SELECT source, currency_code, rate_type, staged_at, round(rate, 6), false FROM $staged_rates
),
names AS (
    SELECT kind, name, first(name) OVER (
        PARTITION BY kind, translate(
            lower(regexp_replace(name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+\z', '', 'g')), 'авекмнорстух', 'abekmhopctyx'
        )
        ORDER BY count(*) DESC, name
    ) AS usual
    FROM (SELECT source, currency_pair FROM entries) UNPIVOT (name FOR kind IN (source, currency_pair))
    GROUP BY kind, name
),
named AS (
    SELECT entries.*, s.usual AS usual_source, p.usual AS new_pair
    FROM entries
    JOIN names s ON s.kind = 'source' AND s.name = source
    JOIN names p ON p.kind = 'currency_pair' AND p.name = currency_pair
),
apart AS (
    SELECT usual_source
    FROM named a
    JOIN named b USING (usual_source, new_pair, rate_type, rate_timestamp)
    WHERE a.source != b.source AND a.rate != b.rate
)
SELECT source, currency_pair, rate_type, new_source, new_pair, md5(new_pair || new_source || rate_type) AS new_link_hk,
       count(*) FILTER (loaded) AS satellite_rows, count(*) FILTER (NOT loaded) AS stage_rows,
       (sum(count(*)) OVER (PARTITION BY new_source, new_pair, rate_type))::BIGINT AS merged_rows
FROM (SELECT *, if(usual_source IN (FROM apart), source, usual_source) AS new_source FROM named)
GROUP BY source, currency_pair, rate_type, new_source, new_pair
