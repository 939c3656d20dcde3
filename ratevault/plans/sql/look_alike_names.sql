WITH used AS (
    SELECT source, currency_pair FROM $history
    UNION ALL
    SELECT exchange_name, currency_code FROM $stage_rows
),
names AS (
    SELECT kind, name, count(*) AS row_count FROM used UNPIVOT (name FOR kind IN (source, currency_pair)) GROUP BY ALL
)
SELECT *, first(name) OVER alike AS usual_name, first(row_count) OVER alike AS usual_row_count
FROM names
WINDOW alike AS (
    PARTITION BY kind, translate(
        lower(regexp_replace(name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+\z', '', 'g')),
        'авекмнорстухαβεζηικμνορτυχ', 'abekmhopctyxabezhikmnoptyx'
    )
    ORDER BY row_count DESC, name
)
QUALIFY name != usual_name
