WITH loaded AS (
    SELECT record_source AS source, max(load_date) AS mark, count(*) AS satellite_rows
    FROM $satellite
    WHERE record_source IS NOT NULL
    GROUP BY ALL
),
staged AS (
    SELECT exchange_name AS source, count(*) AS staged_rows, count(*) FILTER (staged_at > mark) AS pending_rows,
           min(staged_at) FILTER (staged_at > mark) AS oldest_pending
    FROM $stage_rows
    GROUP BY ALL
)
SELECT source, coalesce(mark, TIMESTAMP '1900-01-01') AS mark, coalesce(satellite_rows, 0) AS satellite_rows,
       coalesce(staged_rows, 0) AS staged_rows, coalesce(pending_rows, 0) AS pending_rows, oldest_pending
FROM loaded
FULL JOIN staged USING (source)
