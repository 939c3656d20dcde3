-- A mark only ever moves to the time of a load, so a row goes in with the first load at or after it.
WITH gains AS (
    SELECT load_date, source, mark, count(*) AS inserted_rows,
           min(staged_at) AS first_timestamp, max(staged_at) AS last_timestamp
    FROM $new_observations
    ASOF JOIN generate_series(TIMESTAMP '2024-02-05', TIMESTAMP '2024-02-26', INTERVAL 7 DAY) loads(load_date)
        ON staged_at <= load_date
    GROUP BY ALL
)
SELECT load_date, source, lag(load_date, 1, mark) OVER (PARTITION BY source ORDER BY load_date) AS previous_mark,
       inserted_rows, first_timestamp, last_timestamp
FROM gains
