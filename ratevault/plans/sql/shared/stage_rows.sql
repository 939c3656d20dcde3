SELECT staged.*, last_load, coalesce(last_load, TIMESTAMP '1900-01-01') AS mark
FROM (
    SELECT 'cash' AS feed, * FROM $cash_stage
    UNION ALL BY NAME
    SELECT 'reference' AS feed, * FROM $reference_stage
) staged
LEFT JOIN (SELECT record_source, max(load_date) AS last_load FROM $satellite GROUP BY ALL)
    ON record_source = exchange_name
