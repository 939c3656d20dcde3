SELECT source, currency_pair, rate_type, rate_date, count(*) AS quote_count,
       last(rate ORDER BY rate_timestamp, rate) AS close_rate, max(rate_timestamp) AS close_timestamp,
       CASE count(*) FILTER (load_date >= TIMESTAMP '2024-01-15 12:00:00')
            WHEN count(*) THEN 'inserted' WHEN 0 THEN 'unchanged' ELSE 'updated' END AS merge_action
FROM $quotes
GROUP BY ALL
