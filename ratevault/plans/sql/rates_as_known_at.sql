SELECT cutoff::DATE AS cutoff_date, source, currency_pair, rate_type,
       max(rate_date) FILTER (load_date <= cutoff) AS known_rate_date,
       last(rate ORDER BY rate_date, rate_timestamp, rate) FILTER (load_date <= cutoff) AS known_rate,
       last(rate ORDER BY rate_date, rate_timestamp, rate) AS final_rate,
       known_rate IS DISTINCT FROM final_rate AS restated
FROM $quotes
JOIN generate_series(TIMESTAMP '2023-11-08', TIMESTAMP '2024-01-31', INTERVAL 7 DAY) cutoffs(cutoff)
    ON rate_date < cutoff
GROUP BY cutoff, source, currency_pair, rate_type
