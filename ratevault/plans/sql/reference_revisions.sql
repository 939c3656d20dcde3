SELECT source, currency_pair, rate_date, count(DISTINCT rate) AS version_count,
       first(rate ORDER BY rate_timestamp, rate) AS first_rate, last(rate ORDER BY rate_timestamp, rate) AS final_rate,
       max(rate_timestamp) AS final_timestamp, final_rate - first_rate AS revision
FROM $quotes
WHERE rate_type = 'reference'
GROUP BY source, currency_pair, rate_date
HAVING version_count > 1
