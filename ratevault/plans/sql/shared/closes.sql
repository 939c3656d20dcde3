SELECT source, currency_pair, rate_type, rate_date, last(rate ORDER BY rate_timestamp, rate) AS close_rate
FROM $quotes
WHERE rate > 0
GROUP BY ALL
