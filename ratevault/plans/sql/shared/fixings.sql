SELECT currency_pair, rate_date, last(rate ORDER BY rate_timestamp, rate) AS rate
FROM $quotes
WHERE rate_type = 'reference'
GROUP BY ALL
