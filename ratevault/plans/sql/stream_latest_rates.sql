SELECT source, currency_code AS currency_pair, rate_type,
       last(rate ORDER BY staged_at, rate) AS rate, max(staged_at) AS rate_timestamp
FROM $staged_rates
GROUP BY ALL
