SELECT source, currency_pair, rate_type, rate_date, count(*) AS quote_count,
       first(rate ORDER BY rate_timestamp, rate) AS open_rate, max(rate) AS high_rate, min(rate) AS low_rate,
       last(rate ORDER BY rate_timestamp, rate) AS close_rate, avg(rate)::DOUBLE AS mean_rate
FROM $quotes
GROUP BY ALL
