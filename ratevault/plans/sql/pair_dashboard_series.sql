SELECT currency_pair, rate_date,
       median(close_rate::DOUBLE) FILTER (rate_type = 'reference') AS reference_rate,
       median(close_rate::DOUBLE) FILTER (rate_type = 'buy') AS buy_rate,
       median(close_rate::DOUBLE) FILTER (rate_type = 'sell') AS sell_rate,
       count(DISTINCT source) AS source_count
FROM $closes
WHERE rate_type IN ('reference', 'buy', 'sell')
GROUP BY ALL
