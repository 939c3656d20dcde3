SELECT currency_pair, rate_date,
       max(close_rate) FILTER (rate_type = 'buy') AS best_buy,
       first(source ORDER BY close_rate DESC, source) FILTER (rate_type = 'buy') AS buy_source,
       min(close_rate) FILTER (rate_type = 'sell') AS best_sell,
       first(source ORDER BY close_rate, source) FILTER (rate_type = 'sell') AS sell_source,
       coalesce(best_buy > best_sell, false) AS crossed
FROM $closes
WHERE rate_type IN ('buy', 'sell')
GROUP BY currency_pair, rate_date
