SELECT source, currency_pair, rate_timestamp, b.rate AS buy_rate, s.rate AS sell_rate
FROM $points b
JOIN $points s USING (source, currency_pair, rate_timestamp)
WHERE b.rate_type = 'buy' AND s.rate_type = 'sell' AND b.rate > 0 AND s.rate > 0
