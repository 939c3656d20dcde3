SELECT source, currency_pair, rate_timestamp, b.rate AS buy_rate, s.rate AS sell_rate, s.rate - b.rate AS spread,
       if(b.rate > 0, (s.rate - b.rate)::DOUBLE / b.rate::DOUBLE, NULL) AS relative_spread
FROM (SELECT * FROM $points WHERE rate_type = 'buy') b
FULL JOIN (SELECT * FROM $points WHERE rate_type = 'sell') s USING (source, currency_pair, rate_timestamp)
