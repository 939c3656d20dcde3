SELECT exchange_rate_hk, source, q.currency_pair, rate_type, q.rate_date, q.rate,
       f.rate AS reference_rate, q.rate - f.rate AS premium
FROM $quotes q
ASOF LEFT JOIN $fixings f ON f.currency_pair = q.currency_pair AND q.rate_date >= f.rate_date
WHERE rate_type IN ('buy', 'sell')
