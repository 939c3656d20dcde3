SELECT DISTINCT feed, exchange_name, currency_code, staged_at, purchase_rate, sale_rate, rate_date, rate,
       EXISTS (SELECT 1 FROM hub_currency_pair WHERE currency_pair_id = currency_code) AS pair_is_known
FROM $stage_rows
WHERE staged_at > mark
