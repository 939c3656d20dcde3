SELECT feed, rid, exchange_name AS source, currency_code, staged_at, last_load, mark, rate_type,
       md5(currency_code || exchange_name || rate_type) AS link_hk,
       CASE rate_type WHEN 'buy' THEN purchase_rate WHEN 'sell' THEN sale_rate ELSE rate END AS rate,
       coalesce(rate_date, staged_at::DATE) AS rate_date
FROM $stage_rows
JOIN (VALUES ('cash', 'buy'), ('cash', 'sell'), ('reference', 'reference')) types(feed, rate_type) USING (feed)
