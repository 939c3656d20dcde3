SELECT * REPLACE (make_timestamp(epoch_us(load_date)) AS load_date), false AS inserted FROM link_exchange_rate
UNION ALL
SELECT link_hk, md5(currency_code), md5(rate_type), TIMESTAMP '2024-03-06', source, true
FROM $staged_rates
ANTI JOIN link_exchange_rate USING (link_hk)
WHERE staged_at > mark AND length(source) <= 100
QUALIFY row_number() OVER (PARTITION BY link_hk ORDER BY length(currency_code)) = 1
