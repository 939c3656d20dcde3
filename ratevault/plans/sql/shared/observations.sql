SELECT r.*, md5(currency_code || rate_type || staged_at::VARCHAR || '+00') AS exchange_rate_hk,
       round(rate, 6)::DECIMAL(20, 6) AS rate_value,
       EXISTS (SELECT 1 FROM $satellite s WHERE s.link_hk = r.link_hk AND s.rate_timestamp = r.staged_at) AS held
FROM $staged_rates r
QUALIFY row_number() OVER (
    PARTITION BY source, currency_code, rate_type, staged_at ORDER BY rate DESC, rate_date DESC
) = 1
