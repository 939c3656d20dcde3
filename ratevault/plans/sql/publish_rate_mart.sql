SELECT source, currency_pair, rate_type, rate, rate_date, rate_timestamp
FROM $history
ORDER BY rate_date DESC NULLS FIRST, rate_timestamp DESC NULLS FIRST
