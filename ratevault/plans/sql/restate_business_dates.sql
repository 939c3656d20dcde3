SELECT exchange_rate_hk, source, currency_pair, rate_timestamp, rate_date AS old_rate_date,
       (rate_timestamp AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Moscow')::DATE AS business_date
FROM $history
WHERE rate_timestamp IS NOT NULL AND rate_type IN ('buy', 'sell') AND rate_date IS DISTINCT FROM business_date
