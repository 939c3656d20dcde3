SELECT source, currency_code AS currency_pair, rate_type, link_hk,
       md5(currency_code) IN (SELECT currency_pair_hk FROM hub_currency_pair) AS pair_was_known,
       count(*) AS quote_count, sum(rate_value) AS rate_sum,
       min(staged_at) AS first_timestamp, max(staged_at) AS last_timestamp
FROM $observations
ANTI JOIN sat_exchange_rate_value ON record_source = source
WHERE length(source) <= 100 AND staged_at > TIMESTAMP '1900-01-01'
GROUP BY source, currency_code, rate_type, link_hk
