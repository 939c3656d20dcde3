WITH stored AS (
    SELECT 'currency_pair' AS hub, currency_pair_hk AS hash_key, currency_pair_id AS business_key,
           load_date, record_source
    FROM hub_currency_pair
    UNION ALL
    SELECT 'rate_type', rate_type_hk, rate_type_id, load_date, record_source FROM hub_rate_type
),
offered AS (
    SELECT 'currency_pair' AS hub, currency_code AS business_key, feed, source FROM $staged_rates WHERE staged_at > mark
    UNION ALL
    SELECT 'rate_type', rate_type, feed, source FROM $staged_rates
)
SELECT * REPLACE (make_timestamp(epoch_us(load_date)) AS load_date), false AS inserted FROM stored
UNION ALL
SELECT hub, md5(business_key), business_key, TIMESTAMP '2024-03-06', first(source ORDER BY feed = 'cash', source), true
FROM offered
ANTI JOIN stored ON stored.hub = offered.hub AND stored.hash_key = md5(offered.business_key)
WHERE length(source) <= 100
GROUP BY hub, business_key
