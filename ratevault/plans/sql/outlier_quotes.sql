WITH typical AS (
    SELECT currency_pair, rate_date, list(rate ORDER BY rate)[(count(*) + 1) // 2] AS median_rate
    FROM $quotes
    WHERE rate > 0
    GROUP BY ALL
)
SELECT exchange_rate_hk, source, currency_pair, rate_type, rate_date, rate, median_rate,
       CASE WHEN rate <= 0 THEN 'not_positive'
            WHEN rate < 0.8 * median_rate THEN 'too_low'
            WHEN rate > 1.2 * median_rate THEN 'too_high' END AS reason
FROM $quotes
LEFT JOIN typical USING (currency_pair, rate_date)
WHERE reason IS NOT NULL
