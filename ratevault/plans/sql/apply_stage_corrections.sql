SELECT exchange_rate_hk, link_hk, rate_timestamp, record_source, rate_value AS old_rate, new_rate
FROM $satellite
JOIN (
    SELECT link_hk, staged_at AS rate_timestamp, round(max(rate), 6)::DECIMAL(20, 6) AS new_rate
    FROM $staged_rates
    GROUP BY ALL
) USING (link_hk, rate_timestamp)
WHERE rate_value IS DISTINCT FROM new_rate
