WITH polled AS (
    SELECT feed, exchange_name, currency_code,
           floor(if(feed = 'cash', epoch(fetched_at) / 10800, (epoch(fetched_at) - 57600) / 86400))::BIGINT AS slot,
           bool_or(status_code IS NOT DISTINCT FROM 200) AS answered
    FROM $deliveries
    WHERE currency_code IS NOT NULL
    GROUP BY ALL
),
expected AS (
    SELECT feed, exchange_name, currency_code, unnest(generate_series(min(slot), max(slot))) AS slot
    FROM polled
    GROUP BY feed, exchange_name, currency_code
),
numbered AS (
    SELECT *, count(*) FILTER (answered) OVER (PARTITION BY feed, exchange_name, currency_code ORDER BY slot) AS answers
    FROM expected
    LEFT JOIN polled USING (feed, exchange_name, currency_code, slot)
),
gaps AS (
    SELECT *, count(*) FILTER (answered IS NOT TRUE) OVER (
        PARTITION BY feed, exchange_name, currency_code, answers
    ) AS gap
    FROM numbered
)
SELECT feed, exchange_name, currency_code, count(*) AS expected_slots, count(answered) AS polled_slots,
       count(*) FILTER (answered) AS answered_slots, max(gap) AS longest_gap
FROM gaps
GROUP BY ALL
