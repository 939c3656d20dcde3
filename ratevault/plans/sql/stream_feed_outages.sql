WITH failures AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY exchange_name ORDER BY fetched_at) + INTERVAL 4 HOUR
        AS starts_anew
    FROM (SELECT DISTINCT * FROM $deliveries WHERE feed = 'cash' AND status_code IS DISTINCT FROM 200)
),
numbered AS (
    SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY exchange_name ORDER BY fetched_at) AS outage
    FROM failures
)
SELECT exchange_name, min(fetched_at) AS first_failure, max(fetched_at) AS last_failure,
       count(*) AS failed_fetches, count(*) - count(status_code) AS timeouts
FROM numbered
GROUP BY exchange_name, outage
