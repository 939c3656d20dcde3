SELECT feed, window_start, count(*) AS deliveries, count(DISTINCT fetch_id) AS fetches,
       count(DISTINCT fetch_id) FILTER (status_code IS DISTINCT FROM 200) AS failed_fetches,
       count(DISTINCT fetch_id) FILTER (landed_at >= window_start + INTERVAL 3 HOUR) AS late_fetches,
       max(landed_at) AS last_landed_at
FROM (SELECT *, time_bucket(INTERVAL 3 HOUR, fetched_at) AS window_start FROM $deliveries)
GROUP BY ALL
