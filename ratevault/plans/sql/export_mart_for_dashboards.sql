SELECT rate_date, rate_type, count(*) AS row_count, count(rate) AS rate_count, sum(rate) AS rate_sum,
       count(DISTINCT source) AS source_count, count(DISTINCT currency_pair) AS pair_count,
       max(rate_timestamp) AS last_timestamp
FROM $history
GROUP BY ALL
