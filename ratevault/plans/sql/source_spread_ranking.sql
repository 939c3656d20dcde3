WITH desks AS (
    SELECT currency_pair, date_trunc('month', rate_timestamp)::DATE AS month_start, source,
           count(*) AS observation_count, list_sort(list(sell_rate - buy_rate))[(count(*) + 1) // 2] AS median_spread
    FROM $two_sided
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY currency_pair, month_start ORDER BY median_spread))::INTEGER AS spread_rank
FROM desks
