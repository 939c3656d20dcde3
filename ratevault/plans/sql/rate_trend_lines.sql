WITH days AS (
    SELECT *, rate_date - min(rate_date) OVER (PARTITION BY source, currency_pair, rate_type) AS x FROM $closes
),
lines AS (
    SELECT source, currency_pair, rate_type, count(*) AS day_count, max(rate_date) AS last_date, max(x) AS last_x,
           regr_intercept(close_rate::DOUBLE, x) AS a, regr_slope(close_rate::DOUBLE, x) AS slope
    FROM days
    GROUP BY ALL
)
SELECT source, currency_pair, rate_type, day_count, last_date,
       a AS fitted_first, a + slope * last_x AS fitted_last, a + slope * (last_x + 7) AS projected_rate
FROM lines
WHERE day_count > 1
