WITH typical AS (
    SELECT currency_pair, rate_type, rate_date, median(rate::DOUBLE) AS rate
    FROM $quotes
    WHERE rate > 0 AND (rate_type = 'reference' OR hour(rate_timestamp) < 16)
    GROUP BY ALL
),
published AS (
    SELECT *, lag(rate) OVER (PARTITION BY currency_pair ORDER BY rate_date) AS previous_rate
    FROM typical
    WHERE rate_type = 'reference'
),
cases AS (
    SELECT r.currency_pair, r.rate_date, previous_rate, r.rate AS actual_rate,
           ln((b.rate + s.rate) / 2 / previous_rate) AS x, ln(r.rate / previous_rate) AS y
    FROM published r
    JOIN typical b ON b.currency_pair = r.currency_pair AND b.rate_date = r.rate_date - 1 AND b.rate_type = 'buy'
    JOIN typical s ON s.currency_pair = r.currency_pair AND s.rate_date = r.rate_date - 1 AND s.rate_type = 'sell'
    WHERE previous_rate IS NOT NULL
),
line AS (
    SELECT if(count(DISTINCT x) > 1, regr_intercept(y, x), 0) AS a, if(count(DISTINCT x) > 1, regr_slope(y, x), 0) AS b
    FROM cases
    WHERE rate_date < DATE '2024-01-01' AND abs(x) < 0.2 AND abs(y) < 0.2
)
SELECT currency_pair, rate_date, previous_rate, actual_rate,
       previous_rate * exp((SELECT a FROM line) + (SELECT b FROM line) * x) AS forecast_rate
FROM cases
WHERE rate_date >= DATE '2024-01-01'
