WITH periods AS (
    SELECT *, date_trunc(grain, rate_date)::DATE AS period_start
    FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS grain FROM $quotes)
)
SELECT grain, period_start, currency_pair, rate_type, source, count(*) AS quote_count,
       count(DISTINCT rate_date) AS day_count, min(rate) AS low_rate, max(rate) AS high_rate,
       avg(rate)::DOUBLE AS mean_rate
FROM periods
GROUP BY grain, period_start, currency_pair, rate_type, ROLLUP (source)
