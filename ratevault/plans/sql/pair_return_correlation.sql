WITH levels AS (
    SELECT currency_pair, rate_date, median(rate::DOUBLE) AS rate
    FROM $quotes
    WHERE rate > 0 AND rate_type = 'reference'
    GROUP BY ALL
),
moves AS (
    SELECT today.currency_pair, today.rate_date, ln(today.rate / earlier.rate) AS x
    FROM levels today
    JOIN levels earlier ON earlier.currency_pair = today.currency_pair AND earlier.rate_date = today.rate_date - 1
)
SELECT a.currency_pair AS pair_a, b.currency_pair AS pair_b, count(*) AS common_days,
       if(count(DISTINCT a.x) > 1 AND count(DISTINCT b.x) > 1, corr(a.x, b.x), NULL) AS correlation
FROM moves a
JOIN moves b ON a.rate_date = b.rate_date AND a.currency_pair < b.currency_pair
GROUP BY ALL
HAVING common_days >= 10
