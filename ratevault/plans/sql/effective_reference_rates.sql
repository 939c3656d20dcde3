WITH calendar AS (
    SELECT currency_pair,
           unnest(generate_series(min(rate_date), (SELECT max(rate_date) FROM $quotes), INTERVAL 1 DAY))::DATE
               AS calendar_date
    FROM $fixings
    GROUP BY currency_pair
)
SELECT c.currency_pair, calendar_date, rate, rate_date AS set_for_date, rate_date < calendar_date AS carried
FROM calendar c
ASOF JOIN $fixings f ON f.currency_pair = c.currency_pair AND calendar_date >= rate_date
