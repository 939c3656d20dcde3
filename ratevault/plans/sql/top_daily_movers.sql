WITH moves AS (
    SELECT *, lag(close_rate) OVER (PARTITION BY source, currency_pair, rate_type ORDER BY rate_date) AS previous_close,
           (close_rate - previous_close)::DOUBLE / previous_close::DOUBLE AS relative_change
    FROM $closes
)
SELECT rate_date, rate_type, (row_number() OVER ranking)::INTEGER AS mover_rank,
       source, currency_pair, close_rate, previous_close, relative_change
FROM moves
WHERE close_rate <> previous_close
WINDOW ranking AS (
    PARTITION BY rate_date, rate_type ORDER BY round(abs(relative_change), 9) DESC, source, currency_pair
)
QUALIFY mover_rank <= 10
