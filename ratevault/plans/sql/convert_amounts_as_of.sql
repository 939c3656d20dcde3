WITH rates AS (
    SELECT rate_timestamp, max(rate) AS rate
    FROM $quotes
    WHERE rate > 0 AND currency_pair = 'DOVKAV' AND rate_type = 'buy'
    GROUP BY ALL
)
SELECT event_id, event_time, amount, rate, rate_timestamp, amount * rate::DOUBLE AS converted
FROM (SELECT event_id, make_timestamp(epoch_us(ts)) AS event_time, value AS amount FROM events)
ASOF LEFT JOIN rates ON event_time >= rate_timestamp
