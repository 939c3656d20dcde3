-- Instants become UTC clock times, so that no statement depends on the connection's time zone.
SELECT * REPLACE (
    make_timestamp(epoch_us(rate_timestamp)) AS rate_timestamp, make_timestamp(epoch_us(load_date)) AS load_date
)
FROM sat_exchange_rate_value
