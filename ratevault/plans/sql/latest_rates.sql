SELECT source, currency_pair, rate_type, rate, rate_date, rate_timestamp
FROM $quotes
QUALIFY row_number() OVER (
    PARTITION BY source, currency_pair, rate_type ORDER BY rate_timestamp DESC, rate DESC, rate_date DESC
) = 1
