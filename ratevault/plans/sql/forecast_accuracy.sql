SELECT currency_pair, count(*) AS case_count,
       avg(abs(ln(forecast_rate / actual_rate))) AS forecast_error,
       avg(abs(ln(previous_rate / actual_rate))) AS no_change_error
FROM $forecast_reference_rate
GROUP BY ALL
