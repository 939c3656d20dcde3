SELECT source, currency_pair, rate_type, rate_timestamp, max(rate) AS rate FROM $quotes GROUP BY ALL
