SELECT * FROM $history
WHERE source IS NOT NULL AND currency_pair IS NOT NULL AND rate_type IS NOT NULL
  AND rate IS NOT NULL AND rate_date IS NOT NULL AND rate_timestamp IS NOT NULL
