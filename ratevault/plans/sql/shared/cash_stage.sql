SELECT * REPLACE (make_timestamp(epoch_us(staged_at)) AS staged_at) FROM stage_cash_rates
