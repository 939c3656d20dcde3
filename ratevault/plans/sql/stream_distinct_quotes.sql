SELECT DISTINCT exchange_name, currency_code, staged_at, purchase_rate, sale_rate FROM $cash_stage
