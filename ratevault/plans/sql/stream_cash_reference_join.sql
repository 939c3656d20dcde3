WITH matches AS (
    SELECT c.*, r.rate AS reference_rate, r.staged_at AS reference_staged_at
    FROM $cash_stage c
    LEFT JOIN $reference_stage r
        ON r.currency_code = c.currency_code AND r.staged_at BETWEEN c.staged_at - INTERVAL 96 HOUR AND c.staged_at
    QUALIFY row_number() OVER (PARTITION BY c.rid ORDER BY r.staged_at DESC, r.rate DESC) = 1
)
SELECT rid, currency_code, staged_at, reference_rate, reference_staged_at,
       (purchase_rate::DECIMAL(19, 8) - reference_rate)::DECIMAL(19, 8) AS buy_premium,
       (sale_rate::DECIMAL(19, 8) - reference_rate)::DECIMAL(19, 8) AS sell_premium
FROM matches
