SELECT feed, exchange_name, currency_code, staged_at, count(*) AS row_count,
       count(DISTINCT (purchase_rate, sale_rate, rate_date, rate)) AS version_count, min(rid) AS first_rid
FROM $stage_rows
GROUP BY ALL
HAVING count(*) > 1
