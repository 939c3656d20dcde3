SELECT feed, fetch_id, exchange_name, currency_code, status_code,
       make_timestamp(epoch_us(fetched_at)) AS fetched_at, make_timestamp(epoch_us(landed_at)) AS landed_at
FROM (SELECT 'cash' AS feed, * FROM cash_pages UNION ALL SELECT 'reference', * FROM reference_documents)
