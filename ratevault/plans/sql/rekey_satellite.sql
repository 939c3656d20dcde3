SELECT exchange_rate_hk AS old_hk, link_hk AS old_link_hk,
       md5(currency_pair || '|' || source || '|' || rate_type || '|' || rate_timestamp::VARCHAR || '+00') AS new_hk,
       md5(currency_pair || '|' || source || '|' || rate_type) AS new_link_hk
FROM $history
