SELECT exchange_rate_hk, s.record_source AS source, s.link_hk AS old_link_hk, l.link_hk AS new_link_hk,
       currency_pair_id AS currency_pair, rate_type_id AS rate_type
FROM (SELECT * FROM $satellite ANTI JOIN link_exchange_rate USING (link_hk)) s
JOIN link_exchange_rate l ON l.record_source = s.record_source
JOIN hub_currency_pair USING (currency_pair_hk)
JOIN hub_rate_type USING (rate_type_hk)
WHERE exchange_rate_hk = md5(currency_pair_id || rate_type_id || rate_timestamp::VARCHAR || '+00')
QUALIFY row_number() OVER (PARTITION BY exchange_rate_hk ORDER BY l.link_hk) = 1
