SELECT s.exchange_rate_hk, s.link_hk, s.record_source AS source, p.currency_pair_id AS currency_pair,
       t.rate_type_id AS rate_type, s.rate_value AS rate, s.rate_date, s.rate_timestamp, s.load_date
FROM $satellite s
LEFT JOIN link_exchange_rate l ON l.link_hk = s.link_hk
LEFT JOIN hub_currency_pair p ON p.currency_pair_hk = l.currency_pair_hk
LEFT JOIN hub_rate_type t ON t.rate_type_hk = l.rate_type_hk
