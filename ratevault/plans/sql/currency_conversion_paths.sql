WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT currency_pair[1:3] AS base, currency_pair[4:6] AS price,
           last(rate ORDER BY rate_date, rate_timestamp, rate)::DOUBLE AS rate
    FROM $quotes
    WHERE rate > 0 AND rate_type = 'reference' AND regexp_full_match(currency_pair, '[A-Z]{6}') AND base <> price
    GROUP BY ALL
),
edges AS MATERIALIZED (
    SELECT currency, neighbour, first(factor ORDER BY inverted) AS factor
    FROM (
        SELECT base AS currency, price AS neighbour, rate AS factor, false AS inverted FROM pairs
        UNION ALL
        SELECT price, base, 1 / rate, true FROM pairs
    )
    GROUP BY ALL
),
reachable AS (
    SELECT currency, neighbour FROM edges
    UNION
    SELECT r.currency, e.neighbour FROM reachable r JOIN edges e ON e.currency = r.neighbour
),
paths(currency, anchor, hops, via, anchor_value) USING KEY (currency) AS (
    SELECT currency, currency, 0, NULL::VARCHAR, 1::DOUBLE
    FROM reachable
    GROUP BY currency
    HAVING currency = min(neighbour)
    UNION ALL
    SELECT e.currency, p.anchor, p.hops + 1, min(p.currency), arg_min(p.anchor_value * e.factor, p.currency)
    FROM paths p
    JOIN edges e ON e.neighbour = p.currency
    WHERE e.currency NOT IN (SELECT currency FROM recurring.paths)
    GROUP BY e.currency, p.anchor, p.hops
)
SELECT * FROM paths
