-- Transactions of 2019-2021 credited to the address the outlet had that day (latest valid_from wins).
WITH tx AS (SELECT DISTINCT * FROM outlet_tx),
h AS (SELECT DISTINCT outlet_id, trim(address) AS address, valid_from, valid_to FROM outlet_addresses),
t AS (SELECT tx_id, outlet_id, CAST(ts AS DATE) AS d, amount FROM tx
      WHERE ts >= TIMESTAMP '2019-01-01' AND ts < TIMESTAMP '2022-01-01' AND outlet_id IS NOT NULL),
m AS (
    SELECT t.tx_id, t.outlet_id, t.amount, arg_max(h.address, (h.valid_from, h.address)) AS address
    FROM t LEFT JOIN h ON h.outlet_id = t.outlet_id AND h.valid_from <= t.d AND (h.valid_to IS NULL OR t.d < h.valid_to)
    GROUP BY 1, 2, 3
)
SELECT outlet_id, address, count(*) AS transactions, coalesce(sum(CAST(round(amount * 100) AS BIGINT)), 0) / 100.0 AS amount
FROM m GROUP BY 1, 2
