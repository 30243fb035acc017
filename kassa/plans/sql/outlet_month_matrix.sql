-- Every known outlet by every month of the data, with transactions and amounts, zeros where none.
WITH tx AS (SELECT DISTINCT * FROM outlet_tx),
o AS (SELECT outlet_id FROM outlet_addresses UNION SELECT outlet_id FROM tx WHERE outlet_id IS NOT NULL),
span AS (SELECT CAST(date_trunc('month', min(ts)) AS DATE) AS m0, CAST(date_trunc('month', max(ts)) AS DATE) AS m1 FROM tx),
months AS (SELECT CAST(unnest(generate_series(m0, m1, INTERVAL 1 MONTH)) AS DATE) AS month FROM span),
per AS (
    SELECT outlet_id, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS n, sum(CAST(round(amount * 100) AS BIGINT)) AS c
    FROM tx WHERE outlet_id IS NOT NULL GROUP BY 1, 2
)
SELECT o.outlet_id, m.month, coalesce(p.n, 0) AS transactions, coalesce(p.c, 0) / 100.0 AS amount
FROM o CROSS JOIN months m LEFT JOIN per p ON p.outlet_id = o.outlet_id AND p.month = m.month
