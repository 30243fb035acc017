-- Each outlet's share of all transactions at known outlet ids.
WITH tx AS (SELECT DISTINCT * FROM outlet_tx),
c AS (SELECT outlet_id, count(*) AS transactions FROM tx WHERE outlet_id IS NOT NULL GROUP BY 1)
SELECT outlet_id, transactions, transactions / sum(transactions) OVER () AS share FROM c
