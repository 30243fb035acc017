-- Transactions and exact amounts by year, quarter and month with subtotals.
WITH tx AS (SELECT DISTINCT * FROM outlet_tx)
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(quarter(ts) AS INTEGER) AS quarter, CAST(month(ts) AS INTEGER) AS month,
       count(*) AS transactions, coalesce(sum(CAST(round(amount * 100) AS BIGINT)), 0) / 100.0 AS amount
FROM tx GROUP BY ROLLUP (year(ts), quarter(ts), month(ts))
