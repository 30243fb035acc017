-- Margin per category in money and as a percent of revenue.
WITH t AS (
    SELECT p.category,
           CAST(coalesce(sum((CAST(round(l.price * 100) AS BIGINT) - CAST(round(l.cost_price * 100) AS BIGINT)) * l.quantity), 0) AS HUGEINT) AS m,
           CAST(coalesce(sum(CAST(round(l.price * 100) AS BIGINT) * l.quantity), 0) AS HUGEINT) AS r
    FROM retail_lines l JOIN retail_products p USING (product_id)
    WHERE p.category IS NOT NULL
    GROUP BY 1
),
t2 AS (SELECT category, m, r, m * 10000 AS num FROM t)
SELECT category, CAST(m AS DOUBLE) / 100.0 AS margin_in_rub,
       CASE WHEN r <> 0 THEN CAST(CASE WHEN 2 * (((num % r) + r) % r) > r THEN (num - (((num % r) + r) % r)) // r + 1 WHEN 2 * (((num % r) + r) % r) < r THEN (num - (((num % r) + r) % r)) // r ELSE (num - (((num % r) + r) % r)) // r + ((((num - (((num % r) + r) % r)) // r) % 2) + 2) % 2 END AS DOUBLE) / 100.0 END AS margin_in_perc
FROM t2
