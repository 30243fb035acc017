-- Average order value on 2022-01-13: orders with a null quantity or price are left out.
WITH checks AS (
    SELECT CAST(l.accepted_at AS DATE) AS day, l.order_id,
           sum(CAST(round(l.price * 100) AS BIGINT) * l.quantity) AS c,
           count(*) FILTER (WHERE l.price IS NULL OR l.quantity IS NULL) AS bad
    FROM retail_lines l JOIN retail_products p USING (product_id)
    GROUP BY 1, 2
),
good AS (SELECT * FROM checks WHERE bad = 0 AND day = DATE '2022-01-13'),
agg AS (SELECT CAST(sum(c) AS HUGEINT) AS tot, CAST(count(*) AS HUGEINT) AS n FROM good)
SELECT DATE '2022-01-13' AS day, CAST(n AS BIGINT) AS orders,
       CASE WHEN n > 0 THEN CAST(CASE WHEN 2 * (((tot % n) + n) % n) > n THEN (tot - (((tot % n) + n) % n)) // n + 1 WHEN 2 * (((tot % n) + n) % n) < n THEN (tot - (((tot % n) + n) % n)) // n ELSE (tot - (((tot % n) + n) % n)) // n + ((((tot - (((tot % n) + n) % n)) // n) % 2) + 2) % 2 END AS DOUBLE) / 100.0 END AS average_check
FROM agg
