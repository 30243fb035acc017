-- Units and revenue per product name.
WITH items AS (
    SELECT p.name, coalesce(sum(l.quantity), 0) AS all_cnt,
           coalesce(sum(CAST(round(l.price * 100) AS BIGINT) * l.quantity), 0) AS sale_cents
    FROM retail_lines l JOIN retail_products p USING (product_id)
    WHERE p.name IS NOT NULL
    GROUP BY 1
)
SELECT name, CAST(all_cnt AS BIGINT) AS all_cnt, sale_cents / 100.0 AS all_sale FROM items
