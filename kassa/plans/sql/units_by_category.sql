-- Units sold per product category.
SELECT p.category, CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS count_unit
FROM retail_lines l JOIN retail_products p USING (product_id)
WHERE p.category IS NOT NULL
GROUP BY 1
