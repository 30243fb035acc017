-- Units per category and subcategory, with the category total on each row.
WITH per AS (
    SELECT p.category, p.subcategory, coalesce(sum(l.quantity), 0) AS count_unit
    FROM retail_lines l JOIN retail_products p USING (product_id)
    WHERE p.category IS NOT NULL AND p.subcategory IS NOT NULL
    GROUP BY 1, 2
)
SELECT category, subcategory, CAST(count_unit AS BIGINT) AS count_unit,
       CAST(sum(count_unit) OVER (PARTITION BY category) AS BIGINT) AS all_sum
FROM per
