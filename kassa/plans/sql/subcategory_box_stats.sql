-- Box-plot figures of subcategory unit totals within each category.
WITH per AS (
    SELECT p.category, p.subcategory, coalesce(sum(l.quantity), 0) AS v
    FROM retail_lines l JOIN retail_products p USING (product_id)
    WHERE p.category IS NOT NULL AND p.subcategory IS NOT NULL
    GROUP BY 1, 2
),
q AS (
    SELECT category, count(*) AS n,
           quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM per GROUP BY 1
)
SELECT q.category, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3,
       CAST(min(CASE WHEN v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1) THEN v END) AS DOUBLE) AS whisker_low,
       CAST(max(CASE WHEN v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1) THEN v END) AS DOUBLE) AS whisker_high,
       CAST(count(*) FILTER (WHERE NOT (v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1))) AS BIGINT) AS outliers
FROM per JOIN q USING (category)
GROUP BY q.category, q.n, q.q1, q.median, q.q3
