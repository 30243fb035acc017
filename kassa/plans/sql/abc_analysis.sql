-- ABC classes of product names by units and revenue, with inclusive running shares.
WITH items AS (
    SELECT p.name, coalesce(sum(l.quantity), 0) AS all_cnt,
           coalesce(sum(CAST(round(l.price * 100) AS BIGINT) * l.quantity), 0) AS sale_cents
    FROM retail_lines l JOIN retail_products p USING (product_id)
    WHERE p.name IS NOT NULL
    GROUP BY 1
),
r AS (
    SELECT *, sum(all_cnt) OVER (ORDER BY all_cnt DESC, name ROWS UNBOUNDED PRECEDING) AS run_cnt,
           sum(sale_cents) OVER (ORDER BY sale_cents DESC, name ROWS UNBOUNDED PRECEDING) AS run_cents,
           sum(all_cnt) OVER () AS tot_cnt, sum(sale_cents) OVER () AS tot_cents
    FROM items
),
c AS (
    SELECT *,
           CASE WHEN run_cnt * 100 <= tot_cnt * 80 THEN 'A' WHEN run_cnt * 100 <= tot_cnt * 95 THEN 'B' ELSE 'C' END AS gr_cnt,
           CASE WHEN run_cents * 100 <= tot_cents * 80 THEN 'A' WHEN run_cents * 100 <= tot_cents * 95 THEN 'B' ELSE 'C' END AS gr_sale
    FROM r
)
SELECT name, CAST(all_cnt AS BIGINT) AS all_cnt, sale_cents / 100.0 AS all_sale,
       CASE WHEN tot_cnt <> 0 THEN all_cnt / tot_cnt END AS per_cnt,
       CASE WHEN tot_cents <> 0 THEN sale_cents / tot_cents END AS per_sale,
       CASE WHEN tot_cnt <> 0 THEN run_cnt / tot_cnt END AS cumsum_cnt,
       CASE WHEN tot_cents <> 0 THEN run_cents / tot_cents END AS cumsum_sale,
       gr_cnt, gr_sale, gr_cnt || ' - ' || gr_sale AS fin_group
FROM c
