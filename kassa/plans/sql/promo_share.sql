-- Units on and off promotion in the cheese category, with percentages.
WITH per AS (
    SELECT p.category,
           CASE WHEN l.regular_price IS NOT NULL AND l.price IS NOT NULL AND l.regular_price = l.price THEN 'stand' ELSE 'promo' END AS is_promo,
           coalesce(sum(l.quantity), 0) AS cnt
    FROM retail_lines l JOIN retail_products p USING (product_id)
    WHERE p.category IS NOT NULL
    GROUP BY 1, 2
),
tot AS (SELECT *, CAST(cnt AS HUGEINT) * 1000 AS num, CAST(sum(cnt) OVER (PARTITION BY category) AS HUGEINT) AS den FROM per)
SELECT is_promo, CAST(cnt AS BIGINT) AS cnt,
       CASE WHEN den <> 0 THEN CAST(CASE WHEN 2 * (((num % den) + den) % den) > den THEN (num - (((num % den) + den) % den)) // den + 1 WHEN 2 * (((num % den) + den) % den) < den THEN (num - (((num % den) + den) % den)) // den ELSE (num - (((num % den) + den) % den)) // den + ((((num - (((num % den) + den) % den)) // den) % 2) + 2) % 2 END AS DOUBLE) / 10.0 END AS percent
FROM tot WHERE category = 'Сыры'
