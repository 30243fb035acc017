-- Payments and mean payment per outlet and stored arm label.
WITH clean AS (
    SELECT * FROM ab_payments
    WHERE id_group IS NOT NULL AND sum_pay IS NOT NULL AND id_point IS NOT NULL
      AND sum_pay < 20000 AND id_point NOT IN (1182, 1186, 1188, 1199)
)
SELECT id_point, id_group, count(*) AS payments, avg(sum_pay) AS mean_pay FROM clean GROUP BY 1, 2
