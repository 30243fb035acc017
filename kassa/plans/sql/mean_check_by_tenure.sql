-- Mean payment per arm, outlet and selected tenure.
WITH clean AS (
    SELECT * FROM ab_payments
    WHERE id_group IS NOT NULL AND sum_pay IS NOT NULL AND id_point IS NOT NULL
      AND sum_pay < 20000 AND id_point NOT IN (1182, 1186, 1188, 1199)
)
SELECT id_group, id_point, months_reg, count(*) AS payments, avg(sum_pay) AS mean_pay
FROM clean WHERE months_reg IN (3, 6, 9, 12, 13) AND id_group IN ('control', 'test')
GROUP BY 1, 2, 3
