-- Rows with a client id per month of tenure.
WITH clean AS (
    SELECT * FROM ab_payments
    WHERE id_group IS NOT NULL AND sum_pay IS NOT NULL AND id_point IS NOT NULL
      AND sum_pay < 20000 AND id_point NOT IN (1182, 1186, 1188, 1199)
)
SELECT months_reg, count(id_client) AS payments FROM clean WHERE months_reg IS NOT NULL GROUP BY 1
