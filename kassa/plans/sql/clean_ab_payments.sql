-- Complete promotion-test payments below 20000 outside the excluded outlets.
WITH clean AS (
    SELECT * FROM ab_payments
    WHERE id_group IS NOT NULL AND sum_pay IS NOT NULL AND id_point IS NOT NULL
      AND sum_pay < 20000 AND id_point NOT IN (1182, 1186, 1188, 1199)
)
SELECT id_client, id_group, id_point, sum_pay, months_reg FROM clean
