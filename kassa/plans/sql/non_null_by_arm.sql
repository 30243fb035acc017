-- Non-null count of each column per stored arm label.
SELECT id_group, count(id_client) AS id_client, count(id_point) AS id_point, count(sum_pay) AS sum_pay, count(months_reg) AS months_reg
FROM ab_payments WHERE id_group IS NOT NULL GROUP BY 1
