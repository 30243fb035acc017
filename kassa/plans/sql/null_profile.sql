-- Type, null and non-null counts of each promotion-test column; NaN counts as null.
SELECT * FROM (
    SELECT 1 AS position, 'id_client' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE id_client IS NULL) AS nulls, count(id_client) AS non_nulls FROM ab_payments
    UNION ALL SELECT 2, 'id_group', 'string', count(*) FILTER (WHERE id_group IS NULL), count(id_group) FROM ab_payments
    UNION ALL SELECT 3, 'id_point', 'bigint', count(*) FILTER (WHERE id_point IS NULL), count(id_point) FROM ab_payments
    UNION ALL SELECT 4, 'sum_pay', 'double', count(*) FILTER (WHERE sum_pay IS NULL OR isnan(sum_pay)), count(*) FILTER (WHERE sum_pay IS NOT NULL AND NOT isnan(sum_pay)) FROM ab_payments
    UNION ALL SELECT 5, 'months_reg', 'int', count(*) FILTER (WHERE months_reg IS NULL), count(months_reg) FROM ab_payments
)
