-- Count, mean, sample deviation, min, exact quartiles and max of each numeric promotion-test column.
SELECT 'id_client' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
           quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
    FROM (SELECT CAST(id_client AS DOUBLE) AS v FROM ab_payments WHERE id_client IS NULL OR NOT isnan(CAST(id_client AS DOUBLE)))
UNION ALL
SELECT 'id_point' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
           quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
    FROM (SELECT CAST(id_point AS DOUBLE) AS v FROM ab_payments WHERE id_point IS NULL OR NOT isnan(CAST(id_point AS DOUBLE)))
UNION ALL
SELECT 'sum_pay' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
           quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
    FROM (SELECT CAST(sum_pay AS DOUBLE) AS v FROM ab_payments WHERE sum_pay IS NULL OR NOT isnan(CAST(sum_pay AS DOUBLE)))
UNION ALL
SELECT 'months_reg' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
           quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
    FROM (SELECT CAST(months_reg AS DOUBLE) AS v FROM ab_payments WHERE months_reg IS NULL OR NOT isnan(CAST(months_reg AS DOUBLE)))
