-- Moments and eighteen exact quantiles of complete rows' payments; no row below four values.
WITH v AS (SELECT sum_pay FROM ab_payments WHERE id_group IS NOT NULL AND sum_pay IS NOT NULL AND id_point IS NOT NULL)
SELECT count(*) AS n, avg(sum_pay) AS mean, var_samp(sum_pay) AS variance, stddev_samp(sum_pay) AS std,
       quantile_cont(sum_pay, [0.1, 0.25, 0.3, 0.4, 0.5, 0.6, 0.75, 0.9, 0.91, 0.92, 0.93, 0.94, 0.95, 0.96, 0.97, 0.98, 0.99, 0.995]) AS quantiles
FROM v HAVING count(*) >= 4
