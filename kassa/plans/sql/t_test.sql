-- Pooled two-sided Student test of mean payment, control against test.
WITH clean AS (
    SELECT * FROM ab_payments
    WHERE id_group IS NOT NULL AND sum_pay IS NOT NULL AND id_point IS NOT NULL
      AND sum_pay < 20000 AND id_point NOT IN (1182, 1186, 1188, 1199)
),
m AS (
    SELECT count(*) FILTER (WHERE id_group = 'control') AS n1, count(*) FILTER (WHERE id_group = 'test') AS n2,
           avg(sum_pay) FILTER (WHERE id_group = 'control') AS m1, avg(sum_pay) FILTER (WHERE id_group = 'test') AS m2,
           var_samp(sum_pay) FILTER (WHERE id_group = 'control') AS v1, var_samp(sum_pay) FILTER (WHERE id_group = 'test') AS v2
    FROM clean
),
s AS (
    SELECT *, n1 + n2 - 2 AS df,
           CASE WHEN n1 >= 2 AND n2 >= 2 THEN ((n1 - 1) * v1 + (n2 - 1) * v2) / (n1 + n2 - 2) END AS sp2
    FROM m
),
t AS (SELECT *, CASE WHEN sp2 > 0 THEN (m1 - m2) / sqrt(sp2 * (1.0 / n1 + 1.0 / n2)) END AS t_stat FROM s)
SELECT CAST(n1 AS BIGINT) AS n_control, CAST(n2 AS BIGINT) AS n_test, m1 AS mean_control, m2 AS mean_test,
       m1 - m2 AS mean_diff, t_stat, CAST(df AS BIGINT) AS df,
       CASE WHEN t_stat IS NOT NULL THEN (SELECT least(1.0, greatest(0.0, 1 - 2 * (abs(t_stat) / 2000) / 3 * sum(
        (CASE WHEN i IN (0, 2000) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END)
        * exp(lgamma((df + 1) / 2.0) - lgamma(df / 2.0) - 0.5 * ln(df * pi())
              - ((df + 1) / 2.0) * ln(1 + power(i * abs(t_stat) / 2000, 2) / df)))))
     FROM range(2001) grid(i)) END AS p_value,
       CASE WHEN t_stat IS NOT NULL THEN (SELECT least(1.0, greatest(0.0, 1 - 2 * (abs(t_stat) / 2000) / 3 * sum(
        (CASE WHEN i IN (0, 2000) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END)
        * exp(lgamma((df + 1) / 2.0) - lgamma(df / 2.0) - 0.5 * ln(df * pi())
              - ((df + 1) / 2.0) * ln(1 + power(i * abs(t_stat) / 2000, 2) / df)))))
     FROM range(2001) grid(i)) < 0.05 END AS significant
FROM t
