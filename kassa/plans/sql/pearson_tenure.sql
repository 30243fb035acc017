-- Pearson correlation of payment with tenure and its two-sided p.
WITH clean AS (
    SELECT * FROM ab_payments
    WHERE id_group IS NOT NULL AND sum_pay IS NOT NULL AND id_point IS NOT NULL
      AND sum_pay < 20000 AND id_point NOT IN (1182, 1186, 1188, 1199)
),
r AS (SELECT count(*) AS n, corr(sum_pay, months_reg) AS r FROM clean WHERE months_reg IS NOT NULL),
t AS (SELECT n, CASE WHEN n >= 3 THEN r END AS r FROM r)
SELECT CAST(n AS BIGINT) AS n, r,
       CASE WHEN r IS NULL THEN NULL WHEN abs(r) >= 1 THEN 0.0
            ELSE (SELECT least(1.0, greatest(0.0, 1 - 2 * (abs(r * sqrt((n - 2) / (1 - r * r))) / 2000) / 3 * sum(
        (CASE WHEN i IN (0, 2000) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END)
        * exp(lgamma(((n - 2) + 1) / 2.0) - lgamma((n - 2) / 2.0) - 0.5 * ln((n - 2) * pi())
              - (((n - 2) + 1) / 2.0) * ln(1 + power(i * abs(r * sqrt((n - 2) / (1 - r * r))) / 2000, 2) / (n - 2))))))
     FROM range(2001) grid(i)) END AS p_value
FROM t
