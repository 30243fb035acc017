-- Spearman correlation on mid-ranks of payment and tenure, with its two-sided p.
WITH clean AS (
    SELECT * FROM ab_payments
    WHERE id_group IS NOT NULL AND sum_pay IS NOT NULL AND id_point IS NOT NULL
      AND sum_pay < 20000 AND id_point NOT IN (1182, 1186, 1188, 1199)
),
rows AS (SELECT sum_pay, months_reg FROM clean WHERE months_reg IS NOT NULL),
nx AS (SELECT sum_pay, row_number() OVER (ORDER BY sum_pay) AS rn FROM rows),
rx AS (SELECT sum_pay, avg(rn) AS rx FROM nx GROUP BY 1),
ny AS (SELECT months_reg, row_number() OVER (ORDER BY months_reg) AS rn FROM rows),
ry AS (SELECT months_reg, avg(rn) AS ry FROM ny GROUP BY 1),
r AS (SELECT count(*) AS n, corr(rx, ry) AS rho FROM rows JOIN rx USING (sum_pay) JOIN ry USING (months_reg)),
t AS (SELECT n, CASE WHEN n >= 3 THEN rho END AS rho FROM r)
SELECT CAST(n AS BIGINT) AS n, rho,
       CASE WHEN rho IS NULL THEN NULL WHEN abs(rho) >= 1 THEN 0.0
            ELSE (SELECT least(1.0, greatest(0.0, 1 - 2 * (abs(rho * sqrt((n - 2) / (1 - rho * rho))) / 2000) / 3 * sum(
        (CASE WHEN i IN (0, 2000) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END)
        * exp(lgamma(((n - 2) + 1) / 2.0) - lgamma((n - 2) / 2.0) - 0.5 * ln((n - 2) * pi())
              - (((n - 2) + 1) / 2.0) * ln(1 + power(i * abs(rho * sqrt((n - 2) / (1 - rho * rho))) / 2000, 2) / (n - 2))))))
     FROM range(2001) grid(i)) END AS p_value
FROM t
