-- Two-sided Mann-Whitney U test of payment size with mid-ranks and the tie-corrected normal tail.
WITH clean AS (
    SELECT * FROM ab_payments
    WHERE id_group IS NOT NULL AND sum_pay IS NOT NULL AND id_point IS NOT NULL
      AND sum_pay < 20000 AND id_point NOT IN (1182, 1186, 1188, 1199)
),
pool AS (SELECT id_group, sum_pay FROM clean WHERE id_group IN ('control', 'test')),
numbered AS (SELECT sum_pay, row_number() OVER (ORDER BY sum_pay) AS rn FROM pool),
mid AS (SELECT sum_pay, avg(rn) AS mr, CAST(count(*) AS DOUBLE) AS k FROM numbered GROUP BY sum_pay),
s AS (
    SELECT CAST(count(*) FILTER (WHERE id_group = 'control') AS DOUBLE) AS n1,
           CAST(count(*) FILTER (WHERE id_group = 'test') AS DOUBLE) AS n2,
           sum(mr) FILTER (WHERE id_group = 'control') AS r1,
           (SELECT sum(k * k * k - k) FROM mid) AS ties
    FROM pool JOIN mid USING (sum_pay)
),
u AS (
    SELECT *, r1 - n1 * (n1 + 1) / 2 AS u1,
           sqrt(n1 * n2 / 12 * (n1 + n2 + 1 - ties / ((n1 + n2) * (n1 + n2 - 1)))) AS sigma
    FROM s
),
z AS (SELECT *, (abs(u1 - n1 * n2 / 2) - 0.5) / sigma AS z FROM u WHERE n1 > 0 AND n2 > 0 AND sigma > 0)
SELECT CAST(n1 AS BIGINT) AS n_control, CAST(n2 AS BIGINT) AS n_test, u1, z,
       (SELECT least(1.0, 1 - 2 * (z / 2000) / 3 * sum(
        (CASE WHEN i IN (0, 2000) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END)
        * exp(-power(i * z / 2000, 2) / 2) / sqrt(2 * pi())))
     FROM range(2001) grid(i)) AS p_value,
       (SELECT least(1.0, 1 - 2 * (z / 2000) / 3 * sum(
        (CASE WHEN i IN (0, 2000) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END)
        * exp(-power(i * z / 2000, 2) / 2) / sqrt(2 * pi())))
     FROM range(2001) grid(i)) < 0.05 AS significant
FROM z
