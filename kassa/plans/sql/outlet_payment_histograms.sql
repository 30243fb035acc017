-- Payment histogram per outlet and arm by the automatic width rule.
WITH clean AS (
    SELECT * FROM ab_payments
    WHERE id_group IS NOT NULL AND sum_pay IS NOT NULL AND id_point IS NOT NULL
      AND sum_pay < 20000 AND id_point NOT IN (1182, 1186, 1188, 1199)
),
vals AS (SELECT id_point, id_group, sum_pay AS v FROM clean WHERE id_group IN ('control', 'test')),
st AS (
    SELECT id_point, id_group, count(*) AS n, min(v) AS lo0, max(v) AS hi0,
           quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
    FROM vals GROUP BY id_point, id_group
),
w AS (
    SELECT *, hi0 - lo0 AS rng,
           least(greatest(2 * (q3 - q1) / power(n, 1.0 / 3), (hi0 - lo0) / (2 * sqrt(n))), (hi0 - lo0) / (log2(n) + 1)) AS h
    FROM st
),
kk AS (SELECT *, CASE WHEN rng = 0 THEN 1 ELSE greatest(1, CAST(ceil(rng / h) AS BIGINT)) END AS k FROM w),
s AS (SELECT *, rng / k AS bw FROM kk),
assigned AS (
    SELECT v0.id_point, v0.id_group, v0.v, s.lo0, s.bw, s.k,
           CASE WHEN s.bw = 0 THEN 1 ELSE least(greatest(CAST(floor((v0.v - s.lo0) / s.bw) AS BIGINT) + 1, 1), s.k) END AS b0
    FROM vals v0 JOIN s ON v0.id_point IS NOT DISTINCT FROM s.id_point AND v0.id_group IS NOT DISTINCT FROM s.id_group
),
fixed AS (
    SELECT id_point, id_group, CASE WHEN b0 > 1 AND v < lo0 + (b0 - 1) * bw THEN b0 - 1
                     WHEN b0 < k AND v >= lo0 + b0 * bw THEN b0 + 1 ELSE b0 END AS bin
    FROM assigned
),
cnt AS (SELECT id_point, id_group, bin, count(*) AS c FROM fixed GROUP BY ALL),
bins AS (SELECT s.id_point, s.id_group, s.lo0, s.hi0, s.bw, s.k, unnest(range(1, s.k + 1)) AS bin FROM s)
SELECT b.id_point, b.id_group, CAST(b.bin AS INTEGER) AS bin, b.lo0 + (b.bin - 1) * b.bw AS lo,
       CASE WHEN b.bin = b.k THEN b.hi0 ELSE b.lo0 + b.bin * b.bw END AS hi,
       CAST(coalesce(c.c, 0) AS BIGINT) AS count
FROM bins b LEFT JOIN cnt c ON b.id_point IS NOT DISTINCT FROM c.id_point AND b.id_group IS NOT DISTINCT FROM c.id_group AND b.bin = c.bin
