-- Twelve-month linear-trend forecast of dense monthly sales per outlet and overall.
WITH tx AS (SELECT DISTINCT * FROM outlet_tx),
span AS (SELECT CAST(date_trunc('month', min(ts)) AS DATE) AS m0, CAST(date_trunc('month', max(ts)) AS DATE) AS m1 FROM tx),
months AS (
    SELECT CAST(unnest(generate_series(m0, m1, INTERVAL 1 MONTH)) AS DATE) AS month FROM span
),
mx AS (SELECT month, CAST(date_diff('month', (SELECT m0 FROM span), month) AS DOUBLE) AS x FROM months),
monthly AS (
    SELECT outlet_id, CAST(date_trunc('month', ts) AS DATE) AS month, sum(CAST(round(amount * 100) AS BIGINT)) AS c
    FROM tx WHERE outlet_id IS NOT NULL GROUP BY 1, 2
    UNION ALL
    SELECT NULL, CAST(date_trunc('month', ts) AS DATE), sum(CAST(round(amount * 100) AS BIGINT)) FROM tx GROUP BY 2
),
keys AS (SELECT DISTINCT outlet_id FROM monthly),
dense AS (
    SELECT k.outlet_id, mx.x, coalesce(m.c, 0) / 100.0 AS y
    FROM keys k CROSS JOIN mx LEFT JOIN monthly m ON m.outlet_id IS NOT DISTINCT FROM k.outlet_id AND m.month = mx.month
),
fit AS (SELECT outlet_id, coalesce(regr_slope(y, x), 0) AS b, avg(y) AS my, avg(x) AS mxx FROM dense GROUP BY 1),
ahead AS (
    SELECT CAST(n + i AS DOUBLE) AS x, CAST((SELECT m0 FROM span) + to_months(CAST(n + i AS INTEGER)) AS DATE) AS month
    FROM (SELECT count(*) AS n FROM months), range(12) r(i)
)
SELECT f.outlet_id, a.month, f.my + f.b * (a.x - f.mxx) AS forecast FROM fit f CROSS JOIN ahead a
