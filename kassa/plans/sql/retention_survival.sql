-- Customers still without a second purchase day, by days since their first, per cohort and overall.
WITH first AS (SELECT customer_id, min(order_date) AS start FROM shop_orders GROUP BY 1),
back AS (SELECT o.customer_id, min(order_date) AS next FROM shop_orders o JOIN first f ON o.customer_id = f.customer_id AND o.order_date > f.start GROUP BY 1),
followed AS (
    SELECT strftime(start, '%Y-%m') AS cohort, next IS NOT NULL AS back,
           coalesce(next, (SELECT max(order_date) FROM shop_orders)) - start AS days
    FROM first LEFT JOIN back USING (customer_id)
),
member AS (SELECT cohort AS signup, back, days FROM followed UNION ALL SELECT NULL, back, days FROM followed),
event AS (SELECT DISTINCT signup, days AS day FROM member WHERE back),
risk AS (
    SELECT e.signup, e.day, count(*) AS at_risk, count(*) FILTER (m.back AND m.days = e.day) AS returned
    FROM event e JOIN member m ON m.signup IS NOT DISTINCT FROM e.signup AND m.days >= e.day GROUP BY 1, 2
)
SELECT signup, CAST(day AS INTEGER) AS day, at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY signup ORDER BY day) AS waiting_share
FROM risk
