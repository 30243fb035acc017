-- Customers of each first-order month who order in each later month, with their revenue.
WITH o AS (
    SELECT customer_id, date_trunc('month', order_date) AS month, CAST(round(order_amount * 100) AS BIGINT) AS cents,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS first
    FROM shop_orders
),
sizes AS (SELECT first, count(DISTINCT customer_id) AS n FROM o GROUP BY 1),
months AS (SELECT s.first, s.n, unnest(range(0, date_diff('month', s.first, (SELECT max(month) FROM o)) + 1)) AS k FROM sizes s)
SELECT strftime(m.first, '%Y-%m') AS signup, CAST(m.k AS INTEGER) AS months_since, m.n AS cnt_customer_in_cohort,
       count(DISTINCT o.customer_id) AS active_customers, count(DISTINCT o.customer_id) / m.n AS retention,
       CAST(coalesce(sum(o.cents), 0) AS DOUBLE) / 100 AS revenue
FROM months m LEFT JOIN o ON o.first = m.first AND date_diff('month', o.first, o.month) = m.k
GROUP BY m.first, m.k, m.n
