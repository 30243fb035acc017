-- Lessons bought, used and left per purchase month; lessons taken use up the oldest months first.
WITH valid AS (
    SELECT * FROM payments WHERE status_name = 'success' AND id_transaction IS NOT NULL AND user_id IS NOT NULL
),
first_dates AS (SELECT user_id, CAST(min(transaction_datetime) AS DATE) AS first_date FROM valid GROUP BY 1),
bought AS (
    SELECT user_id, CAST(date_trunc('month', transaction_datetime) AS DATE) AS month, sum(classes) AS n
    FROM valid WHERE classes > 0 GROUP BY 1, 2
),
taken AS (
    SELECT f.user_id,
           (SELECT count(*) FROM classes c
            WHERE c.user_id = f.user_id AND c.id_class IS NOT NULL AND c.class_type <> 'trial'
              AND c.class_status IN ('success', 'failed_by_student') AND CAST(c.class_start_datetime AS DATE) >= f.first_date)
           + (SELECT coalesce(-sum(v.classes), 0) FROM valid v WHERE v.user_id = f.user_id AND v.classes < 0) AS n
    FROM first_dates f
),
used AS (
    SELECT b.month, b.n,
           least(b.n, greatest(0, t.n - coalesce((SELECT sum(e.n) FROM bought e WHERE e.user_id = b.user_id AND e.month < b.month), 0))) AS used
    FROM bought b JOIN taken t USING (user_id)
)
SELECT month, CAST(sum(n) AS BIGINT) AS lessons_bought, CAST(sum(used) AS BIGINT) AS lessons_used,
       CAST(sum(n - used) AS BIGINT) AS lessons_unused, count(*) AS buyers, count(*) FILTER (used < n) AS buyers_with_unused
FROM used GROUP BY month
