-- Daily lesson totals over all class days, built from the full user x day panel.
WITH valid AS (
    SELECT * FROM payments
    WHERE status_name = 'success' AND id_transaction IS NOT NULL AND user_id IS NOT NULL
),
first_dates AS (
    SELECT user_id, CAST(min(transaction_datetime) AS DATE) AS first_date FROM valid GROUP BY user_id
),
calendar AS (
    SELECT DISTINCT CAST(class_start_datetime AS DATE) AS dt FROM classes
    WHERE class_start_datetime IS NOT NULL
),
panel AS (
    SELECT f.user_id, c.dt FROM first_dates f JOIN calendar c ON c.dt >= f.first_date
),
credits AS (
    SELECT user_id, CAST(transaction_datetime AS DATE) AS dt, sum(classes) AS credit FROM valid GROUP BY 1, 2
),
debits AS (
    SELECT user_id, CAST(class_start_datetime AS DATE) AS dt, -count(id_class) AS debit FROM classes
    WHERE class_type IS NOT NULL AND class_type <> 'trial'
      AND class_status IN ('success', 'failed_by_student') AND user_id IS NOT NULL
    GROUP BY 1, 2
),
filled AS (
    SELECT p.user_id, p.dt, coalesce(c.credit, 0) AS credit, coalesce(d.debit, 0) AS debit
    FROM panel p
    LEFT JOIN credits c ON c.user_id = p.user_id AND c.dt = p.dt
    LEFT JOIN debits d ON d.user_id = p.user_id AND d.dt = p.dt
),
running AS (
    SELECT dt, credit, debit,
           sum(credit) OVER (PARTITION BY user_id ORDER BY dt) AS credit_cum,
           sum(debit) OVER (PARTITION BY user_id ORDER BY dt) AS debit_cum
    FROM filled
)
SELECT dt,
       CAST(sum(credit) AS BIGINT) AS transaction_balance_change_all,
       CAST(sum(credit_cum) AS BIGINT) AS transaction_balance_change_cum_all,
       CAST(sum(debit) AS BIGINT) AS classes_all,
       CAST(sum(debit_cum) AS BIGINT) AS classes_cs_all,
       CAST(sum(credit_cum + debit_cum) AS BIGINT) AS balance_all
FROM running
GROUP BY dt
ORDER BY dt
