-- Daily totals over every day of 2016, with earlier movements as an opening balance (panel form).
WITH valid AS (
    SELECT * FROM payments
    WHERE status_name = 'success' AND id_transaction IS NOT NULL AND user_id IS NOT NULL
),
first_dates AS (
    SELECT user_id, CAST(min(transaction_datetime) AS DATE) AS first_date FROM valid GROUP BY user_id
),
days AS (
    SELECT CAST(d AS DATE) AS dt FROM range(DATE '2016-01-01', DATE '2017-01-01', INTERVAL 1 DAY) t(d)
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
moves AS (
    SELECT f.user_id, m.dt, sum(m.credit) AS credit, sum(m.debit) AS debit
    FROM (SELECT user_id, dt, credit, 0 AS debit FROM credits
          UNION ALL SELECT user_id, dt, 0 AS credit, debit FROM debits) m
    JOIN first_dates f ON f.user_id = m.user_id AND m.dt >= f.first_date
    GROUP BY 1, 2
),
per_user_day AS (
    SELECT f.user_id, d.dt,
           coalesce((SELECT sum(credit) FROM moves m WHERE m.user_id = f.user_id AND m.dt = d.dt), 0) AS credit,
           coalesce((SELECT sum(debit) FROM moves m WHERE m.user_id = f.user_id AND m.dt = d.dt), 0) AS debit,
           coalesce((SELECT sum(credit) FROM moves m WHERE m.user_id = f.user_id AND m.dt <= d.dt), 0) AS credit_cum,
           coalesce((SELECT sum(debit) FROM moves m WHERE m.user_id = f.user_id AND m.dt <= d.dt), 0) AS debit_cum
    FROM first_dates f JOIN days d ON d.dt >= f.first_date
)
SELECT dt,
       CAST(sum(credit) AS BIGINT) AS transaction_balance_change_all,
       CAST(sum(credit_cum) AS BIGINT) AS transaction_balance_change_cum_all,
       CAST(sum(debit) AS BIGINT) AS classes_all,
       CAST(sum(debit_cum) AS BIGINT) AS classes_cs_all,
       CAST(sum(credit_cum + debit_cum) AS BIGINT) AS balance_all
FROM per_user_day
GROUP BY dt
ORDER BY dt
