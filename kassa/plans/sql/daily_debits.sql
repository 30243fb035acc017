-- Minus the counted classes per user and day.
SELECT user_id, CAST(class_start_datetime AS DATE) AS class_date, CAST(-count(id_class) AS BIGINT) AS classes
FROM classes
WHERE class_type IS NOT NULL AND class_type <> 'trial' AND class_status IN ('success', 'failed_by_student')
GROUP BY 1, 2
