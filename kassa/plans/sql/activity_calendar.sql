-- Distinct 2016 days with any class row.
SELECT DISTINCT CAST(class_start_datetime AS DATE) AS dt
FROM classes
WHERE class_start_datetime >= TIMESTAMP '2016-01-01' AND class_start_datetime < TIMESTAMP '2017-01-01'
