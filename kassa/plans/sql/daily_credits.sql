-- Lessons bought per user and day in valid payments.
SELECT user_id, CAST(transaction_datetime AS DATE) AS payments_day,
       CAST(sum(classes) AS BIGINT) AS transaction_balance_change
FROM payments
WHERE status_name = 'success' AND id_transaction IS NOT NULL
GROUP BY 1, 2
