-- Day of each user's earliest valid payment.
SELECT user_id, CAST(min(transaction_datetime) AS DATE) AS first_payment_date
FROM payments
WHERE status_name = 'success' AND id_transaction IS NOT NULL AND user_id IS NOT NULL
GROUP BY user_id
