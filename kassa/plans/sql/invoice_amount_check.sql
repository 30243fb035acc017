-- Delivered totals per waybill against registered invoice amounts.
WITH d AS (
    SELECT CASE WHEN contains(coalesce(supplier, ''), 'ЕАПТЕКА') THEN waybill_no || '/15' ELSE waybill_no END AS key,
           count(*) AS lines, CAST(sum(try_cast(replace(gross_amount, ',', '.') AS DECIMAL(20, 2))) AS DECIMAL(20, 2)) AS total
    FROM pharmacy_lines GROUP BY 1 HAVING key IS NOT NULL
),
r AS (
    SELECT doc_no, try_cast(replace(doc_amount, ',', '.') AS DECIMAL(20, 2)) AS amount, TRUE AS registered
    FROM doc_register WHERE doc_type IN ('СчФктр', 'УпдДоп', 'УпдСчфДоп', 'ЭДОНакл')
)
SELECT coalesce(key, doc_no) AS waybill_no, coalesce(lines, 0) AS lines, total AS lines_total, amount AS invoice_amount,
       CAST(amount - total AS DECIMAL(20, 2)) AS difference,
       CASE WHEN registered IS NULL THEN 'no_invoice' WHEN lines IS NULL THEN 'no_delivery'
            WHEN amount - total IS NULL THEN 'no_amount' WHEN amount = total THEN 'equal' ELSE 'differs' END AS status
FROM d FULL JOIN r ON key = doc_no
