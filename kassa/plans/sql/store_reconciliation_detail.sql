-- Every pharmacy line with the whole register row of its invoice, the date flag and the match status.
WITH reg AS (
    SELECT *, CASE WHEN regexp_full_match(doc_date, '\d{1,2}\.\d{1,2}\.\d{2}')
                   THEN strftime(try_strptime(
                       (CASE WHEN CAST(split_part(doc_date, '.', 3) AS INTEGER) >= 69 THEN '19' ELSE '20' END)
                       || split_part(doc_date, '.', 3) || '-' || split_part(doc_date, '.', 2) || '-' || split_part(doc_date, '.', 1),
                       '%Y-%m-%d'), '%d.%m.%Y') END AS invoice_date
    FROM doc_register WHERE doc_type IN ('СчФктр', 'УпдДоп', 'УпдСчфДоп', 'ЭДОНакл')
),
keyed AS (
    SELECT * REPLACE (CASE WHEN supplier LIKE '%ЕАПТЕКА%' THEN waybill_no || '/15' ELSE waybill_no END AS waybill_no)
    FROM pharmacy_lines
)
SELECT l.source_file, l.receipt_no, l.receipt_date, l.line_no, l.batch_barcode, l.product_name, l.supplier,
       l.waybill_date, l.waybill_no, l.quantity, l.net_amount, l.vat_rate, l.vat_amount, l.gross_amount,
       r.doc_no AS invoice_no, r.doc_amount AS invoice_amount, r.doc_date AS register_date, r.invoice_date,
       r.counterparty, r.inn_kpp, r.doc_type, r.source_file AS register_file,
       CASE WHEN l.waybill_date = r.invoice_date THEN '' ELSE 'Не совпадает!' END AS date_check,
       CASE WHEN r.doc_no IS NULL THEN 'unmatched' WHEN l.waybill_date = r.invoice_date THEN 'ok' ELSE 'date_differs' END AS match_status
FROM keyed l LEFT JOIN reg r ON r.doc_no = l.waybill_no
