-- Waybills without a document beside the nearest document number, by comparing all pairs.
WITH doc AS (
    SELECT doc_no, CASE WHEN regexp_full_match(doc_date, '\d{1,2}\.\d{1,2}\.\d{2}')
        THEN try_strptime((CASE WHEN CAST(split_part(doc_date, '.', 3) AS INTEGER) >= 69 THEN '19' ELSE '20' END)
            || split_part(doc_date, '.', 3) || '-' || split_part(doc_date, '.', 2) || '-' || split_part(doc_date, '.', 1), '%Y-%m-%d')::DATE END AS issued
    FROM doc_register WHERE doc_type IN ('СчФктр', 'УпдДоп', 'УпдСчфДоп', 'ЭДОНакл')
),
line AS (
    SELECT CASE WHEN supplier LIKE '%ЕАПТЕКА%' THEN waybill_no || '/15' ELSE waybill_no END AS waybill_no,
           CASE WHEN regexp_full_match(waybill_date, '\d{2}\.\d{2}\.\d{4}') THEN try_strptime(waybill_date, '%d.%m.%Y')::DATE END AS sent
    FROM pharmacy_lines
),
missing AS (
    SELECT waybill_no, count(*) AS lines FROM line
    WHERE waybill_no IS NOT NULL AND waybill_no NOT IN (SELECT doc_no FROM doc) GROUP BY 1
),
pair AS (
    SELECT waybill_no, doc_no, levenshtein(waybill_no, doc_no) AS distance
    FROM missing, (SELECT DISTINCT doc_no FROM doc) WHERE levenshtein(waybill_no, doc_no) <= 1
),
dated AS (
    SELECT p.*, (SELECT min(abs(l.sent - d.issued)) FROM line l, doc d WHERE l.waybill_no = p.waybill_no AND d.doc_no = p.doc_no) AS days_apart
    FROM pair p
),
best AS (
    SELECT *, count(*) OVER (PARTITION BY waybill_no) AS candidates,
           row_number() OVER (PARTITION BY waybill_no ORDER BY distance, days_apart NULLS LAST, doc_no) AS nth
    FROM dated
)
SELECT waybill_no, lines, coalesce(candidates, 0) AS candidates, doc_no, distance, days_apart
FROM missing LEFT JOIN (SELECT * FROM best WHERE nth = 1) USING (waybill_no)
