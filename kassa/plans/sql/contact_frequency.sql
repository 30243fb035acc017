-- Requests and calls per client and month.
WITH c AS (SELECT DISTINCT * FROM crm_contacts),
req AS (SELECT * FROM c WHERE kind = 'request' AND client_id IS NOT NULL),
cal AS (SELECT * FROM c WHERE kind = 'call')
SELECT client_id, CAST(date_trunc('month', ts) AS DATE) AS month,
       count(*) FILTER (WHERE kind = 'request') AS requests, count(*) FILTER (WHERE kind = 'call') AS calls
FROM c WHERE client_id IS NOT NULL GROUP BY 1, 2
