-- Clients with requests and never a call.
WITH c AS (SELECT DISTINCT * FROM crm_contacts),
req AS (SELECT * FROM c WHERE kind = 'request' AND client_id IS NOT NULL),
cal AS (SELECT * FROM c WHERE kind = 'call')
SELECT client_id, count(*) AS requests, min(ts) AS first_request_ts, max(ts) AS last_request_ts
FROM req WHERE client_id NOT IN (SELECT client_id FROM cal WHERE client_id IS NOT NULL)
GROUP BY 1
