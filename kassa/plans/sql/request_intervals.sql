-- Each request with the client's previous request and the gap in seconds.
WITH c AS (SELECT DISTINCT * FROM crm_contacts),
req AS (SELECT * FROM c WHERE kind = 'request' AND client_id IS NOT NULL),
cal AS (SELECT * FROM c WHERE kind = 'call'),
p AS (
    SELECT contact_id AS request_id, client_id, ts AS request_ts,
           lag(contact_id) OVER (PARTITION BY client_id ORDER BY ts, contact_id) AS previous_request_id,
           lag(ts) OVER (PARTITION BY client_id ORDER BY ts, contact_id) AS previous_ts
    FROM req
)
SELECT *, CAST((epoch_us(request_ts) - epoch_us(previous_ts)) // 1000000 AS BIGINT) AS gap_seconds FROM p
