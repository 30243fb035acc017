-- Per manager of the answering call: answered requests, mean delay and answers within a day.
WITH c AS (SELECT DISTINCT * FROM crm_contacts),
req AS (SELECT * FROM c WHERE kind = 'request' AND client_id IS NOT NULL),
cal AS (SELECT * FROM c WHERE kind = 'call'),
rr AS (
    SELECT r.contact_id AS request_id, r.client_id, r.ts AS request_ts,
           arg_min(k.contact_id, (k.ts, k.contact_id)) AS call_id, min(k.ts) AS call_ts
    FROM req r LEFT JOIN cal k ON k.client_id = r.client_id AND k.ts >= r.ts
    GROUP BY 1, 2, 3
),
rrd AS (SELECT *, CAST((epoch_us(call_ts) - epoch_us(request_ts)) // 1000000 AS BIGINT) AS delay_seconds FROM rr)
SELECT k.manager_id, count(*) AS answered_requests, avg(delay_seconds) AS mean_delay_seconds,
       count(*) FILTER (WHERE delay_seconds <= 86400) AS within_24h
FROM rrd JOIN cal k ON k.contact_id = rrd.call_id
GROUP BY 1
