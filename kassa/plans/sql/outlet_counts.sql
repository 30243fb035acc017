-- Distinct transactions per outlet.
WITH tx AS (SELECT DISTINCT * FROM outlet_tx)
SELECT outlet_id, count(*) AS transactions FROM tx WHERE outlet_id IS NOT NULL GROUP BY 1
