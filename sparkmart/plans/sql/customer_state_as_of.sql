WITH h AS ({{crm_snapshot_timestamp}})
SELECT customer_id, customer_name, email, city, country_code, loyalty_tier, is_deleted, valid_from, valid_to
FROM h
WHERE valid_from <= TIMESTAMP '2024-11-20 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2024-11-20 00:00:00' < valid_to)
