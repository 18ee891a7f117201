WITH h AS ({{crm_snapshot_timestamp}})
SELECT customer_id, customer_name, email, city, country_code, loyalty_tier, is_deleted, updated_at, valid_from
FROM h WHERE valid_to IS NULL
