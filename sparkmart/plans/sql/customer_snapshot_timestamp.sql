WITH h AS ({{crm_snapshot_timestamp}})
SELECT md5('' || length(customer_id::VARCHAR) || ':' || customer_id::VARCHAR || '|'
           || length(strftime(valid_from, '%Y-%m-%d %H:%M:%S')) || ':' || strftime(valid_from, '%Y-%m-%d %H:%M:%S')) AS scd_id,
       *
FROM h
